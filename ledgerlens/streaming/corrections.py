"""Monthly revenue kept current under a feed of inserted, changed and deleted order lines.

The latest change of a line decides alone, so each micro-batch is compared with what is stored of
the lines that it touches. A line whose latest change is new takes back what it added to its old
month and adds to its new one. The months are the sum of these signed differences, so a batch
writes a few rows however many lines there are. All writes are keyed by the batch id: a replayed
batch sees the lines as they were before it and writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import SCHEMAS
from ledgerlens.streaming.results import ResultLog

LINE = ["order_number", "order_line_number"]
VALUES = ["quantity_ordered", "price_each", "order_date"]
MONTH = ["year", "month"]
TOTALS = ["line_count", "total_quantity", "revenue"]


def _latest(changes: DataFrame) -> DataFrame:
    """The change of each line that decides: the last one, of equal times the one with the greatest id."""
    last = F.max(F.struct("changed_at", "change_id", "stands", *VALUES)).alias("last")
    return changes.groupBy(*LINE).agg(last).select(*LINE, "last.*")


def _added(months: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("decimal(38,2)" if c == "revenue" else "bigint").alias(c) for c in TOTALS]
    return months.groupBy(*MONTH).agg(*sums)


def _first_of_change(rows: DataFrame) -> DataFrame:
    rest = [c for c in rows.columns if c != "change_id"]
    return rows.groupBy("change_id").agg(F.min(F.struct(*rest)).alias("row")).select("change_id", "row.*")


def _contributions(lines: DataFrame, sign: int) -> DataFrame:
    """What standing lines add to their months (or take from them, with a ``sign`` of -1)."""
    quantity = F.col("quantity_ordered").cast("bigint") * sign
    return lines.filter("stands").select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.lit(sign).cast("bigint").alias("line_count"),
        quantity.alias("total_quantity"),
        (quantity.cast("decimal(20,0)") * F.col("price_each")).cast("decimal(38,2)").alias("revenue"),
    )


def invalid_reason() -> Column:
    """Why a change can't be applied; NULL for a valid one."""
    kind = F.lower("change_type")
    missing = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in VALUES)))
    return F.when(~F.coalesce(kind.isin("insert", "update", "delete"), F.lit(False)), F.lit("unknown change type")).when(
        (kind != "delete") & (F.size(missing) > 0), F.concat(F.lit("missing "), F.array_join(missing, ", "))
    )


class CorrectedRevenue:
    """The tables of one feed below ``out_dir``: lines, months and quarantine."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.lines = ResultLog(spark, f"{self.out_dir}/lines", LINE, choose=_latest)
        months = "year int, month int, line_count bigint, total_quantity bigint, revenue decimal(38,2)"
        self.months = ResultLog(spark, f"{self.out_dir}/months", MONTH, choose=_added, schema=months)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["order_line_changes"])
        self.invalid = ResultLog(
            spark, f"{self.out_dir}/quarantine", ["change_id"], choose=_first_of_change, schema=f"{columns}, reason string"
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes, in any order and with repeats."""
        changes = changes.withColumn("reason", invalid_reason()).persist()
        self.invalid.write(changes.filter("reason IS NOT NULL"), batch_id)
        new = _latest(changes.filter("reason IS NULL").withColumn("stands", F.lower("change_type") != "delete"))
        stored = self.lines.log(before_batch=batch_id)
        if stored is None:
            differences = _contributions(new, 1)
        else:
            old = _latest(stored.join(new.select(*LINE), LINE, "left_semi"))
            order = [F.struct(f"{side}.changed_at", f"{side}.change_id") for side in ("new", "old")]
            both = new.alias("new").join(old.alias("old"), LINE, "left")
            new = both.filter(F.col("old.change_id").isNull() | (order[0] > order[1])).select(*LINE, "new.*", F.struct("old.*").alias("before"))
            new = new.select(*LINE, "changed_at", "change_id", "stands", *VALUES, "before").persist()
            differences = _contributions(new, 1).union(_contributions(new.select("before.*"), -1))
        self.months.write(differences, batch_id)
        self.lines.write(new, batch_id)
        new.unpersist()
        changes.unpersist()

    def fold(self, batch_id: int) -> None:
        for table in (self.lines, self.months, self.invalid):
            if table.log() is not None:
                table.fold(batch_id)


def start_revenue_under_corrections(
    spark: SparkSession, changes: DataFrame, out_dir: str, available_now: bool = True, interval: str = "1 minute", fold_every: int = 100
) -> StreamingQuery:
    """Apply a stream of order line changes to the monthly revenue below ``out_dir``.

    Changes of an unknown type or without needed values go to a quarantine with the reason. A
    stopped query goes on where it was; the tables are folded every ``fold_every`` micro-batches.
    """
    tables = CorrectedRevenue(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        tables.apply(batch, batch_id)
        if fold_every > 0 and batch_id > 0 and batch_id % fold_every == 0:
            tables.fold(batch_id)

    writer = changes.writeStream.foreachBatch(process).option("checkpointLocation", f"{tables.out_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_revenue_under_corrections(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per month with a standing line: ``line_count``, ``total_quantity`` and exact ``revenue``."""
    return CorrectedRevenue(spark, out_dir).months.current().filter("line_count > 0").select(*MONTH, *TOTALS)


def read_invalid_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined changes, each once, with the ``reason``."""
    return CorrectedRevenue(spark, out_dir).invalid.current()
