"""Running product demand, and de-duplication of transfer records, as they arrive.

Demand is a Structured Streaming aggregation: its running values live in the state store and are
checkpointed with the source offsets, so a restarted query neither loses nor re-counts a row.
Aggregation is partial before the state shuffle, so a product code carrying a large share of all
lines adds one row per task to the shuffle. De-duplication needs no state store, which would hold
nearly the whole table: each micro-batch writes the records it would keep, and reading chooses
among them. Both write to a keyed log (``ResultLog``), folded every 100 micro-batches so that
reads stay short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.cleaning import SALE_KEYS, remove_duplicates
from ledgerlens.streaming.results import ResultLog


def _start(
    rows: DataFrame, results: ResultLog, checkpoint: str, available_now: bool, interval: str, fold_every: int = 100
) -> StreamingQuery:
    def process(df: DataFrame, batch_id: int) -> None:
        results.write(df, batch_id)
        if fold_every > 0 and batch_id > 0 and batch_id % fold_every == 0:
            results.fold(batch_id)

    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_product_demand(
    spark: SparkSession, lines: DataFrame, out_dir: str, available_now: bool = True, interval: str = "1 minute",
    fold_every: int = 100,
) -> StreamingQuery:
    """Running line count, units and exact revenue per product code as order lines arrive."""
    agg = lines.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity_ordered").alias("total_quantity"),
        F.sum(F.col("quantity_ordered").cast("decimal(10,0)") * F.col("price_each")).cast("decimal(38,2)").alias("revenue"),
    )
    results = ResultLog(spark, f"{out_dir.rstrip('/')}/results", ["product_code"])
    return _start(agg, results, f"{out_dir.rstrip('/')}/checkpoint", available_now, interval, fold_every)


def read_product_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    current = ResultLog(spark, f"{out_dir.rstrip('/')}/results", ["product_code"]).current()
    return current.select("product_code", "line_count", "total_quantity", "revenue")


def start_transfer_dedup(
    spark: SparkSession, transfers: DataFrame, out_dir: str, keys: Sequence[str] = SALE_KEYS,
    id_col: str = "unique_id", available_now: bool = True, interval: str = "1 minute", fold_every: int = 100,
) -> StreamingQuery:
    """Keep one record per group of alike sales: the lowest id, whatever the arrival order."""
    results = _transfer_log(spark, out_dir, keys, id_col)
    return _start(transfers, results, f"{out_dir.rstrip('/')}/checkpoint", available_now, interval, fold_every)


def _transfer_log(spark: SparkSession, out_dir: str, keys: Sequence[str], id_col: str = "unique_id") -> ResultLog:
    return ResultLog(spark, f"{out_dir.rstrip('/')}/results", keys, choose=lambda rows: remove_duplicates(rows, keys, id_col))


def read_transfer_dedup(spark: SparkSession, out_dir: str, columns: Sequence[str], keys: Sequence[str] = SALE_KEYS) -> DataFrame:
    """The de-duplicated records: per group, the lowest-id record that arrived."""
    return _transfer_log(spark, out_dir, keys).current().select(*columns)
