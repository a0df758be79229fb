"""Streams over case and vaccination reports.

Reports arrive in any order, some weeks late, and a later report of the same location and day
revises an earlier one. Each stream therefore first merges its micro-batch into a latest-report
table (see ``ledgerlens.plans.upsert.LatestTable``), then recomputes only what the batch can
have changed (the affected days, or the affected locations) and writes those result rows to a
keyed result log. Nothing is dropped for arriving late, and no watermark is needed because no
state is held in memory: the merged reports live in storage under the job's folder.

Restart and replay. The source offsets are recorded in the query's checkpoint folder, so a
restarted query resumes at the first uncommitted micro-batch. Every write a micro-batch makes is
keyed by its batch id and overwrites only that id's partition, so a replayed micro-batch leaves
the same state behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import parse_day_first
from ledgerlens.operators.epidemic import global_daily_totals, rolling_doses_by_day
from ledgerlens.plans.upsert import LatestTable
from ledgerlens.streaming.results import ResultLog


def _paths(out_dir: str) -> dict[str, str]:
    out_dir = out_dir.rstrip("/")
    return {
        "latest": f"{out_dir}/latest",
        "results": f"{out_dir}/results",
        "checkpoint": f"{out_dir}/checkpoint",
    }


def _batch_name(batch_id: int) -> str:
    """Merge-log name of a micro-batch: sorts in batch order and stays text when read back."""
    return f"b{int(batch_id):012d}"


def _fold_due(batch_id: int, fold_every: int) -> bool:
    return fold_every > 0 and batch_id > 0 and batch_id % fold_every == 0


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# --- latest report per location and day -------------------------------------------------------------

def start_case_report_latest(
    spark: SparkSession, reports: DataFrame, out_dir: str, available_now: bool = True, interval: str = "1 minute",
    fold_every: int = 100,
) -> StreamingQuery:
    """Continuously merge streamed case reports into the latest report per (location, date).

    Every ``fold_every`` micro-batches the merge log is folded, so reads stay short.
    """
    paths = _paths(out_dir)
    latest = LatestTable(spark, paths["latest"], ["location", "date"])

    def process(batch: DataFrame, batch_id: int) -> None:
        latest.merge(batch, _batch_name(batch_id))
        if _fold_due(batch_id, fold_every):
            latest.fold(_batch_name(batch_id))

    return _start(reports, process, paths["checkpoint"], available_now, interval)


def read_case_report_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    return LatestTable(spark, _paths(out_dir)["latest"], ["location", "date"]).current()


# --- global daily totals -------------------------------------------------------------------------------

def start_global_daily(
    spark: SparkSession, reports: DataFrame, out_dir: str, available_now: bool = True, interval: str = "1 minute",
    buckets: int = 16, fold_every: int = 100,
) -> StreamingQuery:
    """Keep per-day global new cases and deaths current as case reports arrive.

    Each micro-batch recomputes the totals of the calendar days it touches from the merged
    latest reports of those days only. A day left with no country rows is written as absent.
    The merged reports are kept in ``buckets`` day buckets; raise it for large tables so a
    micro-batch reads a smaller share of them. Both logs are folded every ``fold_every`` batches.
    """
    paths = _paths(out_dir)
    # bucketed by calendar day, so a micro-batch reads back only the days it touched
    latest = LatestTable(
        spark, paths["latest"], ["location", "date"], bucket_by=lambda: parse_day_first("date"), buckets=buckets
    )
    results = ResultLog(spark, paths["results"], ["report_date"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        latest.merge(batch, _batch_name(batch_id))
        touched_texts = batch.select("date").distinct()
        touched_days = touched_texts.select(parse_day_first("date").alias("report_date")).where(
            F.col("report_date").isNotNull()
        ).distinct()
        # Every date text that parses to a touched day: other spellings of the same day share
        # its bucket and count too.
        log = latest.log(latest.touched_buckets(batch)).withColumn("__day", parse_day_first("date"))
        same_days = log.join(touched_days.withColumnRenamed("report_date", "__day"), "__day", "left_semi")
        rows = latest.reduce(same_days.drop("__day"))
        totals = global_daily_totals(rows, already_latest=True).withColumn("present", F.lit(True))
        marked = touched_days.join(totals, "report_date", "left").withColumn(
            "present", F.coalesce("present", F.lit(False))
        )
        results.write(marked, batch_id)
        if _fold_due(batch_id, fold_every):
            latest.fold(_batch_name(batch_id))
            results.fold(batch_id)
        batch.unpersist()

    return _start(reports, process, paths["checkpoint"], available_now, interval)


def read_global_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    current = ResultLog(spark, _paths(out_dir)["results"], ["report_date"]).current()
    return current.filter(F.col("present")).select("report_date", "new_cases", "new_deaths", "death_pct")


# --- running doses -------------------------------------------------------------------------------------------

def start_rolling_vaccinations(
    spark: SparkSession, reports: DataFrame, out_dir: str, available_now: bool = True, interval: str = "1 minute",
    buckets: int = 16, fold_every: int = 100,
) -> StreamingQuery:
    """Maintain each location's chronological running doses as vaccination reports arrive.

    A late report changes the totals of all later days, so each micro-batch recomputes the whole
    series of the locations it touches (one row per reported day) from the merged reports, kept
    in ``buckets`` location buckets. Both logs are folded every ``fold_every`` batches.
    """
    paths = _paths(out_dir)
    # bucketed by location, so a micro-batch reads back only the locations it touched
    latest = LatestTable(
        spark, paths["latest"], ["location", "date"], bucket_by=lambda: F.col("location"), buckets=buckets
    )
    results = ResultLog(spark, paths["results"], ["location", "report_date"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        latest.merge(batch, _batch_name(batch_id))
        touched = batch.select("location").distinct()
        log = latest.log(latest.touched_buckets(batch))
        rows = latest.reduce(log.join(touched, "location", "left_semi"))
        results.write(rolling_doses_by_day(rows, already_latest=True), batch_id)
        if _fold_due(batch_id, fold_every):
            latest.fold(_batch_name(batch_id))
            results.fold(batch_id)
        batch.unpersist()

    return _start(reports, process, paths["checkpoint"], available_now, interval)


def read_rolling_vaccinations(spark: SparkSession, out_dir: str) -> DataFrame:
    current = ResultLog(spark, _paths(out_dir)["results"], ["location", "report_date"]).current()
    return current.select("location", "report_date", "new_vaccinations", "rolling_vaccinations")
