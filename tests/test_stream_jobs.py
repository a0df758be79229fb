"""Streaming jobs: final results against SQL, and restarts and replays over many input files."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import streams as jobs
from ledgerlens.sources import SCHEMAS, read_stream, read_table
from ledgerlens.streaming import aggregates, corrections, fulfilment, reports
from tests.sql_check import assert_same

CASES = [
    (jobs.case_report_latest_stream, jobs.CASE_REPORT_LATEST_STREAM_SQL),
    (jobs.global_daily_stream, jobs.GLOBAL_DAILY_STREAM_SQL),
    (jobs.rolling_vaccinations_stream, jobs.ROLLING_VACCINATIONS_STREAM_SQL),
    (jobs.product_demand_stream, jobs.PRODUCT_DEMAND_STREAM_SQL),
    (jobs.property_transfer_dedup_stream, jobs.PROPERTY_TRANSFER_DEDUP_STREAM_SQL),
    (jobs.revenue_under_corrections, jobs.REVENUE_UNDER_CORRECTIONS_SQL),
    (jobs.order_fulfilment_stream, jobs.ORDER_FULFILMENT_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _split_into_files(spark, data_dir, name, parts):
    """Write the table as several files holding rows in hashed, not arrival, order."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-stream-src-")
    table = read_table(spark, data_dir, name)
    shuffled = table.withColumn("__part", F.abs(F.xxhash64(*table.columns)) % parts)
    for p in range(parts):
        shuffled.filter(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet", f"part={p:03d}")
        )
    return folder


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "name,start,read,batch_sql",
    [
        ("case_reports", reports.start_global_daily, reports.read_global_daily, jobs.GLOBAL_DAILY_STREAM_SQL),
        (
            "vaccination_reports",
            reports.start_rolling_vaccinations,
            reports.read_rolling_vaccinations,
            jobs.ROLLING_VACCINATIONS_STREAM_SQL,
        ),
        ("order_details", aggregates.start_product_demand, aggregates.read_product_demand, jobs.PRODUCT_DEMAND_STREAM_SQL),
        ("case_reports", reports.start_case_report_latest, reports.read_case_report_latest,
         jobs.CASE_REPORT_LATEST_STREAM_SQL),
        (
            "order_line_changes",
            corrections.start_revenue_under_corrections,
            corrections.read_revenue_under_corrections,
            jobs.REVENUE_UNDER_CORRECTIONS_SQL,
        ),
        (
            "property_transfers",
            aggregates.start_transfer_dedup,
            lambda spark, out: aggregates.read_transfer_dedup(spark, out, SCHEMAS["property_transfers"].fieldNames()),
            jobs.PROPERTY_TRANSFER_DEDUP_STREAM_SQL,
        ),
    ],
)
@pytest.mark.parametrize("fold_every", [100, 1])
def test_restart_and_replay_change_nothing(spark, data_root, name, start, read, batch_sql, fold_every):
    data_dir = os.path.join(data_root, "odd")
    src = _split_into_files(spark, data_dir, name, 4)
    out = tempfile.mkdtemp(prefix="ledgerlens-stream-out-")
    pattern = os.path.join(src, f"{name}.parquet")
    # first run stops after two micro-batches, the second resumes from the checkpoint
    first = start(
        spark, read_stream(spark, pattern, name, max_files_per_trigger=1), out, available_now=False,
        interval="0 seconds", fold_every=fold_every,
    )
    while first.lastProgress is None or first.lastProgress.get("batchId", -1) < 1:
        first.awaitTermination(1)
    first.stop()
    second = start(spark, read_stream(spark, pattern, name, max_files_per_trigger=1), out, fold_every=fold_every)
    second.awaitTermination()
    result = _sorted(read(spark, out))
    # a third run over the same input finds nothing new and changes nothing
    third = start(spark, read_stream(spark, pattern, name, max_files_per_trigger=1), out, fold_every=fold_every)
    third.awaitTermination()
    assert _sorted(read(spark, out)) == result
    assert_same(read(spark, out), data_dir, batch_sql)


def test_replayed_corrections_change_nothing(spark):
    """The second micro-batch runs twice, the second time after a fold."""
    columns = SCHEMAS["order_line_changes"]
    day, noon = datetime.date, datetime.datetime(2023, 5, 1, 12, tzinfo=datetime.timezone.utc)
    hour = datetime.timedelta(hours=1)

    def change(id_, line, kind, quantity, date, at):
        price = None if quantity is None else Decimal("2.50")
        return (id_, 1, line, kind, None, quantity, price, date, noon + at * hour)

    first = [change(1, 1, "insert", 4, day(2023, 1, 31), 0), change(2, 2, "INSERT", 1, day(2023, 1, 2), 0), change(9, 3, "touch", 1, day(2023, 1, 2), 0)]
    second = [
        change(3, 1, "update", 6, day(2023, 2, 1), 1),  # moves to another month
        change(4, 2, "delete", None, None, 0),  # as old as the insert, but with a greater id
        change(5, 1, "update", 100, day(2023, 3, 1), -1),  # late: changes nothing
        change(6, 4, "insert", None, day(2023, 3, 1), 1),
        change(3, 1, "update", 6, day(2023, 2, 1), 1),
    ]
    out = tempfile.mkdtemp(prefix="ledgerlens-corrections-")
    tables = corrections.CorrectedRevenue(spark, out)
    tables.apply(spark.createDataFrame(first, columns), 0)
    assert [tuple(r) for r in corrections.read_revenue_under_corrections(spark, out).collect()] == [(2023, 1, 2, 5, Decimal("12.50"))]
    for _ in range(2):
        tables.apply(spark.createDataFrame(second, columns), 1)
        tables.fold(1)
        assert [tuple(r) for r in corrections.read_revenue_under_corrections(spark, out).collect()] == [(2023, 2, 1, 6, Decimal("15.00"))]
        invalid = {r.change_id: r.reason for r in corrections.read_invalid_changes(spark, out).collect()}
        assert invalid == {9: "unknown change type", 6: "missing quantity_ordered, price_each"}


def test_orders_meet_shipments_over_many_batches(spark, data_root):
    """Both tables arrive in files by quarter; the queries stop half-way and go on from their checkpoints."""
    data_dir = os.path.join(data_root, "sf0.01")
    source, out = (tempfile.mkdtemp(prefix=f"ledgerlens-fulfilment-{name}-") for name in ("in", "out"))
    times = {"order_headers": "order_date", "shipments": "shipped_at"}
    tables = {name: read_table(spark, data_dir, name).withColumn("quarter", F.date_trunc("quarter", time)) for name, time in times.items()}
    quarters = sorted(r[0] for r in tables["shipments"].select("quarter").distinct().collect())
    cut = quarters[len(quarters) // 2]

    def arrive(part):
        for name, table in tables.items():
            for quarter in part:
                table.filter(F.col("quarter") == F.lit(quarter)).drop("quarter").coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")

    def run():
        streams = [read_stream(spark, f"{source}/{name}.parquet", name, max_files_per_trigger=2) for name in times]
        for query in fulfilment.start_order_fulfilment(spark, *streams, out, late="100 days"):
            query.awaitTermination()

    arrive([q for q in quarters if q < cut])
    run()
    arrive([q for q in quarters if q >= cut])
    run()
    assert_same(fulfilment.read_order_fulfilment(spark, out), data_dir, jobs.ORDER_FULFILMENT_STREAM_SQL)
    ordered = {r.order_number: r.order_date for r in tables["order_headers"].filter("order_date IS NOT NULL").collect()}
    unmatched = fulfilment.read_unmatched_shipments(spark, out).collect()
    days = [(r.shipped_at.date() - ordered[r.order_number]).days for r in unmatched if r.order_number in ordered]
    assert len(unmatched) > len(days) and all(d < 0 or d >= 60 for d in days)
