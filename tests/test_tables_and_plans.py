"""Catalog helpers, upserts, ingest and snapshots. Inputs are made up or read
from the shared test tables."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import ingest, snapshots
from ledgerlens.plans.upsert import LatestTable, arrival_batches, year_of_arrival
from ledgerlens.sources.catalog import read_view
from ledgerlens.sources import (
    create_staging_table,
    create_view,
    drop_table,
    insert_select,
    new_run_dir,
    read_table,
    scan_namespaced,
)


def test_staging_table_insert_view_and_drop(spark):
    location = new_run_dir(spark, "test-staging")
    schema = "id bigint, amount decimal(10,0)"
    from pyspark.sql.types import StructType

    st = StructType.fromDDL(schema)
    for _ in range(2):
        create_staging_table(spark, "test_staging", st, location + f"/{random.random()}")
        insert_select(spark.createDataFrame([(1, "12")], "a int, b string"), "test_staging")
        insert_select(spark.createDataFrame([(2, "7")], "a int, b string"), "test_staging")
        got = sorted(tuple(r) for r in spark.table("test_staging").collect())
        assert [(a, int(b)) for a, b in got] == [(1, 12), (2, 7)]
    create_view(spark, "test_view", "SELECT id FROM test_staging WHERE id > 1")
    assert [r.id for r in spark.table("test_view").collect()] == [2]
    assert scan_namespaced(spark, "default", "test_staging").count() == 2
    current = spark.catalog.currentDatabase()
    drop_table(spark, "test_view")
    drop_table(spark, "test_staging")
    drop_table(spark, "test_staging", if_exists=True)
    assert spark.catalog.currentDatabase() == current
    assert not spark.catalog.tableExists("test_staging")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_table_order_independent_and_idempotent(spark, data_root):
    reports = read_table(spark, os.path.join(data_root, "odd"), "case_reports")
    batches = arrival_batches(reports, F.month("reported_at"), "m")
    forward = LatestTable(spark, new_run_dir(spark, "test-upsert"), ["location", "date"])
    forward.merge_all(batches)
    backward = LatestTable(spark, new_run_dir(spark, "test-upsert"), ["location", "date"])
    backward.merge_all(list(reversed(batches)))
    expected = _sorted(forward.current())
    assert expected == _sorted(backward.current())
    # merging a batch again, and resuming a finished loop, change nothing
    forward.merge(*reversed(batches[0]))
    forward.merge_all(batches)
    assert _sorted(forward.current()) == expected
    keys = forward.current().select("location", "date")
    assert keys.count() == keys.distinct().count() == reports.select("location", "date").distinct().count()


def test_latest_table_resumes_after_a_stop(spark, data_root):
    reports = read_table(spark, os.path.join(data_root, "odd"), "vaccination_reports")
    batches = arrival_batches(reports, F.year("reported_at"), "y")
    table = LatestTable(spark, new_run_dir(spark, "test-upsert"), ["iso_code", "date"], ascending_ties=["location"])
    table.merge(batches[0][1], batches[0][0])
    assert table.merged_batches() == {batches[0][0]}
    table.merge_all(batches)
    assert table.merged_batches() == {b for b, _ in batches}
    whole = LatestTable(spark, new_run_dir(spark, "test-upsert"), ["iso_code", "date"], ascending_ties=["location"])
    whole.merge(reports, "all")
    assert _sorted(table.current()) == _sorted(whole.current())


def test_ingest_partitions_the_input(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "case_reports")
    path = new_run_dir(spark, "test-ingest")
    for _ in range(2):  # a rerun into the same folder writes nothing twice
        ingest.ingest_case_reports(raw, path)
        valid = ingest.read_valid(spark, path, ingest.CASE_TYPED)
        quarantine = ingest.read_quarantine(spark, path, raw.columns)
        assert valid.count() + quarantine.count() == raw.count()
    assert quarantine.filter(F.col("reason") == "").count() == 0
    assert quarantine.count() > 0
    # quarantined rows are input rows, unchanged
    assert quarantine.drop("reason").exceptAll(raw).count() == 0


def test_catalog_snapshot_rerun_is_stable(spark, data_root):
    products = read_table(spark, os.path.join(data_root, "odd"), "products")
    path = new_run_dir(spark, "test-catalog")
    first = _sorted(snapshots.maintain_catalog(spark, products, path))
    second = _sorted(snapshots.maintain_catalog(spark, products, path))
    assert first == second
    assert len(first) == products.filter("product_code IS NOT NULL").count()


def test_bucketed_log_reads_only_the_touched_buckets(spark, data_root):
    import contextlib
    import io

    reports = read_table(spark, os.path.join(data_root, "odd"), "case_reports")
    table = LatestTable(spark, new_run_dir(spark, "test-buckets"), ["location", "date"],
                        bucket_by=lambda: F.col("location"), buckets=8)
    batches = arrival_batches(reports, F.year("reported_at"), "y")
    table.merge_all(batches)
    touched = table.touched_buckets(batches[0][1])
    assert 0 < len(touched) <= 8
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        table.log(touched).explain()
    assert re.search(r"PartitionFilters: \[merge_bucket#\d+ IN \(", plan.getvalue())
    # the touched buckets hold every version of the batch's keys
    keys = batches[0][1].select("location", "date").distinct()
    assert keys.join(table.log(touched), ["location", "date"], "left_anti").count() == 0
    assert _sorted(table.current()) == _sorted(table.reduce(table.log()))


def test_result_log_fold_keeps_state_and_survives_a_replay(spark):
    from ledgerlens.streaming.results import ResultLog

    log = ResultLog(spark, new_run_dir(spark, "test-results"), ["k"])
    # made-up micro-batches: (key, value) rows changed by each batch
    batches = {0: [("a", 1), ("b", 1)], 1: [("a", 2)], 2: [("c", 5)], 3: [("b", 7)], 4: [("a", 9)]}
    for batch_id, rows_ in batches.items():
        log.write(spark.createDataFrame(rows_, "k string, v int"), batch_id)
        if batch_id == 2:
            log.fold(2)
    expected = {"a": 9, "b": 7, "c": 5}
    assert {r.k: r.v for r in log.current().collect()} == expected
    # reads start at the fold: batches 0 and 1 are no longer read
    assert log.log().filter("stream_batch < 5").count() == 0
    # a replay of batch 2 (its rows, then the fold again) changes nothing
    log.write(spark.createDataFrame(batches[2], "k string, v int"), 2)
    log.fold(2)
    assert {r.k: r.v for r in log.current().collect()} == expected


def test_latest_table_fold_keeps_state(spark, data_root):
    reports = read_table(spark, os.path.join(data_root, "odd"), "case_reports")
    batches = arrival_batches(reports, F.year("reported_at"), "y")
    table = LatestTable(spark, new_run_dir(spark, "test-fold"), ["location", "date"],
                        bucket_by=lambda: F.col("location"), buckets=4)
    table.merge_all(batches[:2])
    table.fold(batches[1][0])
    table.merge_all(batches)
    whole = LatestTable(spark, new_run_dir(spark, "test-fold"), ["location", "date"])
    whole.merge(reports, "all")
    assert _sorted(table.current()) == _sorted(whole.current())
    assert table.merged_batches() >= {b for b, _ in batches}


def _reports(spark, rows):
    """Made-up case reports: location, value and arrival time in UTC."""
    df = spark.createDataFrame(rows, "location string, value int, at string")
    return df.select("location", "value", F.to_timestamp(F.concat("at", F.lit("+00:00")), "yyyy-MM-dd HH:mmXXX").alias("reported_at"))


def test_arrival_years_hold_every_row_in_any_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            table = LatestTable(spark, new_run_dir(spark, "test-zones"), ["location"])
            rows = _reports(spark, [("a", 1, "2021-01-01 03:00"), ("b", 2, "2021-12-31 22:00"), ("c", 3, None)])
            table.merge_split(rows, year_of_arrival("reported_at"))
            assert table.merged_batches() == {"arrived-2021", "none"} and table.current().count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_split_merge_goes_on_with_the_last_batch(spark):
    table = LatestTable(spark, new_run_dir(spark, "test-split"), ["location"])
    rows = [("a", 1, "2020-05-01 00:00"), ("b", 2, "2021-05-01 00:00")]
    table.merge_split(_reports(spark, rows), year_of_arrival("reported_at"))
    # the last year has grown, and a merged year (which never grows) is not read again
    grown = [("never", 0, "2020-06-01 00:00"), *rows, ("a", 3, "2021-06-01 00:00"), ("c", 4, "2022-01-01 00:00")]
    for fold in (False, True, False):
        table.merge_split(_reports(spark, grown), year_of_arrival("reported_at"))
        assert sorted((r.location, r.value) for r in table.current().collect()) == [("a", 3), ("b", 2), ("c", 4)]
        if fold:
            table.fold("arrived-2022")


def test_batches_merged_after_a_fold_count_whatever_their_name(spark):
    table = LatestTable(spark, new_run_dir(spark, "test-late-batch"), ["location"])
    table.merge(_reports(spark, [("a", 1, "2021-05-01 00:00")]), "y-2021")
    table.fold("y-2021")
    table.merge(_reports(spark, [("b", 2, "2020-05-01 00:00"), ("a", 0, "2020-05-01 00:00")]), "y-2020")
    expected = [("a", 1), ("b", 2)]
    assert sorted((r.location, r.value) for r in table.current().collect()) == expected
    assert table.merged_batches() == {"y-2020", "y-2021"}
    table.fold("y-2020")
    table.merge(_reports(spark, [("c", 3, "2019-05-01 00:00")]), "y-2019")
    assert sorted((r.location, r.value) for r in table.current().collect()) == [*expected, ("c", 3)]


def test_another_bucket_count_is_refused(spark):
    path = new_run_dir(spark, "test-bucket-count")
    start = lambda n: LatestTable(spark, path, ["location"], bucket_by=lambda: F.col("location"), buckets=n)
    start(4).merge(_reports(spark, [("a", 1, "2021-05-01 00:00")]), "b1")
    with pytest.raises(ValueError, match="4 buckets"):
        start(8).merge(_reports(spark, [("a", 2, "2021-06-01 00:00")]), "b2")
    assert start(4).current().count() == 1


def test_view_shows_rows_appended_later(spark):
    path = new_run_dir(spark, "test-view")
    spark.range(2).write.parquet(path)
    assert create_view(spark, "appended_rows", spark.read.parquet(path)).count() == 2
    spark.range(2).write.mode("append").parquet(path)
    assert read_view(spark, "appended_rows").count() == 4
