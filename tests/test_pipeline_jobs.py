"""Jobs that write (ingest, upserts, staging, views, snapshots) against their SQL statement."""

import os

import pytest

from ledgerlens.jobs import pipelines as jobs
from tests.sql_check import assert_same

CASES = [
    (jobs.case_report_ingest, jobs.CASE_REPORT_INGEST_SQL),
    (jobs.vaccination_report_ingest, jobs.VACCINATION_REPORT_INGEST_SQL),
    (jobs.order_book_ingest, jobs.ORDER_BOOK_INGEST_SQL),
    (jobs.case_report_upsert, jobs.CASE_REPORT_UPSERT_SQL),
    (jobs.vaccination_report_upsert, jobs.VACCINATION_REPORT_UPSERT_SQL),
    (jobs.vaccination_coverage_staged, jobs.VACCINATION_COVERAGE_STAGED_SQL),
    (jobs.vaccination_coverage_view, jobs.VACCINATION_COVERAGE_VIEW_SQL),
    (jobs.property_transfer_cleaning, jobs.PROPERTY_TRANSFER_CLEANING_SQL),
    (jobs.product_catalog_maintenance, jobs.PRODUCT_CATALOG_MAINTENANCE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job", [jobs.vaccination_coverage_staged, jobs.vaccination_coverage_view])
def test_runs_twice_in_one_session(spark, data_root, job):
    data_dir = os.path.join(data_root, "odd")
    first = sorted(map(tuple, job(spark, data_dir).collect()), key=repr)
    second = sorted(map(tuple, job(spark, data_dir).collect()), key=repr)
    assert first == second and first
