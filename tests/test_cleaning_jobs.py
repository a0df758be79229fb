"""Property transfer jobs against their SQL statement, on the plain and the odd tables."""

import os

import pytest

from ledgerlens.jobs import cleaning as jobs
from ledgerlens.operators import cleaning as cln
from ledgerlens.sources import read_table
from tests.sql_check import assert_same


def _pipeline(spark, data_dir):
    return cln.clean_property_transfers(read_table(spark, data_dir, "property_transfers"))


CASES = [
    (jobs.standardize_date, jobs.STANDARDIZE_DATE_SQL, None),
    (jobs.fill_candidates, jobs.FILL_CANDIDATES_SQL, None),
    (jobs.fill_from_peers, jobs.FILL_FROM_PEERS_SQL, None),
    (jobs.split_property_address, jobs.SPLIT_PROPERTY_ADDRESS_SQL, None),
    (jobs.split_owner_address, jobs.SPLIT_OWNER_ADDRESS_SQL, None),
    (jobs.value_counts, jobs.VALUE_COUNTS_SQL, ["value_count"]),
    (jobs.recode_vacant, jobs.RECODE_VACANT_SQL, None),
    (jobs.find_duplicates, jobs.FIND_DUPLICATES_SQL, None),
    (jobs.remove_duplicates, jobs.REMOVE_DUPLICATES_SQL, None),
    (jobs.drop_unused, jobs.DROP_UNUSED_SQL, None),
    (_pipeline, jobs.CLEAN_PROPERTY_TRANSFERS_SQL, None),
    (jobs.property_sales_by_city_year, jobs.PROPERTY_SALES_BY_CITY_YEAR_SQL, None),
    (jobs.parcel_sale_history, jobs.PARCEL_SALE_HISTORY_SQL, None),
    (jobs.owner_state_distribution, jobs.OWNER_STATE_DISTRIBUTION_SQL, None),
    (jobs.fill_preview, jobs.FILL_PREVIEW_SQL, None),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, order):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, ordered_by=order)
