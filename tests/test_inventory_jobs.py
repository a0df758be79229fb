"""Order book jobs against their SQL statement, on the plain and the odd tables."""

import os

import pytest

from ledgerlens.jobs import inventory as jobs
from tests.sql_check import assert_same

CASES = [
    (jobs.null_key_audit, jobs.NULL_KEY_AUDIT_SQL, None),
    (jobs.null_key_purge, jobs.NULL_KEY_PURGE_SQL, None),
    (jobs.low_stock, jobs.LOW_STOCK_SQL, None),
    (jobs.discount_low_stock, jobs.DISCOUNT_LOW_STOCK_SQL, None),
    (jobs.warehouse_closure_scenarios, jobs.WAREHOUSE_CLOSURE_SCENARIOS_SQL, None),
    (jobs.monthly_product_demand, jobs.MONTHLY_PRODUCT_DEMAND_SQL, None),
    (jobs.product_line_monthly_revenue, jobs.PRODUCT_LINE_MONTHLY_REVENUE_SQL, None),
    (jobs.customer_order_value, jobs.CUSTOMER_ORDER_VALUE_SQL, None),
    (jobs.sales_rep_revenue, jobs.SALES_REP_REVENUE_SQL, None),
    (jobs.open_order_shortfall, jobs.OPEN_ORDER_SHORTFALL_SQL, None),
    (jobs.inventory_reorganization_report, jobs.INVENTORY_REORGANIZATION_REPORT_SQL, None),
    (jobs.unsold_stock_value, jobs.UNSOLD_STOCK_VALUE_SQL, None),
    (jobs.order_book_integrity_audit, jobs.ORDER_BOOK_INTEGRITY_AUDIT_SQL, None),
    (jobs.rep_hierarchy_order_rollup, jobs.REP_HIERARCHY_ORDER_ROLLUP_SQL, None),
    (jobs.product_margin_report, jobs.PRODUCT_MARGIN_REPORT_SQL, None),
    (jobs.warehouse_capacity_use, jobs.WAREHOUSE_CAPACITY_USE_SQL, None),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, order):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, ordered_by=order)
