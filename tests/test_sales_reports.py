"""Retention, the sales cube, replayed stock and epidemic phases against SQL and brute force."""

import os
import random
from itertools import combinations, pairwise

import pytest

from ledgerlens.jobs import inventory
from ledgerlens.operators.phases import steady_phases
from tests.sql_check import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (inventory.customer_retention_cohorts, inventory.CUSTOMER_RETENTION_COHORTS_SQL),
        (inventory.sales_cube, inventory.SALES_CUBE_SQL),
    ],
    ids=["customer_retention_cohorts", "sales_cube"],
)
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_replayed_stock_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    stock = con.execute(
        "SELECT product_code, arg_min(quantity_in_stock, (product_name, quantity_in_stock)) FROM products WHERE product_code IS NOT NULL GROUP BY 1"
    )
    stock = dict(stock.fetchall())
    days = con.execute(
        "SELECT product_code, order_date, CAST(SUM(quantity_ordered) AS BIGINT) FROM order_details JOIN order_headers USING (order_number) "
        "WHERE order_date IS NOT NULL GROUP BY ALL ORDER BY 1, 2"
    )
    expected = []
    for code, day, demand in days.fetchall():
        if code in stock:
            before = stock[code]
            if before < demand:
                stock[code] = max(1000, demand)
                expected.append((code, day, before, demand, stock[code] - before, stock[code] - demand))
            stock[code] -= demand
    assert sorted(map(tuple, inventory.just_in_time_replay(spark, data_dir).collect())) == expected


def _misfit(values):
    middle = sorted(values)[(len(values) - 1) // 2]
    return sum(abs(v - middle) for v in values)


def test_phases_match_all_possible_cuts():
    rng = random.Random(2)
    for _ in range(200):
        values = rng.choices([0, 1, 5, -3, 100, 7, 20], k=rng.randint(1, 9))
        for cuts in range(len(values)):
            options = [(0, *cut, len(values)) for cut in combinations(range(1, len(values)), cuts)]
            least, starts = min((sum(_misfit(values[a:b]) for a, b in pairwise(cut)), cut[:-1]) for cut in options)
            if 5 * least <= _misfit(values):
                break
        assert steady_phases(values) == list(starts)
