"""Approximate aggregates checked against exact answers computed by brute force in DuckDB."""

import os

import pytest

from ledgerlens.jobs import approximate as jobs
from tests.sql_check import duck


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_orders_within_five_percent(spark, data_dir):
    got = {r.product_line: r for r in jobs.approx_distinct_orders_per_line(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        """SELECT p.product_line, COUNT(DISTINCT d.order_number), SUM(d.quantity_ordered)
           FROM products p JOIN order_details d ON p.product_code = d.product_code GROUP BY 1"""
    ).fetchall()
    assert set(got) == {line for line, _, _ in exact}
    for line, orders, units in exact:
        assert abs(got[line].approx_orders - orders) <= 0.05 * orders
        assert got[line].total_quantity == units


def test_distinct_parcels_within_five_percent(spark, data_dir):
    got = {r.city: r.approx_parcels for r in jobs.approx_distinct_parcels_per_city(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        """WITH c AS (
             SELECT parcel_id, trim(substr(arg_min(property_address, unique_id),
                    strpos(arg_min(property_address, unique_id), ',') + 1)) AS city
             FROM property_transfers WHERE strpos(property_address, ',') > 0 GROUP BY parcel_id)
           SELECT city, COUNT(DISTINCT parcel_id) FROM c GROUP BY city"""
    ).fetchall()
    assert set(got) == {c for c, _ in exact}
    for city, n in exact:
        assert abs(got[city] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, data_dir):
    got = {r.product_line: r for r in jobs.approx_quantity_quantiles(spark, data_dir).collect()}
    con = duck(data_dir)
    rows = con.execute(
        """WITH cat AS (SELECT product_code, MIN(product_line) AS product_line FROM products
                        WHERE product_code IS NOT NULL GROUP BY 1)
           SELECT c.product_line, list(d.quantity_ordered ORDER BY d.quantity_ordered)
           FROM order_details d JOIN cat c ON d.product_code = c.product_code GROUP BY 1"""
    ).fetchall()
    assert set(got) == {line for line, _ in rows}
    for line, values in rows:
        n = len(values)
        assert got[line].line_count == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[line], name)
            # ranks (1-based) this value occupies among the sorted values
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = q * n
            assert first - 0.01 * n <= target <= last + 0.01 * n, (line, name, v, first, last, target)


def test_heavy_hitters_meet_bounds(spark, data_dir):
    got = {r.product_code: r.approx_share for r in jobs.approx_heavy_hitter_products(spark, data_dir).collect()}
    shares = dict(
        duck(data_dir).execute(
            """SELECT product_code, SUM(quantity_ordered)::DOUBLE / (SELECT SUM(quantity_ordered) FROM order_details)
               FROM order_details GROUP BY 1"""
        ).fetchall()
    )
    for code, share in shares.items():
        if share >= 0.01:
            assert code in got
        if share < 0.005:
            assert code not in got
    for code, est in got.items():
        assert abs(est - shares[code]) <= 0.001


def test_heavy_hitters_order(spark, data_root):
    rows = jobs.approx_heavy_hitter_products(spark, os.path.join(data_root, "sf0.01")).collect()
    values = [r.approx_share for r in rows]
    assert values == sorted(values, reverse=True) and values
