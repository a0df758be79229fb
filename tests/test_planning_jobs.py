"""Planning, report history and sale study jobs against SQL, brute force and small cases."""

import datetime
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import cleaning, inventory, pipelines, planning
from ledgerlens.operators import sale_studies, stock_planning
from ledgerlens.operators.running import sums_before
from ledgerlens.sources import SCHEMAS, read_table


def _table(spark, table, rows):
    """A table with the declared schema; columns that a made-up row lacks are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_sums_before_matches_a_loop(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.random() < 0.3), i, int(rng.integers(-5, 6))) for i in rng.permutation(500).tolist()]
    df = spark.createDataFrame(rows, "k int, i int, v int")
    got = {(r.k, r.i): r.before for r in sums_before(df, ["k"], [F.col("i").desc()], {"before": F.col("v")}).collect()}
    sums, expected = defaultdict(int), {}
    for k, i, v in sorted(rows, key=lambda r: -r[1]):
        expected[k, i] = sums[k]
        sums[k] += v
    assert got == expected


def test_allocation_serves_the_oldest_order_first(spark):
    products = _table(spark, "products", [
        {"product_code": "A", "product_name": "b", "quantity_in_stock": 99},
        {"product_code": "A", "product_name": "a", "quantity_in_stock": 10},
    ])
    day = datetime.date(2024, 1, 1)
    orders = _table(spark, "order_headers", [
        {"order_number": 1, "status": "On Hold"},
        {"order_number": 2, "order_date": day, "status": "In Process"},
        {"order_number": 3, "order_date": day - datetime.timedelta(1), "status": "In Process"},
        {"order_number": 4, "order_date": day, "status": "Shipped"},
    ])
    line = {"product_code": "A", "quantity_ordered": 6, "price_each": Decimal("1.00"), "order_line_number": 1}
    lines = _table(spark, "order_details", [
        *[line | {"order_number": n} for n in (1, 2, 2, 3, 4)], line | {"order_number": 3, "product_code": "unknown"},
    ])
    got = stock_planning.open_order_allocation(products, lines, orders).collect()
    assert {(r.order_number, r.allocated_quantity, r.backorder_quantity) for r in got} == {(3, 6, 0), (2, 4, 2), (1, 0, 6)}
    assert len(got) == 3


def test_abc_classes_without_any_revenue(spark):
    products = _table(spark, "products", [{"product_code": c} for c in ("B", "A", "A", None)])
    got = stock_planning.product_abc_classes(products, _table(spark, "order_details", [])).orderBy("revenue_rank").collect()
    assert [tuple(r) for r in got] == [("A", Decimal("0.00"), 1, None, "C"), ("B", Decimal("0.00"), 2, None, "C")]


def _check_plan(plan, products, warehouses):
    """No target takes more than its room, and no product without a target would fit anywhere."""
    units = defaultdict(int)
    for p in {tuple(r): r for r in products}.values():
        if p.product_code is not None and p.warehouse_code is not None:
            units[p.warehouse_code, p.product_code] += p.quantity_in_stock
    stock = defaultdict(int)
    for (warehouse, _), n in units.items():
        stock[warehouse] += n
    caps = {w.warehouse_code: w.warehouse_pct_cap for w in warehouses}
    room = {w: stock[w] * (100 - p) // p if 1 <= p <= 100 else 0 for w, p in caps.items()}
    assert {(r.closed_warehouse, r.product_code, r.units) for r in plan} == {
        (w, c, n) for (w, c), n in units.items() if n > 0 and w in caps
    }
    assert len({(r.closed_warehouse, r.product_code) for r in plan}) == len(plan)
    left = {closed: {w: r for w, r in room.items() if w != closed} for closed in caps}
    for r in plan:
        if r.target_warehouse is not None:
            left[r.closed_warehouse][r.target_warehouse] -= r.units
    assert all(n >= 0 for rooms in left.values() for n in rooms.values())
    assert all(r.units > max(left[r.closed_warehouse].values()) for r in plan if r.target_warehouse is None)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_relocation_plan_keeps_its_laws(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    products, warehouses = (read_table(spark, data_dir, t).collect() for t in ("products", "warehouses"))
    _check_plan(planning.warehouse_relocation_plan(spark, data_dir).collect(), products, warehouses)


def test_relocation_plan_with_tight_rooms(spark):
    rng = np.random.default_rng(5)
    products = _table(spark, "products", [
        {"product_code": f"P{i}", "warehouse_code": "abcd"[i % 4], "quantity_in_stock": int(rng.integers(0, 60))} for i in range(90)
    ])
    warehouses = _table(spark, "warehouses", [
        {"warehouse_code": w, "warehouse_pct_cap": p} for w, p in zip("abcdef", (70, 85, 100, 90, 0, 50))
    ])
    plan = stock_planning.warehouse_relocation_plan(products, warehouses).cache()
    _check_plan(plan.collect(), products.collect(), warehouses.collect())
    short = stock_planning.relocation_shortfall(plan).collect()
    assert len(short) == 4 and any(r.unplaced_units > 0 for r in short)
    plan.unpersist()


def test_quarter_levels_recover_known_prices_and_leave_unlinked_quarters_out():
    level = {8000: 0.0, 8001: 0.1, 8003: -0.2}
    pairs = [(8000, 8001, 3), (8001, 8003, 2), (8000, 8003, 1)]
    frame = pd.DataFrame(
        [(a, b, n, n * (level[b] - level[a])) for a, b, n in pairs] + [(8005, 8006, 4, 1.0)],
        columns=["sold", "resold", "n", "log_ratio"],
    )
    got = sale_studies.quarter_levels(frame)
    assert list(zip(got.year, got.quarter)) == [(2000, 1), (2000, 2), (2000, 4), (2001, 2), (2001, 3)]
    assert np.allclose(got.price_index[:3].astype(float), 100 * np.exp(list(level.values())))
    assert got.price_index[3:].isna().all() and list(got.resale_count) == [0, 3, 3, 0, 4]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_price_index_minimises_the_squared_errors(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    sales = {}
    for r in read_table(spark, data_dir, "property_transfers").collect():
        sales[r.parcel_id, r.sale_date, r.sale_price, r.legal_reference] = None
    parcels = defaultdict(list)
    for parcel, day, price, reference in sales:
        try:
            day = datetime.datetime.strptime(day, "%B %d, %Y")
            amount = int(price.replace("$", "").replace(",", ""))
        except ValueError:
            continue
        if amount > 0:
            parcels[parcel].append((day, amount, reference))
    pairs = []
    for sold in parcels.values():
        sold.sort()
        for (d0, p0, _), (d1, p1, _) in zip(sold, sold[1:]):
            q0, q1 = (d.year * 4 + (d.month - 1) // 3 for d in (d0, d1))
            if q0 != q1:
                pairs.append((q0, q1, np.log(p1 / p0)))
    quarters = sorted({q for a, b, _ in pairs for q in (a, b)})
    design = np.zeros((len(pairs), len(quarters)))
    for i, (a, b, _) in enumerate(pairs):
        design[i, quarters.index(b)], design[i, quarters.index(a)] = 1, -1
    levels = np.linalg.lstsq(design[:, 1:], np.array([y for *_, y in pairs]), rcond=None)[0]
    rows = cleaning.repeat_sales_price_index(spark, data_dir).orderBy("year", "quarter").collect()
    assert [r.year * 4 + r.quarter - 1 for r in rows] == quarters
    assert [r.resale_count for r in rows] == [sum(b == q for _, b, _ in pairs) for q in quarters]
    known = [(r.price_index, e) for r, e in zip(rows, 100 * np.exp([0.0, *levels])) if r.price_index is not None]
    assert known[0][0] == 100.0 and np.allclose(*zip(*known))


def test_price_index_without_resales_is_empty(spark):
    assert sale_studies.repeat_sales_price_index(_table(spark, "property_transfers", [])).isEmpty()


def test_published_table_is_found_by_its_database_only(spark, data_root):
    current = spark.catalog.currentDatabase()
    data_dir = os.path.join(data_root, "odd")
    first = pipelines.published_products(spark, data_dir, "shop_test").count()
    assert pipelines.published_products(spark, data_dir, "shop_test").count() == first > 0
    assert spark.catalog.currentDatabase() == current and not spark.catalog.tableExists("products")
    spark.catalog.setCurrentDatabase("SHOP_TEST")
    assert spark.table("Products").count() == first
    spark.catalog.setCurrentDatabase(current)
    by_folder, by_database = (inventory.low_stock(spark, source) for source in (data_dir, "database:Shop_Test"))
    assert by_folder.exceptAll(by_database).isEmpty() and by_folder.count() == by_database.count() > 0
