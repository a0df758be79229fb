"""Memory of a task stays bounded: more order lines are dealt to more tasks, whatever the session's shuffle partitions."""

import datetime
import uuid

import pytest

from ledgerlens.operators import forecast, inventory, sales_reports, stock_planning, tasks


@pytest.fixture
def order_book(spark):
    """400 made-up lines: 100 orders of the same four products, one line of them repeated."""
    products = spark.createDataFrame([(f"P{k}", f"line {k % 2}") for k in range(4)], "product_code string, product_line string")
    lines = [(n, f"P{k}", 2, k + 1) for n in range(1, 101) for k in range(4)]
    lines = spark.createDataFrame([*lines, lines[0]], "order_number bigint, product_code string, quantity_ordered int, price int")
    lines = lines.selectExpr("order_number", "product_code", "quantity_ordered", "CAST(price AS decimal(10,2)) AS price_each")
    orders = [(n, datetime.date(2024, 1 + n % 2, 5)) for n in range(1, 101)]
    return products, lines, spark.createDataFrame(orders, "order_number bigint, order_date date")


def most_tasks(spark, run):
    """What ``run`` returns, and the largest number of tasks of its stages."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "task sizes")
    try:
        rows = run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return rows, max(s.numTasks for s in stages if s)


def test_monthly_demand_is_dealt_by_lines(spark, order_book, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    _, lines, orders = order_book
    rows, most = most_tasks(spark, lambda: inventory.monthly_product_demand(lines, orders).collect())
    assert most >= 41
    found = {(r.product_code, r.month): (r.total_quantity, int(r.revenue), r.order_count) for r in rows}
    assert found[("P3", 1)] == (100, 400, 50)
    assert found[("P0", 2)] == (102, 102, 50)


def test_companions_are_dealt_by_pairs(spark, order_book, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    _, lines, orders = order_book
    rows, most = most_tasks(spark, lambda: stock_planning.product_companions(lines, orders, top=2).collect())
    assert most >= 60  # 100 orders with six pairs each
    found = {(r.product_code, r.companion_rank): (r.companion_code, r.pair_orders, r.lift) for r in rows}
    assert len(found) == 8
    assert found[("P0", 1)] == ("P1", 100, 1.0)
    assert found[("P3", 2)] == ("P1", 100, 1.0)


def test_monthly_line_units_are_dealt_by_lines(spark, order_book, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    rows, most = most_tasks(spark, lambda: forecast.monthly_line_units(*order_book).collect())
    assert most >= 41
    assert sorted((r.product_line, r.m % 12, r.units) for r in rows) == [
        ("line 0", 0, 200.0), ("line 0", 1, 202.0), ("line 1", 0, 200.0), ("line 1", 1, 200.0),
    ]


def test_product_line_sales_are_dealt_by_lines(spark, order_book, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    products, lines, _ = order_book
    rows, most = most_tasks(spark, lambda: inventory.product_line_sales(products, lines).collect())
    assert most >= 41
    assert sorted(map(tuple, rows)) == [("line 0", 100, 402), ("line 1", 100, 400)]


def test_sales_cube_is_dealt_by_lines(spark, order_book, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    products, lines, orders = order_book
    orders = orders.selectExpr("*", "order_number % 5 AS customer_number")
    # made-up customers: two of them have no representative
    accounts = [(n, n if n > 1 else None, f"country {n % 2}") for n in range(5)]
    accounts = spark.createDataFrame(accounts, "customer_number bigint, sales_rep_employee_number bigint, country string")
    rows, most = most_tasks(spark, lambda: sales_reports.sales_cube(products, lines, orders, accounts).collect())
    assert most >= 41
    found = {tuple(r)[:5]: (int(r.revenue), r.total_quantity, r.order_count, r.customer_count) for r in rows}
    assert len(found) == len(rows)
    january, february = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    assert found[("", None, None, None, None)] == (2002, 802, 100, 5)
    assert found[("product_line", "line 0", None, None, None)] == (802, 402, 100, 5)
    assert found[("sales_rep", None, None, None, None)] == (802, 322, 40, 2)
    assert found[("country,month", None, None, "country 1", february)] == (402, 162, 20, 2)
    assert found[("product_line,sales_rep,country,month", "line 1", 3, "country 1", january)] == (120, 40, 10, 1)
