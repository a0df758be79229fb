"""Hand-worked small cases. Every input row here is made up for the test."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlens.functions import (
    after_first,
    before_first,
    field_repeat_last,
    leading_integer,
    leading_number,
    parse_day_first,
    parse_month_name,
    strict_integer,
    substring,
)
from ledgerlens.operators import cleaning, epidemic, inventory, sketches
from ledgerlens.operators.rows import add_column
from ledgerlens.operators.hierarchy import chain_totals, rep_hierarchy_order_rollup
from ledgerlens.sources import SCHEMAS


def _df(spark, table, rows):
    """A table with the declared schema; unspecified columns are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def _col_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


# --- column helpers -----------------------------------------------------------------------------

def test_leading_integer(spark):
    got = _col_values(spark, ["12", "", "12.7", "12ab", "x", None, " 7", "-3", "99999999999999999999"], leading_integer)
    assert got == [12, 0, 12, 12, 0, None, 7, -3, 0]


def test_leading_number(spark):
    assert _col_values(spark, ["12.5x", "", "1e3", None, "-.5"], leading_number) == [12.5, 0.0, 1000.0, None, -0.5]


def test_strict_integer(spark):
    df = spark.createDataFrame([(v,) for v in ["12", "12.0", "", None, "1.5", "x", "+4"]], "v string")
    ok, value = strict_integer("v", allow_zero_fraction=True)
    assert [tuple(r) for r in df.select(ok, value).collect()] == [
        (True, 12), (True, 12), (True, None), (True, None), (False, None), (False, None), (True, 4)
    ]


def test_parse_day_first(spark):
    got = _col_values(spark, ["1/2/2021", "01/02/2021", "31/02/2021", "2021-02-01", "1/2/21", None], parse_day_first)
    d = datetime.date(2021, 2, 1)
    assert got == [d, d, None, None, None, None]


def test_parse_month_name(spark):
    got = _col_values(
        spark, ["April 9, 2013", "junk", "APRIL 9, 2013", "2013-04-09", "February 30, 2013", "April 9, 2013 x"],
        parse_month_name,
    )
    d = datetime.date(2013, 4, 9)
    assert got == [d, None, d, None, None, None]


def test_splits(spark):
    values = ["1 X ST, TOWN", "LOT", "a,b,c", "", None]
    assert _col_values(spark, values, before_first) == ["1 X ST", "", "a", "", None]
    assert _col_values(spark, values, after_first) == [" TOWN", "LOT", "b,c", "", None]
    owner = ["a, b, c", "a, b", "", "a", None]
    assert _col_values(spark, owner, lambda c: field_repeat_last(c, 2)) == [" b", " b", "", "a", None]
    assert _col_values(spark, owner, lambda c: field_repeat_last(c, 3)) == [" c", " b", "", "a", None]


def test_substring_length_below_one(spark):
    assert _col_values(spark, ["abc", None], lambda c: substring(c, 1, 0)) == ["", None]
    assert _col_values(spark, ["abc"], lambda c: substring(c, 2)) == ["bc"]


# --- epidemic ----------------------------------------------------------------------------------------

def test_case_fatality_small(spark):
    rows = [
        {"location": "World", "date": "01/01/2021", "total_deaths": "5", "total_cases": 200},
        {"location": "WORLD", "date": "02/01/2021", "total_deaths": "", "total_cases": 10},
        {"location": "world", "date": "03/01/2021", "total_deaths": "1", "total_cases": 0},
        {"location": "World ", "date": "03/01/2021", "total_deaths": "1", "total_cases": 1},
    ]
    out = epidemic.case_fatality(_df(spark, "case_reports", rows), "World").orderBy("date").collect()
    assert [r.death_pct for r in out] == [2.5, 0.0, None]


def test_deaths_are_numeric_maxima(spark):
    rows = [
        {"continent": "Asia", "location": "A", "total_deaths": "9"},
        {"continent": "Asia", "location": "A", "total_deaths": "100"},
        {"continent": "Asia", "location": "B", "total_deaths": "40"},
        {"continent": "", "location": "Asia", "total_deaths": "999"},
    ]
    cases = _df(spark, "case_reports", rows)
    assert {r.location: r.death_count for r in epidemic.deaths_by_location(cases).collect()} == {"A": 100, "B": 40}
    assert [tuple(r) for r in epidemic.deaths_by_continent(cases).collect()] == [("Asia", 100)]


def test_continent_filters_and_rolling_orders(spark):
    cases = _df(spark, "case_reports", [
        {"continent": c, "location": "L", "date": d, "population": "100"}
        for c in ("Asia", "", None) for d in ("31/01/2021", "01/02/2021", "02/02/2021")
    ])
    vacc = _df(spark, "vaccination_reports", [
        {"location": "L", "date": "31/01/2021", "new_vaccinations": "10"},
        {"location": "L", "date": "01/02/2021", "new_vaccinations": "5"},
        {"location": "L", "date": "02/02/2021", "new_vaccinations": ""},
    ])
    assert epidemic.cases_with_vaccinations(cases, vacc).count() == 6
    text_order = {r.date: r.rolling_vaccinations for r in epidemic.rolling_vaccinations(cases, vacc).collect()}
    assert text_order == {"31/01/2021": 15, "01/02/2021": 5, "02/02/2021": 5}
    chrono = {r.date.isoformat(): r.rolling_vaccinations for r in epidemic.coverage_series(cases, vacc).collect()}
    assert chrono == {"2021-01-31": 10, "2021-02-01": 15, "2021-02-02": 15}


def test_latest_reports_pick_newest(spark):
    t = datetime.datetime
    cases = _df(spark, "case_reports", [
        {"location": "L", "date": "01/01/2021", "new_cases": 1, "reported_at": t(2021, 1, 2)},
        {"location": "L", "date": "01/01/2021", "new_cases": 7, "reported_at": t(2021, 3, 1)},
        {"location": "L", "date": "01/01/2021", "new_cases": 3, "reported_at": t(2021, 2, 1)},
    ])
    assert [r.new_cases for r in epidemic.latest_reports(cases, ["location", "date"]).collect()] == [7]


# --- inventory ----------------------------------------------------------------------------------------

def test_low_stock_and_discount(spark):
    products = _df(spark, "products", [
        {"product_code": str(i), "quantity_in_stock": s, "buy_price": Decimal("10.99")}
        for i, s in enumerate([0, 1, 499, 500, 999, 1000, None])
    ])
    assert sorted(r.quantity_in_stock for r in inventory.low_stock(products).collect()) == [1, 499, 500, 999]
    prices = {r.product_code: r.buy_price for r in inventory.discount_low_stock(products).collect()}
    assert prices == {"0": Decimal("10.99"), "1": Decimal("8.79"), "2": Decimal("8.79"), "3": Decimal("10.99"),
                      "4": Decimal("10.99"), "5": Decimal("10.99"), "6": Decimal("10.99")}


def test_reorder_quantity(spark):
    products = _df(spark, "products", [
        {"product_code": "a", "quantity_in_stock": 900},
        {"product_code": "b", "quantity_in_stock": 1000},
        {"product_code": "c", "quantity_in_stock": 1001},
    ])
    lines = _df(spark, "order_details", [{"order_number": 1, "product_code": c, "quantity_ordered": 30} for c in "abc"])
    orders = _df(spark, "order_headers", [{"order_number": 1, "order_date": datetime.date(2021, 1, 1)}])
    got = {r.product_code: r.reorder_quantity for r in inventory.reorder_quantity(products, lines, orders).collect()}
    assert got == {"a": 70, "b": -30}


def test_non_moving_and_never_sold(spark):
    products = _df(spark, "products", [
        {"product_code": "A", "quantity_in_stock": 1},
        {"product_code": "B", "quantity_in_stock": 2},
        {"product_code": None, "quantity_in_stock": 3},
    ])
    lines = _df(spark, "order_details", [{"order_number": 0, "product_code": "B", "quantity_ordered": 1}])
    assert sorted(str(r.product_code) for r in inventory.non_moving(products, lines).collect()) == ["A", "B", "None"]
    assert sorted(str(r.product_code) for r in inventory.never_sold(products, lines).collect()) == ["A", "None"]


def test_low_turnover(spark):
    products = _df(spark, "products", [
        {"product_code": c, "product_name": c, "quantity_in_stock": s} for c, s in (("a", 100), ("b", 100), ("c", 0))
    ])
    lines = _df(spark, "order_details", [
        {"order_number": 1, "product_code": c, "quantity_ordered": q} for c, q in (("a", 49), ("b", 50), ("c", 5))
    ])
    assert [(r.product_code, r.turnover) for r in inventory.low_turnover(products, lines).collect()] == [("a", 0.49)]


def test_recent_slow_movers(spark):
    products = _df(spark, "products", [
        {"product_code": c, "product_name": c, "quantity_in_stock": 100} for c in "ABC"
    ])
    lines = _df(spark, "order_details", [
        {"order_number": 1, "product_code": "A", "quantity_ordered": 10},
        {"order_number": 2, "product_code": "B", "quantity_ordered": 10},
    ])
    orders = _df(spark, "order_headers", [
        {"order_number": 1, "order_date": datetime.date(2001, 2, 28)},
        {"order_number": 2, "order_date": datetime.date(2001, 2, 27)},
        {"order_number": 3, "order_date": datetime.date(2001, 8, 31)},
    ])
    out = inventory.recent_slow_movers(products, lines, orders).collect()
    assert [(r.product_code, r.turnover) for r in out] == [("A", 0.1)]


def test_warehouse_codes_match_exactly(spark):
    products = _df(spark, "products", [
        {"product_code": "p1", "warehouse_code": "a", "quantity_in_stock": 5},
        {"product_code": "p2", "warehouse_code": "A", "quantity_in_stock": 7},
        {"product_code": "p1", "warehouse_code": "a", "quantity_in_stock": 5},
    ])
    warehouses = _df(spark, "warehouses", [{"warehouse_code": "a", "warehouse_name": "North"},
                                           {"warehouse_code": "b", "warehouse_name": "South"}])
    summary = inventory.warehouse_summary(products, warehouses, "A").collect()
    assert [(r.warehouse_code, r.total_inventory, r.total_products) for r in summary] == [("a", 10, 1)]
    scenarios = {r.warehouse_code: r for r in inventory.warehouse_closure_scenarios(warehouses, products).collect()}
    assert scenarios["a"].inventory_share == 1.0 and scenarios["b"].total_inventory == 0
    assert scenarios["b"].avg_inventory is None


# --- cleaning -------------------------------------------------------------------------------------------

def _transfers(spark, rows):
    return _df(spark, "property_transfers", rows)


def test_fill_candidates_and_fill_from_peers(spark):
    df = _transfers(spark, [
        {"unique_id": i, "parcel_id": "P", "property_address": a} for i, a in ((1, ""), (2, "A"), (3, "B"), (4, None))
    ] + [{"unique_id": 5, "parcel_id": "Q", "property_address": ""}, {"unique_id": 6, "parcel_id": None, "property_address": ""}])
    pairs = cleaning.fill_candidates(df).collect()
    assert sorted(r.donor_unique_id for r in pairs) == [2, 3, 4]
    filled = {r.unique_id: r.property_address for r in cleaning.fill_from_peers(df).collect()}
    assert filled == {1: "A", 2: "A", 3: "B", 4: None, 5: "", 6: ""}
    again = cleaning.fill_from_peers(cleaning.fill_from_peers(df))
    assert {r.unique_id: r.property_address for r in again.collect()} == filled


def test_value_counts_and_recode(spark):
    df = _transfers(spark, [{"unique_id": i, "sold_as_vacant": v} for i, v in enumerate(["No", "No", "Y", None])])
    assert {r.sold_as_vacant: r.value_count for r in cleaning.value_counts(df).collect()} == {"No": 2, "Y": 1, None: 0}
    df = _transfers(spark, [{"unique_id": i, "sold_as_vacant": v} for i, v in enumerate(["Y", "y", "N", "Yes", None, " No"])])
    once = cleaning.recode_vacant(df)
    assert [r.sold_as_vacant for r in once.orderBy("unique_id").collect()] == ["Yes", "Yes", "No", "Yes", None, " No"]
    assert cleaning.recode_vacant(once).orderBy("unique_id").collect() == once.orderBy("unique_id").collect()


def test_duplicates_with_null_keys(spark):
    rows = [{"unique_id": i, "parcel_id": "P", "property_address": None, "sale_date": "May 1, 2014",
             "sale_price": "100", "legal_reference": "L1"} for i in (7, 3, 9)]
    rows.append({"unique_id": 4, "parcel_id": "P", "property_address": "X", "sale_date": "May 1, 2014",
                 "sale_price": "100", "legal_reference": "L1"})
    df = _transfers(spark, rows)
    dups = {r.unique_id: r.row_num for r in cleaning.find_duplicates(df).collect()}
    assert dups == {7: 2, 9: 3}
    kept = sorted(r.unique_id for r in cleaning.remove_duplicates(df).collect())
    assert kept == [3, 4]
    assert sorted(kept + list(dups)) == [3, 4, 7, 9]


def test_duplicate_numbering_independent_of_bucket_size(spark):
    # made-up groups: 3 keys, ids spread so that narrow buckets split every group
    rows = [{"unique_id": i * 7 + 1, "parcel_id": f"P{i % 3}", "sale_date": "x", "sale_price": "1",
             "legal_reference": "L"} for i in range(60)]
    df = _transfers(spark, rows)
    wide = sorted(tuple(r) for r in cleaning.find_duplicates(df).select("unique_id", "row_num").collect())
    narrow = sorted(tuple(r) for r in cleaning.find_duplicates(df, bucket_bits=2).select("unique_id", "row_num").collect())
    assert wide == narrow and len(wide) == 57


def test_cleaning_order_matters(spark):
    # the copy lost its address; filling first makes it a duplicate of the original
    rows = [
        {"unique_id": 1, "parcel_id": "P", "property_address": "1 A ST, TOWN", "sale_date": "May 1, 2014",
         "sale_price": "5", "legal_reference": "L", "owner_address": "1 A ST, TOWN, TN", "sold_as_vacant": "N"},
        {"unique_id": 2, "parcel_id": "P", "property_address": "", "sale_date": "May 1, 2014",
         "sale_price": "5", "legal_reference": "L", "owner_address": "1 A ST, TOWN, TN", "sold_as_vacant": "N"},
    ]
    out = cleaning.clean_property_transfers(_transfers(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.unique_id, r.property_street, r.property_city, r.owner_state, r.sold_as_vacant) == (
        1, "1 A ST", " TOWN", " TN", "No"
    )
    assert r.sale_date == datetime.date(2014, 5, 1)


def test_exact_median(spark):
    df = spark.createDataFrame([("a", v) for v in (1, 3, 2)] + [("b", v) for v in (1, 2, 3, 10)], "g string, v int")
    assert {r.g: r.m for r in cleaning.exact_median(df, ["g"], "v", "m").collect()} == {"a": 2.0, "b": 2.5}


# --- hierarchy and sketches -------------------------------------------------------------------------

def test_hierarchy_with_loop_and_unknown_manager(spark):
    employees = _df(spark, "employees", [
        {"employee_number": n, "reports_to": m} for n, m in ((1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99))
    ])
    customers = _df(spark, "customer_accounts", [
        {"customer_number": c, "sales_rep_employee_number": e} for c, e in ((10, 3), (11, 2), (12, 4))
    ])
    orders = _df(spark, "order_headers", [
        {"order_number": o, "customer_number": c} for o, c in ((1, 10), (2, 10), (3, 11), (4, 12))
    ])
    got = {r.employee_number: (r.direct_orders, r.team_size, r.team_orders, r.depth)
           for r in rep_hierarchy_order_rollup(employees, customers, orders).collect()}
    assert got == {
        1: (0, 3, 3, 0), 2: (1, 2, 3, 1), 3: (2, 1, 2, 2),
        4: (1, 2, 1, None), 5: (0, 2, 1, None), 6: (0, 1, 0, 0),
    }


def test_hierarchy_of_a_long_chain_and_a_long_loop(spark):
    # made-up staff: 1 leads a chain of 3000; 4001 to 4700 report in a ring, 4800 to one of them
    chain = [(n, n - 1 if n > 1 else None) for n in range(1, 3001)]
    ring = [(n, n + 1 if n < 4700 else 4001) for n in range(4001, 4701)] + [(4800, 4100)]
    staff = spark.createDataFrame([(e, m, 1) for e, m in chain + ring], "employee_number bigint, manager bigint, direct_orders bigint")
    got = {r.employee_number: (r.team, r.orders, r.depth) for r in chain_totals(staff).collect()}
    expected = {n: (3001 - n, 3001 - n, n - 1) for n, _ in chain} | {n: (701, 701, None) for n, _ in ring}
    assert got == expected | {4800: (1, 1, None)}


def test_heavy_hitters_are_exact(spark):
    # made-up lines: one hot code, a few warm ones and a long tail
    rows = [Row(product_code="HOT", quantity_ordered=5)] * 300
    rows += [Row(product_code=f"W{i}", quantity_ordered=3) for i in range(5) for _ in range(40)]
    rows += [Row(product_code=f"T{i}", quantity_ordered=1) for i in range(500)]
    total = 300 * 5 + 5 * 40 * 3 + 500
    got = sketches.approx_heavy_hitter_products(spark.createDataFrame(rows).repartition(4), 0.04).collect()
    assert got[0] == ("HOT", 1500 / total)
    assert {tuple(r) for r in got[1:]} == {(f"W{i}", 120 / total) for i in range(5)}


def test_calendar_and_text_helpers(spark):
    from ledgerlens.functions import (
        equals_ignore_case,
        hours_since_utc_midnight,
        locate,
        month_of,
        months_back,
        safe_ratio,
        substring_index,
        whole_dollars,
    )

    dates = spark.createDataFrame(
        [(datetime.date(2001, 8, 31),), (datetime.date(2001, 3, 31),), (datetime.date(2000, 8, 31),)], "d date"
    )
    back = [r[0] for r in dates.select(months_back("d", 6)).collect()]
    assert back == [datetime.date(2001, 2, 28), datetime.date(2000, 9, 30), datetime.date(2000, 2, 29)]
    assert [r[0] for r in dates.select(month_of("d")).collect()] == [8, 3, 8]
    assert _col_values(spark, ["$125,400", "125400", "12.5", None, "x"], whole_dollars) == [125400, 125400, None, None, None]
    assert _col_values(spark, ["Ümlaut", "ümlaut", "UMLAUT"], lambda c: equals_ignore_case(c, "ümlaut")) == [True, True, False]
    assert _col_values(spark, ["a,b,c", "abc", None], lambda c: locate(",", c)) == [2, 0, None]
    assert _col_values(spark, ["a,b,c"], lambda c: substring_index(c, ",", -2)) == ["b,c"]
    ts = spark.createDataFrame(
        [(datetime.datetime(2021, 1, 3, 12, 0), datetime.date(2021, 1, 1))], "ts timestamp, d date"
    )
    # the session runs in UTC, so 12:00 on the 3rd is 60 hours after midnight of the 1st
    assert ts.select(hours_since_utc_midnight("ts", "d")).first()[0] == 60.0
    ratios = spark.createDataFrame([(1, 4), (1, 0), (None, 2)], "a int, b int")
    assert [r[0] for r in ratios.select(safe_ratio("a", "b", 100.0)).collect()] == [25.0, None, None]


def test_fill_preview_counts_peers_and_donors(spark):
    df = _transfers(spark, [
        {"unique_id": i, "parcel_id": "P", "property_address": a} for i, a in ((1, ""), (2, "A"), (3, "B"), (4, None))
    ] + [{"unique_id": 5, "parcel_id": "Q", "property_address": ""}, {"unique_id": 6, "parcel_id": None, "property_address": ""}])
    got = {r.unique_id: (r.peer_count, r.donor_count, r.donor_unique_id, r.filled_address)
           for r in cleaning.fill_preview(df).collect()}
    assert got == {1: (3, 2, 2, "A"), 5: (0, 0, None, ""), 6: (0, 0, None, "")}


def test_order_book_reports(spark):
    """A made-up order book: P1 and P2 sold, P3 never; one row without a code; one order is missing."""
    products = _df(spark, "products", [
        {"product_code": c, "product_name": n, "product_line": l, "quantity_in_stock": s, "warehouse_code": w}
        for c, n, l, s, w in [("P1", "A", "L1", 10, "a"), ("P2", "B", "L1", 5, "b"), ("P3", "C", "L2", 7, "a"), (None, "D", "L2", 1, "a")]
    ])
    lines = _df(spark, "order_details", [
        {"order_number": o, "product_code": c, "quantity_ordered": q}
        for o, c, q in [(1, "P1", 3), (1, "P1", 3), (2, "P1", 4), (2, "P2", 4), (3, "P2", 9), (9, "P2", 1)]
    ])
    orders = _df(spark, "order_headers", [
        {"order_number": 1, "order_date": datetime.date(2021, 1, 5), "customer_number": 1},
        {"order_number": 2, "order_date": datetime.date(2022, 1, 7), "customer_number": 1},
        {"order_number": 3, "customer_number": 2},
    ])
    customers = _df(spark, "customer_accounts", [{"customer_number": 1, "sales_rep_employee_number": 7}, {"customer_number": 2}])
    employees = _df(spark, "employees", [{"employee_number": 7}, {"employee_number": 8}])
    warehouses = _df(spark, "warehouses", [{"warehouse_code": c} for c in "abf"])

    def rows(df, *columns):
        return [tuple(r) for r in df.select(*columns).collect()]

    assert rows(inventory.top_demand(products, lines), "product_code", "total_quantity") == [("P2", 14), ("P1", 10)]
    assert rows(inventory.product_line_sizes(products), "product_line", "total_products") == [("L2", 1), ("L1", 2)]
    sold = rows(inventory.stock_vs_sales(products, lines), "product_name", "total_quantity")
    assert sold[:2] == [("B", 14), ("A", 10)] and set(sold[2:]) == {("C", None), ("D", None)}
    assert rows(inventory.product_line_sales(products, lines), "product_line", "total_orders", "total_quantity") == [("L1", 4, 24)]
    seasons = rows(inventory.seasonal_demand(products, lines, orders), "product_code", "month", "total_quantity")
    assert seasons == [("P1", 1, 10), ("P2", None, 9), ("P2", 1, 4)]
    assert rows(inventory.customer_order_counts(customers, orders), "customer_number", "total_orders") == [(1, 2), (2, 1)]
    assert rows(inventory.sales_rep_orders(employees, customers, orders), "employee_number", "total_orders") == [(7, 2)]
    stock = rows(inventory.warehouse_stock(warehouses, products), "warehouse_code", "product_name")
    assert stock == [("a", "D"), ("a", "C"), ("a", "A"), ("b", "B")]
    profile = ["total_inventory", "avg_inventory", "total_products"]
    storage = rows(inventory.storage_by_product_line(products, warehouses), "product_line", *profile, "total_warehouses")
    assert storage == [("L1", 15, 7.5, 2, 2), ("L2", 8, 4.0, 1, 1)]
    assert rows(inventory.warehouse_summary(products, warehouses, "A"), *profile) == [(18, 6.0, 2)]


def test_texts_with_a_newline_or_exponent_are_not_clean_numbers(spark):
    valid = _col_values(spark, ["12", "12\n", "1e3"], lambda c: strict_integer(c)[0])
    assert valid == [True, False, False]
    assert _col_values(spark, ["1e3", "2.5x"], lambda c: leading_number(c, exponent=False)) == [1.0, 2.5]


def test_reorganization_report_keeps_rows_that_differ_elsewhere(spark):
    products = _df(spark, "products", [
        {"product_code": "P1", "product_name": "A", "quantity_in_stock": 1, "buy_price": Decimal(p)} for p in ("1.00", "2.00", "2.00")
    ])
    report = inventory.inventory_reorganization_report(products, _df(spark, "warehouses", []), _df(spark, "order_details", []))
    assert report.count() == 2


def test_null_comparison_counts_each_column(spark):
    products = _df(spark, "products", [{"product_code": None, "product_name": ""}, {"product_code": "P1"}, {"product_code": "P1"}])
    got = {r.column_name: tuple(r)[1:] for r in inventory.null_comparison(products).collect()}
    assert len(got) == 10 and got["product_code"] == (3, 0, 1) and got["product_name"] == (3, 0, 2)


def test_added_column_is_text_and_must_be_new(spark, tmp_path):
    wide = add_column(spark.range(2), "note", "string")
    wide.write.parquet(str(tmp_path / "wide"))
    again = spark.read.parquet(str(tmp_path / "wide"))
    assert again.dtypes == [("id", "bigint"), ("note", "string")] and again.filter("note IS NULL").count() == 2
    with pytest.raises(ValueError):
        add_column(wide, "NOTE", "string")
