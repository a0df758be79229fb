"""Properties checked against brute force. Every input row here is made up for the test."""

import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions import leading_integer
from ledgerlens.operators import cleaning, inventory
from ledgerlens.sources import SCHEMAS, read_table


def _leading_integer_by_hand(text):
    if text is None:
        return None
    m = re.match(r"\s*([+-]?\d+)", text)
    if not m:
        return 0
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else 0


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789.x,$", max_size=24)), min_size=1, max_size=30))
def test_leading_integer_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(leading_integer("t")).collect()]
    assert got == [_leading_integer_by_hand(t) for t in texts]


_sale = st.fixed_dictionaries(
    {
        "parcel_id": st.sampled_from(["P1", "P2", None]),
        "property_address": st.sampled_from(["", "1 A ST, X", "2 B RD, Y", None]),
        "sale_date": st.sampled_from(["May 1, 2014", "June 2, 2015"]),
        "sale_price": st.sampled_from(["100", "$1,000"]),
        "legal_reference": st.sampled_from(["L1", "L2"]),
    }
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_sale, min_size=1, max_size=40), st.randoms())
def test_duplicates_and_filling_match_brute_force(spark, sales, rnd):
    ids = rnd.sample(range(1, 10_000), len(sales))
    rows = [dict(s, unique_id=i) for s, i in zip(sales, ids)]
    names = SCHEMAS["property_transfers"].fieldNames()
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["property_transfers"])
    key = lambda r: tuple(r[k] for k in cleaning.SALE_KEYS)
    # brute force: rank by id within equal keys (None equal to None)
    expected_dups = {}
    for r in rows:
        rank = 1 + sum(1 for o in rows if key(o) == key(r) and o["unique_id"] < r["unique_id"])
        if rank > 1:
            expected_dups[r["unique_id"]] = rank
    got = {r.unique_id: r.row_num for r in cleaning.find_duplicates(df, bucket_bits=8).collect()}
    assert got == expected_dups
    kept = sorted(r.unique_id for r in cleaning.remove_duplicates(df).collect())
    assert kept == sorted(r["unique_id"] for r in rows if r["unique_id"] not in expected_dups)
    # brute force: blank addresses take the lowest-id non-blank address of the same parcel
    expected_fill = {}
    for r in rows:
        value = r["property_address"]
        if value == "" and r["parcel_id"] is not None:
            donors = sorted((o["unique_id"], o["property_address"]) for o in rows
                            if o["parcel_id"] == r["parcel_id"] and o["property_address"] not in ("", None))
            value = donors[0][1] if donors else ""
        expected_fill[r["unique_id"]] = value
    assert {r.unique_id: r.property_address for r in cleaning.fill_from_peers(df).collect()} == expected_fill


def test_repartitioning_changes_no_result(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    products = read_table(spark, data_dir, "products")
    lines = read_table(spark, data_dir, "order_details")
    orders = read_table(spark, data_dir, "order_headers")
    transfers = read_table(spark, data_dir, "property_transfers")

    def run(n):
        p, l, o, t = (df.repartition(n) for df in (products, lines, orders, transfers))
        return [
            sorted(map(tuple, inventory.stock_vs_sales(p, l).collect()), key=repr),
            sorted(map(tuple, inventory.recent_slow_movers(p, l, o).collect()), key=repr),
            sorted(map(tuple, cleaning.clean_property_transfers(t).collect()), key=repr),
            sorted(map(tuple, cleaning.find_duplicates(t, bucket_bits=4).collect()), key=repr),
        ]

    assert run(1) == run(7)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5000, 5000)), min_size=1, max_size=60),
       st.integers(0, 6))
def test_exact_median_matches_brute_force(spark, rows, bits):
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r.m for r in cleaning.exact_median(df, ["g"], "v", "m", bucket_bits=bits).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for h, v in rows if h == g)
        n = len(values)
        expected[g] = (values[(n - 1) // 2] + values[n // 2]) / 2
    assert got == expected


def _hierarchy_by_hand(managers, direct):
    """Team, team orders and depth per employee by walking the chains one step at a time."""
    staff = set(managers)
    out = {}
    for e in staff:
        # ancestors: follow reports_to through existing employees until it ends or repeats
        seen, cur, loops = [], managers[e], False
        while cur is not None and cur in staff:
            if cur in seen:
                loops = True
                break
            seen.append(cur)
            if cur == e:
                loops = True
                break
            cur = managers[cur]
        out[e] = (set(seen), loops)
    result = {}
    for e in staff:
        team = {e} | {m for m in staff if e in out[m][0]}
        depth = None if out[e][1] else len(out[e][0])
        result[e] = (direct.get(e, 0), len(team), sum(direct.get(m, 0) for m in team), depth)
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.integers(2, 8).flatmap(
        lambda n: st.tuples(
            st.just(n),
            st.lists(st.one_of(st.none(), st.integers(1, n + 1)), min_size=n, max_size=n),
            st.lists(st.integers(1, n + 1), max_size=12),
        )
    )
)
def test_hierarchy_matches_brute_force(spark, case):
    from ledgerlens.operators.hierarchy import rep_hierarchy_order_rollup

    # made-up staff 1..n; a manager n+1 names nobody on the staff
    n, reports_to, order_reps = case
    managers = {i + 1: reports_to[i] for i in range(n)}
    employees = spark.createDataFrame(
        [(e, m) for e, m in managers.items()], "employee_number bigint, reports_to bigint"
    )
    customers = spark.createDataFrame(
        [(100 + i, rep) for i, rep in enumerate(order_reps)], "customer_number bigint, sales_rep_employee_number bigint"
    )
    orders = spark.createDataFrame([(i, 100 + i) for i in range(len(order_reps))], "order_number bigint, customer_number bigint")
    direct = {}
    for rep in order_reps:
        direct[rep] = direct.get(rep, 0) + 1
    got = {r.employee_number: (r.direct_orders, r.team_size, r.team_orders, r.depth)
           for r in rep_hierarchy_order_rollup(employees, customers, orders).collect()}
    assert got == _hierarchy_by_hand(managers, direct)
