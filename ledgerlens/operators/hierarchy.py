"""Order rollups along the management chain (``employees.reports_to``).

Each employee keeps one row with a pointer up the chain. In every round the pointers double their
reach, and each employee takes over the sums of those who point at them. So a chain of depth d
needs about log2(d) rounds, and no round holds more than one row per employee. Rounds are
checkpointed to the cluster's shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import ensure_checkpoint_dir

ME = "employee_number"


def _double_reach(staff: DataFrame) -> DataFrame:
    """One round: pointers ``up`` reach twice as far, and ``team`` and ``orders`` cover twice the levels."""
    above = staff.select(
        F.col(ME).alias("up"), F.col("up").alias("__up"), F.col("steps").alias("__steps"), F.col("lowest").alias("__lowest")
    )
    below = staff.filter(F.col("up").isNotNull()).groupBy(F.col("up").alias(ME)).agg(
        F.sum("team").alias("__team"), F.sum("orders").alias("__orders")
    )
    return staff.join(above, "up", "left").join(below, ME, "left").select(
        ME,
        "direct_orders",
        F.col("__up").alias("up"),
        (F.col("steps") + F.coalesce("__steps", F.lit(0))).alias("steps"),
        F.least("lowest", "__lowest").alias("lowest"),
        (F.col("team") + F.coalesce("__team", F.lit(0))).alias("team"),
        (F.col("orders") + F.coalesce("__orders", F.lit(0))).alias("orders"),
    )


def chain_totals(staff: DataFrame) -> DataFrame:
    """Per employee: ``team``, ``orders`` of the team, and ``depth`` (NULL where the chain loops).

    ``staff`` has one row per employee with ``manager`` (NULL at the top) and ``direct_orders``.
    """
    ensure_checkpoint_dir(staff.sparkSession)
    state = staff.select(
        ME,
        "direct_orders",
        F.col("manager").alias("up"),
        F.col("manager").isNotNull().cast("int").alias("steps"),
        F.col(ME).alias("lowest"),
        F.lit(1).cast("bigint").alias("team"),
        F.col("direct_orders").alias("orders"),
    ).checkpoint()
    reach, before, climbing = 1, None, state.filter("up IS NOT NULL").count()
    # When a round takes no pointer to the top, all that are left run in loops. Their loops are known
    # in full once the reach is at least their number.
    while climbing and not (climbing == before and reach >= climbing):
        state = _double_reach(state).checkpoint()
        reach, before, climbing = 2 * reach, climbing, state.filter("up IS NOT NULL").count()
    result = state.select(ME, "team", "orders", F.when(F.col("up").isNull(), F.col("steps")).alias("depth"))
    if not climbing:
        return result
    # Far enough up, every looping chain is inside its loop. The lowest number there names the loop,
    # and all whose chains end in it are the team of each of its members.
    inside = state.join(state.select(F.col("up").alias(ME)).distinct(), ME, "left_semi").select(ME, F.col("lowest").alias("loop"))
    whole = (
        state.join(inside.withColumnRenamed(ME, "up"), "up")
        .groupBy("loop")
        .agg(F.count(F.lit(1)).alias("__team"), F.sum("direct_orders").alias("__orders"))
    )
    return result.join(inside.join(whole, "loop"), ME, "left").select(
        ME, F.coalesce("__team", "team").alias("team"), F.coalesce("__orders", "orders").alias("orders"), "depth"
    )


def rep_hierarchy_order_rollup(employees: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per employee: direct orders (through assigned customers), team size, team orders and depth.

    The team is the employee plus everyone whose chain reaches them, each once even if the chain
    loops. Depth counts steps up the chain to the top (NULL ``reports_to`` or a manager who is
    not an employee), and is NULL when the chain loops.
    """
    per_customer = orders.groupBy("customer_number").agg(F.count(F.lit(1)).alias("__n"))
    direct = (
        customers.select("customer_number", F.col("sales_rep_employee_number").alias(ME))
        .join(per_customer, "customer_number")
        .groupBy(ME)
        .agg(F.sum("__n").alias("direct_orders"))
    )
    managers = employees.select(F.col(ME).alias("reports_to"), F.col(ME).alias("manager"))
    staff = (
        employees.select(ME, "reports_to")
        .join(managers, "reports_to", "left")
        .join(direct, ME, "left")
        .select(ME, "manager", F.coalesce("direct_orders", F.lit(0)).cast("bigint").alias("direct_orders"), "reports_to")
    )
    return staff.join(chain_totals(staff), ME).select(
        ME,
        "reports_to",
        "direct_orders",
        F.col("team").alias("team_size"),
        F.col("orders").alias("team_orders"),
        "depth",
    )
