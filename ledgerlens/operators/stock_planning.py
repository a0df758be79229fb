"""Plans for stock: what open orders get, where a closed warehouse's products go, which products matter.

Inputs have the columns of ``products``, ``warehouses``, ``order_details`` (lines) and
``order_headers``. Every ranking and running sum goes through ``sums_before``, so a best-selling
product or the whole catalogue is never ordered in one task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.inventory import CODE, MONEY_TOTAL, NAME, QTY, STOCK
from ledgerlens.operators.running import sums_before
from ledgerlens.operators.tasks import SLICES, tasks_for
from ledgerlens.sources.storage import ensure_checkpoint_dir

LOG = logging.getLogger(__name__)


def open_order_allocation(
    products: DataFrame, lines: DataFrame, orders: DataFrame, statuses: Sequence[str] = ("In Process", "On Hold")
) -> DataFrame:
    """Share stock among the lines of open orders, oldest order first; part deliveries count.

    Lines are served by order date (undated last), order, line number, quantity and price; lines
    alike in all columns count once, and lines of products outside the catalogue are left out.
    Should catalogue copies disagree, the smallest (name, stock) holds.
    """
    stock = (
        products.filter(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(F.min(F.struct(NAME, STOCK)).alias("__first"))
        .select(CODE, F.col(f"__first.{STOCK}").cast("bigint").alias("__stock"))
    )
    is_open = orders.filter(F.col("status").isin(*statuses)).select("order_number", "order_date")
    columns = ["order_number", "order_line_number", CODE, QTY, "price_each"]
    queue = lines.select(*columns).join(is_open, "order_number").distinct().join(stock, CODE)
    served = sums_before(
        queue,
        [CODE],
        [F.col("order_date").asc_nulls_last(), *[F.col(c) for c in columns if c != CODE]],
        {"__earlier": F.col(QTY)},
    )
    allocated = F.greatest(F.least(F.col(QTY), F.col("__stock") - F.col("__earlier")), F.lit(0)).cast("bigint")
    return served.select(
        *columns, "order_date", allocated.alias("allocated_quantity"), (F.col(QTY) - allocated).alias("backorder_quantity")
    )


def product_abc_classes(products: DataFrame, lines: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Every catalogue code with its revenue, rank and class.

    Class A holds products while the better-ranked ones have less than ``a_pct`` percent of all
    revenue, B while less than ``b_pct``, and C the rest and all without revenue.
    """
    revenue = lines.groupBy(CODE).agg(F.sum(F.col(QTY).cast("decimal(10,0)") * F.col("price_each")).alias("__revenue"))
    sold = (
        products.select(CODE).filter(F.col(CODE).isNotNull()).distinct()
        .join(revenue, CODE, "left")
        .select(CODE, F.coalesce("__revenue", F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))
    )
    ranked = sums_before(
        sold, [], [F.col("revenue").desc(), F.col(CODE)], {"__better": F.col("revenue"), "__rank": F.lit(1)}
    )
    better = F.col("__better").cast("decimal(30,2)")
    total = ranked.agg(F.sum("revenue").cast("decimal(30,2)")).scalar()
    through = (better + F.col("revenue")).cast("double")
    return ranked.select(
        CODE,
        "revenue",
        (F.col("__rank") + 1).cast("bigint").alias("revenue_rank"),
        F.try_divide(through, total.cast("double")).alias("cumulative_share"),
        F.when(F.col("revenue") == 0, "C")
        .when(better * 100 < total * a_pct, "A")
        .when(better * 100 < total * b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def product_companions(lines: DataFrame, orders: DataFrame, top: int = 10) -> DataFrame:
    """For each product, the ``top`` others found in the most orders with it.

    Each pair is counted from both sides, so that a product's pairs are together. ``confidence`` is the
    share of the product's orders that hold the companion; ``lift`` compares it with the
    companion's share of all orders. The pairs are dealt to as many tasks as their number asks for,
    those of one product to a few of them, where all but its ``top`` pairs are dropped.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    bought = lines.select("order_number", CODE).repartition(tasks_for(lines), "order_number").distinct()
    baskets = bought.join(orders.select("order_number"), "order_number", "left_semi").checkpoint()
    sizes = baskets.groupBy("order_number").count()
    pair_count = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0] or 0
    tasks = tasks_for(baskets, int(pair_count))
    part = F.pmod(F.xxhash64("companion_code"), F.lit(SLICES)).alias("__part")
    held = baskets.groupBy(CODE).agg(F.count(F.lit(1)).alias("__orders"))
    total = baskets.select("order_number").distinct().agg(F.count(F.lit(1))).scalar()
    pairs = (
        baskets.join(baskets.withColumnRenamed(CODE, "companion_code"), "order_number")
        .filter(F.col(CODE) != F.col("companion_code"))
        .select(CODE, "companion_code", part)
        .repartition(tasks, CODE, "__part")
        .groupBy(CODE, "companion_code", "__part")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
    )

    def best(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("pair_orders").desc(), "companion_code"))

    first = pairs.withColumn("__rank", best(CODE, "__part")).filter(F.col("__rank") <= top).drop("__rank", "__part")
    chosen = first.repartition(tasks, CODE).withColumn("companion_rank", best(CODE)).filter(F.col("companion_rank") <= top)
    confidence = F.col("pair_orders") / F.col("product_orders")
    return (
        chosen.join(held.withColumnRenamed("__orders", "product_orders"), CODE)
        .join(held.withColumnRenamed(CODE, "companion_code"), "companion_code")
        .select(
            CODE,
            "companion_code",
            "companion_rank",
            "pair_orders",
            "product_orders",
            confidence.alias("confidence"),
            (confidence / (F.col("__orders") / total)).alias("lift"),
        )
    )


def warehouse_relocation_plan(products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """For each warehouse, where every product would go if it alone closed (NULL: no room anywhere).

    ``warehouse_pct_cap`` is the share of capacity that the present stock fills, so it gives the free
    room. The other warehouses are filled one after the other, roomiest first, each with the
    smallest products left. What one of them can't take, no later product fits either, so a product
    stays without a place only if no warehouse has room for it. The driver holds one number per
    warehouse; products stay in Spark. The units without a place are logged per closed warehouse.
    """
    spark = products.sparkSession
    units = (
        products.filter(F.col(CODE).isNotNull()).distinct()
        .join(warehouses.select("warehouse_code"), "warehouse_code", "left_semi")
        .groupBy(F.col("warehouse_code").alias("closed_warehouse"), CODE)
        .agg(F.sum(STOCK).alias("units"))
        .filter(F.col("units") > 0)
    )
    queue = sums_before(units, ["closed_warehouse"], [F.col("units"), F.col(CODE)], {"__before": F.col("units")})
    queue = queue.withColumn("__through", F.col("__before") + F.col("units"))

    stock = dict(queue.groupBy("closed_warehouse").agg(F.max("__through")).collect())
    rooms = {
        w.warehouse_code: stock.get(w.warehouse_code, 0) * (100 - w.warehouse_pct_cap) // w.warehouse_pct_cap
        for w in warehouses.select("warehouse_code", "warehouse_pct_cap").collect()
        if w.warehouse_pct_cap is not None and 1 <= w.warehouse_pct_cap <= 100
    }
    placed = dict.fromkeys(stock, 0)
    slots = []
    for target in sorted(rooms, key=lambda w: (-rooms[w], w)):
        offers = [(w, placed[w], placed[w] + rooms[target]) for w in stock if w != target and placed[w] < stock[w]]
        if not offers or not rooms[target]:
            continue
        offered = spark.createDataFrame(offers, "closed_warehouse string, __from bigint, __to bigint")
        taken = queue.join(offered, "closed_warehouse").filter("__before >= __from AND __through <= __to")
        for closed, end in taken.groupBy("closed_warehouse").agg(F.max("__through")).collect():
            slots.append((closed, placed[closed], end, target))
            placed[closed] = end
    for closed in sorted(stock):
        LOG.info("closing %s leaves %d of %d units without a place", closed, stock[closed] - placed[closed], stock[closed])
    filled = spark.createDataFrame(slots, "closed string, __from bigint, __to bigint, target_warehouse string")
    in_slot = (
        (F.col("closed_warehouse") == F.col("closed"))
        & (F.col("__before") >= F.col("__from"))
        & (F.col("__through") <= F.col("__to"))
    )
    return queue.join(filled, in_slot, "left").select("closed_warehouse", CODE, "units", "target_warehouse")


def relocation_shortfall(plan: DataFrame) -> DataFrame:
    """Per closed warehouse of a relocation plan: its products and units, and those without a place."""
    homeless = F.col("target_warehouse").isNull()
    return plan.groupBy("closed_warehouse").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units").alias("units"),
        F.count_if(homeless).alias("unplaced_products"),
        F.coalesce(F.sum(F.when(homeless, F.col("units"))), F.lit(0)).alias("unplaced_units"),
    )
