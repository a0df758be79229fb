"""Sales from several sides at once: returning customers, revenue with all subtotals, and stock replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.tasks import join_sliced, tasks_for


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Per cohort and span of months, how many of its customers ordered in that span.

    A cohort is the customers with the same month of their first order. In a span a customer is
    counted at the first active month in it: month m is that for all spans that start after the
    customer's active month before m. So customers are added up by two neighbouring active months,
    and everything after works on numbers of months, however many customers there are.
    """
    active = orders.filter("order_date IS NOT NULL").select("customer_number", F.trunc("order_date", "month").alias("month")).distinct()
    own = Window.partitionBy("customer_number")
    steps = active.select(
        F.min("month").over(own).alias("cohort_month"), "month", F.lag("month").over(own.orderBy("month")).alias("last_month")
    )
    steps = steps.groupBy("cohort_month", "month", "last_month").agg(F.count("*").alias("customers"))
    # One entry for each calendar month with an order.
    months = steps.agg(F.array_sort(F.collect_set("month")).alias("months"))
    steps = steps.withColumn("months", months.scalar())
    starts = F.filter("months", lambda m: (m <= F.col("month")) & (m > F.coalesce("last_month", F.lit("0001-01-01").cast("date"))) & (m >= F.col("cohort_month")))
    first_seen = steps.select("*", F.explode(starts).alias("from_month"))
    counted = first_seen.select("cohort_month", "from_month", "customers", F.explode(F.filter("months", lambda m: m >= F.col("month"))).alias("to_month"))
    counted = counted.groupBy("cohort_month", "from_month", "to_month").agg(F.sum("customers").alias("active_customers"))

    cohorts = steps.filter("last_month IS NULL").groupBy("cohort_month", "months").agg(F.sum("customers").alias("cohort_size"))
    spans = cohorts.select("*", F.explode(F.filter("months", lambda m: m >= F.col("cohort_month"))).alias("from_month"))
    spans = spans.select("cohort_month", "from_month", "cohort_size", F.explode(F.filter("months", lambda m: m >= F.col("from_month"))).alias("to_month"))
    key = ["cohort_month", "from_month", "to_month"]
    found = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return spans.join(counted, key, "left").select(
        *key, "cohort_size", found.alias("active_customers"), (found / F.col("cohort_size") * 100).alias("active_pct")
    )


DIMENSIONS = ["product_line", "sales_rep", "country", "month"]
SUMS = ["revenue", "total_quantity", "order_count", "customer_count"]


def sales_cube(products: DataFrame, lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, units, orders and customers for every subset of ``DIMENSIONS``, with exact distinct counts.

    ``level`` names the subset. An order has one month and one customer, who has one representative
    and one country; so a subset's orders and customers can only repeat over product lines and
    months. Those two are summed up within each customer, where an order counts once and the customer
    is one; after that all counts add up like revenue. Rows are dealt to as many tasks as there are
    lines for, and each further dimension is summed up from the subtotals before it.
    """
    tasks = tasks_for(lines)

    def summed(rows: DataFrame, key: list[str]) -> DataFrame:
        return rows.repartition(tasks, *key).groupBy(*key).agg(*(F.sum(c).alias(c) for c in SUMS))

    line_of = products.filter("product_code IS NOT NULL").groupBy("product_code").agg(F.min("product_line").alias("product_line"))
    revenue = F.sum(F.col("quantity_ordered").cast("decimal(18,0)") * F.col("price_each")).cast("decimal(38,2)").alias("revenue")
    sold = lines.select("order_number", "product_code", "quantity_ordered", "price_each")
    sold = join_sliced(sold, line_of, "product_code", "order_number", tasks).repartition(tasks, "order_number")
    sold = sold.groupBy("order_number", "product_line").agg(revenue, F.sum("quantity_ordered").alias("total_quantity"))
    dated = orders.select("order_number", "customer_number", F.trunc("order_date", "month").alias("month"))
    in_order = Window.partitionBy("order_number")
    sales = sold.join(dated, "order_number").withColumn(
        "first_line", (F.col("product_line") == F.min("product_line").over(in_order)).cast("int")
    )
    own = ["customer_number", "product_line", "month"]
    sales = sales.repartition(tasks, *own).groupBy(*own).agg(
        F.sum("revenue").alias("revenue"), F.sum("total_quantity").alias("total_quantity"),
        F.count("*").alias("orders_by_line"), F.sum("first_line").alias("orders"),
    )

    accounts = customers.select("customer_number", F.col("sales_rep_employee_number").alias("sales_rep"), "country")
    sales = sales.repartition(tasks, "customer_number").join(accounts, "customer_number")
    subsets = [F.struct(F.lit(line).alias("by_line"), F.lit(month).alias("by_month")) for line in (True, False) for month in (True, False)]
    sales = sales.select("*", F.inline(F.array(*subsets))).withColumns({
        "product_line": F.when(F.col("by_line"), F.col("product_line")),
        "month": F.when(F.col("by_month"), F.col("month")),
        "order_count": F.when(F.col("by_line"), F.col("orders_by_line")).otherwise(F.col("orders")),
    })
    cell = ["by_line", "by_month", *DIMENSIONS]
    per_customer = sales.groupBy("customer_number", *cell).agg(
        *(F.sum(c).alias(c) for c in SUMS[:3]), F.lit(1).alias("customer_count")
    )

    cells = summed(per_customer, cell)
    by_rep = summed(cells, [c for c in cell if c != "country"])
    by_country = summed(cells, [c for c in cell if c != "sales_rep"])
    neither = summed(by_rep, [c for c in cell if c not in ("sales_rep", "country")])

    def named(rows: DataFrame) -> DataFrame:
        inside = {"product_line": F.col("by_line"), "month": F.col("by_month")}
        inside |= {d: F.lit(d in rows.columns) for d in ("sales_rep", "country")}
        level = F.concat_ws(",", *(F.when(inside[d], F.lit(d)) for d in DIMENSIONS)).alias("level")
        missing = {"sales_rep": "bigint", "country": "string"}
        values = [F.col(d) if d in rows.columns else F.lit(None).cast(missing[d]).alias(d) for d in DIMENSIONS]
        return rows.select(level, *values, *SUMS)

    return named(cells).union(named(by_rep)).union(named(by_country)).union(named(neither))


def just_in_time_replay(products: DataFrame, lines: DataFrame, orders: DataFrame, level: int = 1000) -> DataFrame:
    """The deliveries that each product would have taken if stock were only replenished when it runs short.

    Demand is served day by day. When stock can't cover a day, a delivery first raises it to
    ``level``, or to the demand if that is more. A product's history is one array with an entry for
    each day with demand, so its length is bounded by the calendar.
    """
    stock = products.filter("product_code IS NOT NULL").groupBy("product_code").agg(
        F.min(F.struct("product_name", "quantity_in_stock"))["quantity_in_stock"].cast("bigint").alias("stock")
    )
    sold = lines.groupBy("order_number", "product_code").agg(F.sum("quantity_ordered").alias("demand"))
    days = sold.join(orders.filter("order_date IS NOT NULL").select("order_number", "order_date"), "order_number")
    days = days.groupBy("product_code", "order_date").agg(F.sum("demand").alias("demand"))
    history = days.groupBy("product_code").agg(F.array_sort(F.collect_list(F.struct("order_date", "demand"))).alias("days"))

    def serve(state: Column, day: Column) -> Column:
        short = state["stock"] < day["demand"]
        filled = F.when(short, F.greatest(F.lit(level).cast("bigint"), day["demand"])).otherwise(state["stock"])
        delivery = F.struct(
            day["order_date"].alias("delivery_date"), state["stock"].alias("stock_before"), day["demand"].alias("demand"),
            (filled - state["stock"]).alias("delivered_quantity"), (filled - day["demand"]).alias("stock_after"),
        )
        return F.struct(
            (filled - day["demand"]).alias("stock"),
            F.when(short, F.concat(state["deliveries"], F.array(delivery))).otherwise(state["deliveries"]).alias("deliveries"),
        )

    kind = "array<struct<delivery_date:date,stock_before:bigint,demand:bigint,delivered_quantity:bigint,stock_after:bigint>>"
    start = F.struct("stock", F.from_json(F.lit("[]"), kind).alias("deliveries"))
    replayed = history.join(stock, "product_code").select("product_code", F.aggregate("days", start, serve)["deliveries"].alias("deliveries"))
    return replayed.select("product_code", F.inline("deliveries"))
