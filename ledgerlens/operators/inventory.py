"""Inventory, demand and warehouse analyses over an order book.

Inputs are DataFrames with the columns of ``products``, ``order_details`` (lines),
``order_headers``, ``customer_accounts``, ``employees`` and ``warehouses``.

Scale notes. Order lines are by far the largest input and a single product code may carry a
large share of them. Wherever the result is per product or coarser, lines are aggregated per
product code *before* joining the catalogue: the partial (map-side) aggregate collapses a hot
code to one row per task, so no join or shuffle partition ever holds the hot key's lines.
Product rows stored twice still count their lines twice, because the per-code totals join every
catalogue row and are summed again per group. Joins against the catalogue and warehouses are
left to Catalyst and adaptive execution: they broadcast only when the measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise fall back to a sort-merge join whose
skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import equals_ignore_case, safe_ratio
from ledgerlens.operators.tasks import join_sliced, tasks_for

CODE, NAME, STOCK, QTY = "product_code", "product_name", "quantity_in_stock", "quantity_ordered"
MONEY_TOTAL = "decimal(38,2)"


def _units_per_code(lines: DataFrame) -> DataFrame:
    return lines.groupBy(CODE).agg(F.sum(QTY).alias("__units"), F.count(F.lit(1)).alias("__lines"))


def _distinct_codes(df: DataFrame, col: str = CODE) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def _line_revenue(lines: DataFrame):
    return F.col(QTY).cast("decimal(10,0)") * F.col("price_each")


# --- catalogue checks -------------------------------------------------------------------------

def null_key_audit(products: DataFrame) -> DataFrame:
    """Catalogue rows with no product code, all columns unchanged."""
    return products.filter(F.col(CODE).isNull())


def null_key_purge(products: DataFrame) -> DataFrame:
    """The catalogue without rows lacking a product code; with the audit it partitions the input."""
    return products.filter(F.col(CODE).isNotNull())


def low_stock(products: DataFrame, limit: int = 1000) -> DataFrame:
    """Products with 0 < stock < limit, strictly; sales are not consulted."""
    return products.filter((F.col(STOCK) > 0) & (F.col(STOCK) < limit)).select(CODE, NAME, STOCK)


def discount_low_stock(products: DataFrame, limit: int = 500, factor: str | Decimal = "0.80") -> DataFrame:
    """Scale the buy price where 0 < stock < limit, rounding half up to cents.

    Applied to the prices it is given, so rerunning from the source gives the same result.
    """
    price_type = products.schema["buy_price"].dataType
    cond = (F.col(STOCK) > 0) & (F.col(STOCK) < limit)
    cut = F.round(F.col("buy_price") * F.lit(Decimal(str(factor))), 2)
    return products.withColumn(
        "buy_price", F.when(cond, cut).otherwise(F.col("buy_price")).cast(price_type)
    )


def product_line_sizes(products: DataFrame) -> DataFrame:
    """Products with a code per product line, fewest first; a line without codes shows 0."""
    return (
        products.groupBy("product_line")
        .agg(F.count(CODE).alias("total_products"))
        .orderBy(F.col("total_products").asc())
    )


# --- demand -------------------------------------------------------------------------------------

def top_demand(products: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units ordered, ties broken by ascending code."""
    per_code = _units_per_code(lines)
    grouped = (
        products.select(CODE, NAME)
        .join(per_code, CODE)
        .groupBy(CODE, NAME)
        .agg(F.sum("__units").alias("total_quantity"))
    )
    return grouped.orderBy(F.col("total_quantity").desc(), F.col(CODE).asc()).limit(k)


def reorder_quantity(products: DataFrame, lines: DataFrame, orders: DataFrame, target: int = 1000) -> DataFrame:
    """Per order line of a product stocked at or below ``target``: target - stock - ordered.

    The value may be negative. Lines without an order drop out; rows are sorted by order date
    (NULL first), which is not returned.
    """
    low = products.filter(F.col(STOCK) <= target).select(CODE, NAME, STOCK)
    joined = (
        low.join(lines.select(CODE, "order_number", QTY), CODE)
        .join(orders.select("order_number", "order_date"), "order_number")
    )
    return joined.orderBy(F.col("order_date").asc_nulls_first()).select(
        CODE,
        NAME,
        STOCK,
        QTY,
        (F.lit(target) - F.col(STOCK) - F.col(QTY)).cast("int").alias("reorder_quantity"),
    )


def stock_vs_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock beside all-time units ordered, most first; unsold products show NULL, sorted last."""
    per_code = _units_per_code(lines)
    return (
        products.select(CODE, NAME, STOCK)
        .join(per_code, CODE, "left")
        .groupBy(CODE, NAME, STOCK)
        .agg(F.sum("__units").alias("total_quantity"))
        .orderBy(F.col("total_quantity").desc_nulls_last())
    )


def non_moving(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products with no lines (order_number NULL), plus each pairing with a line on order 0.

    A left join filtered on ``order_number IS NULL OR order_number = 0``, run as an anti join
    against distinct line codes plus an inner join against the (few) order-0 lines.
    """
    base = products.select(CODE, NAME, STOCK)
    unsold = base.join(_distinct_codes(lines), CODE, "left_anti").withColumn(
        "order_number", F.lit(None).cast("bigint")
    )
    zero = base.join(lines.filter(F.col("order_number") == 0).select(CODE, "order_number"), CODE)
    return unsold.unionByName(zero).orderBy(F.col(STOCK).desc())


def low_turnover(products: DataFrame, lines: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Sold products whose units ordered / stock is under ``threshold``, highest first.

    Zero stock gives a NULL turnover, which is dropped.
    """
    per_code = _units_per_code(lines)
    grouped = (
        products.select(CODE, NAME, STOCK)
        .join(per_code, CODE)
        .groupBy(CODE, NAME, STOCK)
        .agg(F.sum("__units").alias("total_quantity"))
        .withColumn("turnover", safe_ratio("total_quantity", STOCK))
    )
    return grouped.filter(F.col("turnover") < threshold).select(
        CODE, NAME, "total_quantity", STOCK, "turnover"
    ).orderBy(F.col("turnover").desc())


def never_sold(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue rows whose code appears on no order line (NULL codes match nothing)."""
    return products.select(CODE, NAME).join(_distinct_codes(lines), CODE, "left_anti")


def product_line_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders and units per product line, most orders first.

    Lines are reduced to one row per (line, order), so the distinct count is a plain count with no
    row expansion. All lines of an order are in one task then, and a task gets a bounded number.
    """
    tasks = tasks_for(lines)
    joined = join_sliced(lines.select(CODE, "order_number", QTY), products.select(CODE, "product_line"), CODE, "order_number", tasks)
    joined = joined.repartition(tasks, "order_number")
    per_line_order = joined.groupBy("product_line", "order_number").agg(F.sum(QTY).alias("__units"))
    return (
        per_line_order.groupBy("product_line")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("__units").alias("total_quantity"),
        )
        .orderBy(F.col("total_orders").desc())
    )


def recent_slow_movers(
    products: DataFrame, lines: DataFrame, orders: DataFrame, months: int = 6, threshold: float = 0.5
) -> DataFrame:
    """Units ordered since (latest order date - ``months``) divided by stock, under ``threshold``.

    Lines count when their order is dated on or after the cutoff, is undated, or is missing.
    Products whose sales all predate the cutoff vanish, and unsold products have a NULL
    turnover and are dropped: the same rows a left-join chain with a WHERE and HAVING returns.
    The cutoff is a scalar subquery evaluated once.
    """
    cutoff = orders.agg(F.add_months(F.max("order_date"), -int(months))).scalar()
    dated = lines.select(CODE, "order_number", QTY).join(
        orders.select("order_number", "order_date"), "order_number", "left"
    )
    recent = dated.filter(F.col("order_date").isNull() | (F.col("order_date") >= cutoff))
    per_code = recent.groupBy(CODE).agg(F.sum(QTY).alias("__units"))
    grouped = (
        products.select(CODE, NAME, STOCK)
        .join(per_code, CODE)
        .groupBy(CODE, NAME, STOCK)
        .agg(F.sum("__units").alias("total_quantity"), F.avg(STOCK).alias("avg_inventory"))
        .withColumn("turnover", safe_ratio("total_quantity", "avg_inventory"))
    )
    return grouped.filter(F.col("turnover") < threshold).orderBy(F.col("turnover").asc())


def seasonal_demand(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per product and calendar month, all years pooled; undated orders form a NULL month."""
    dated = lines.select(CODE, "order_number", QTY).join(
        orders.select("order_number", F.month("order_date").alias("month")), "order_number"
    )
    per_code_month = dated.groupBy(CODE, "month").agg(F.sum(QTY).alias("__units"))
    return (
        products.select(CODE, NAME)
        .join(per_code_month, CODE)
        .groupBy(CODE, NAME, "month")
        .agg(F.sum("__units").alias("total_quantity"))
        .orderBy(F.col(CODE).asc_nulls_first(), F.col("month").asc_nulls_first())
    )


# --- customers and staff --------------------------------------------------------------------------

def customer_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per customer who has any, most first. Orders are counted before the join."""
    per_customer = orders.groupBy("customer_number").agg(F.count("order_number").alias("total_orders"))
    return (
        customers.select("customer_number", "customer_name")
        .join(per_customer, "customer_number")
        .orderBy(F.col("total_orders").desc())
    )


def sales_rep_orders(employees: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per representative through their assigned customers, most first."""
    per_customer = orders.groupBy("customer_number").agg(F.count("order_number").alias("__orders"))
    per_rep = (
        customers.select("customer_number", F.col("sales_rep_employee_number").alias("employee_number"))
        .join(per_customer, "customer_number")
        .groupBy("employee_number")
        .agg(F.sum("__orders").alias("total_orders"))
    )
    return (
        employees.select("employee_number", "first_name", "last_name")
        .join(per_rep, "employee_number")
        .orderBy(F.col("total_orders").desc())
    )


# --- warehouses -----------------------------------------------------------------------------------

def warehouse_stock(warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Products per warehouse (exact code match), sorted by warehouse then stock."""
    return (
        warehouses.select("warehouse_code", "warehouse_name")
        .join(products.select("warehouse_code", CODE, NAME, STOCK), "warehouse_code")
        .orderBy(F.col("warehouse_code").asc(), F.col(STOCK).asc())
    )


def storage_by_product_line(products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock profile per product line over products stored in a known warehouse, largest first."""
    paired = products.select("product_line", CODE, STOCK, "warehouse_code").join(
        warehouses.select("warehouse_code"), "warehouse_code"
    )
    return (
        paired.groupBy("product_line")
        .agg(
            F.sum(STOCK).alias("total_inventory"),
            F.avg(STOCK).alias("avg_inventory"),
            F.count_distinct(CODE).alias("total_products"),
            F.count_distinct("warehouse_code").alias("total_warehouses"),
        )
        .orderBy(F.col("total_inventory").desc())
    )


def warehouse_summary(products: DataFrame, warehouses: DataFrame, code: str = "a") -> DataFrame:
    """Stock profile of one warehouse, chosen ignoring letter case; no row if it stores nothing."""
    chosen = warehouses.filter(equals_ignore_case("warehouse_code", code)).select("warehouse_code")
    paired = products.select("warehouse_code", CODE, STOCK).join(chosen, "warehouse_code")
    return paired.groupBy("warehouse_code").agg(
        F.sum(STOCK).alias("total_inventory"),
        F.avg(STOCK).alias("avg_inventory"),
        F.count_distinct(CODE).alias("total_products"),
    )


def warehouse_closure_scenarios(warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Every warehouse's stock profile and its share of all stock held in known warehouses."""
    per_code = products.groupBy("warehouse_code").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.sum(STOCK).alias("__total"),
        F.avg(STOCK).alias("avg_inventory"),
        F.count_distinct(CODE).alias("total_products"),
    )
    profile = warehouses.select("warehouse_code", "warehouse_name").join(per_code, "warehouse_code", "left")
    known_total = (
        products.join(warehouses.select("warehouse_code"), "warehouse_code")
        .agg(F.sum(STOCK))
        .scalar()
    )
    return profile.select(
        "warehouse_code",
        "warehouse_name",
        F.coalesce("product_rows", F.lit(0)).cast("bigint").alias("product_rows"),
        F.coalesce("__total", F.lit(0)).cast("bigint").alias("total_inventory"),
        "avg_inventory",
        F.coalesce("total_products", F.lit(0)).cast("bigint").alias("total_products"),
        safe_ratio(F.coalesce("__total", F.lit(0)), known_total).alias("inventory_share"),
    )


# --- revenue and integrity --------------------------------------------------------------------------

def monthly_product_demand(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, exact revenue and distinct orders per product and calendar month, years apart.

    Two-level aggregation: lines are first summed per (product, month, order), then counted per
    (product, month), so the distinct order count needs no row expansion, and a best-selling
    product spreads over its many orders in the first shuffle. Rows are dealt by order, then by
    product and month, to as many tasks as there are lines for.
    """
    tasks = tasks_for(lines)
    dated = lines.select("order_number", CODE, QTY, "price_each").repartition(tasks, "order_number").join(
        orders.select(
            "order_number",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        ),
        "order_number",
    )
    per_order = dated.groupBy(CODE, "year", "month", "order_number").agg(
        F.sum(QTY).alias("__units"), F.sum(_line_revenue(dated)).alias("__revenue")
    )
    return per_order.repartition(tasks, CODE, "year", "month").groupBy(CODE, "year", "month").agg(
        F.sum("__units").alias("total_quantity"),
        F.sum("__revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )


def _catalogue_lines(products: DataFrame) -> DataFrame:
    """One row per non-NULL product code; should copies disagree, the smallest product line wins."""
    return products.filter(F.col(CODE).isNotNull()).groupBy(CODE).agg(
        F.min("product_line").alias("product_line")
    )


def _one_row_per_code(products: DataFrame) -> DataFrame:
    """Code, name and stock once per non-NULL code; should copies disagree, the smallest
    (name, stock) wins. An aggregate rather than a window, so a repeated code costs one row."""
    first = products.filter(F.col(CODE).isNotNull()).groupBy(CODE).agg(F.min(F.struct(NAME, STOCK)).alias("__p"))
    return first.select(CODE, F.col(f"__p.{NAME}").alias(NAME), F.col(f"__p.{STOCK}").alias(STOCK))


def product_line_monthly_revenue(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact revenue and units per product line and calendar month; lines are summed per code first."""
    dated = lines.join(
        orders.select("order_number", F.year("order_date").alias("year"), F.month("order_date").alias("month")),
        "order_number",
    )
    per_code = dated.groupBy(CODE, "year", "month").agg(
        F.sum(_line_revenue(dated)).alias("__revenue"), F.sum(QTY).alias("__units")
    )
    return (
        per_code.join(_catalogue_lines(products), CODE)
        .groupBy("product_line", "year", "month")
        .agg(
            F.sum("__revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("__units").alias("total_quantity"),
        )
    )


def customer_order_value(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per ordering customer: orders, lines, units, exact revenue, first and last order dates."""
    per_order = lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum(QTY).alias("__units"),
        F.sum(_line_revenue(lines)).alias("__revenue"),
    )
    per_customer = (
        orders.select("order_number", "customer_number", "order_date")
        .join(per_order, "order_number", "left")
        .groupBy("customer_number")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("__lines"), F.lit(0)).cast("bigint").alias("line_count"),
            F.coalesce(F.sum("__units"), F.lit(0)).cast("bigint").alias("total_quantity"),
            F.coalesce(F.sum("__revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return customers.select("customer_number", "customer_name").join(per_customer, "customer_number")


def sales_rep_revenue(employees: DataFrame, customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per representative named by a customer: customers, their orders and exact order revenue."""
    per_order = lines.groupBy("order_number").agg(F.sum(_line_revenue(lines)).alias("__revenue"))
    per_customer = (
        orders.select("order_number", "customer_number")
        .join(per_order, "order_number", "left")
        .groupBy("customer_number")
        .agg(F.count(F.lit(1)).alias("__orders"), F.sum("__revenue").alias("__revenue"))
    )
    per_rep = (
        customers.filter(F.col("sales_rep_employee_number").isNotNull())
        .select("customer_number", F.col("sales_rep_employee_number").alias("employee_number"))
        .join(per_customer, "customer_number", "left")
        .groupBy("employee_number")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.coalesce(F.sum("__orders"), F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce(F.sum("__revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
        )
    )
    return employees.select("employee_number", "first_name", "last_name").join(per_rep, "employee_number")


def open_order_shortfall(
    products: DataFrame, lines: DataFrame, orders: DataFrame, statuses: tuple[str, ...] = ("In Process", "On Hold")
) -> DataFrame:
    """Units still to ship per product on open orders, against stock, with the shortfall."""
    open_orders = orders.filter(F.col("status").isin(*statuses)).select("order_number")
    per_code = lines.join(open_orders, "order_number", "left_semi").groupBy(CODE).agg(
        F.sum(QTY).alias("open_quantity")
    )
    catalogue = _one_row_per_code(products)
    return catalogue.join(per_code, CODE).select(
        CODE,
        NAME,
        STOCK,
        "open_quantity",
        F.greatest(F.col("open_quantity") - F.col(STOCK), F.lit(0)).cast("bigint").alias("shortfall"),
    )


def inventory_reorganization_report(products: DataFrame, warehouses: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct catalogue row with a code: stock, warehouse, all-time demand, turnover."""
    catalogue = products.filter(F.col(CODE).isNotNull()).distinct().select(
        CODE, NAME, "product_line", STOCK, "warehouse_code"
    )
    per_code = _units_per_code(lines)
    joined = catalogue.join(
        warehouses.select("warehouse_code", "warehouse_name"), "warehouse_code", "left"
    ).join(per_code, CODE, "left")
    line_count = F.coalesce("__lines", F.lit(0)).cast("bigint")
    total = F.coalesce("__units", F.lit(0)).cast("bigint")
    return joined.select(
        CODE,
        NAME,
        "product_line",
        STOCK,
        "warehouse_code",
        "warehouse_name",
        line_count.alias("line_count"),
        total.alias("total_quantity"),
        safe_ratio(total, STOCK).alias("turnover"),
        (line_count == 0).alias("never_sold"),
    )


def unsold_stock_value(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Value at buy price of stock of never-sold products, per stored warehouse code."""
    catalogue = products.filter(F.col(CODE).isNotNull()).distinct()
    unsold = catalogue.join(_distinct_codes(lines), CODE, "left_anti")
    return unsold.groupBy("warehouse_code").agg(
        F.count(F.lit(1)).alias("unsold_products"),
        F.sum(STOCK).cast("bigint").alias("unsold_units"),
        F.sum(F.col(STOCK).cast("decimal(10,0)") * F.col("buy_price")).cast(MONEY_TOTAL).alias("unsold_value"),
    )


def order_book_integrity_audit(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """One row of referential and duplicate counts over the order book.

    Lines are grouped once by all their columns (a partial aggregate, so repeated lines cost one
    row per task); the group counts give the duplicates and, joined against distinct order
    numbers and distinct product codes, weighted reference checks. The other counts are scalar
    subqueries over the smaller tables.
    """
    grouped = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("__n"))
    known_orders = orders.select("order_number").distinct().withColumn("__has_order", F.lit(True))
    known_codes = _distinct_codes(products).withColumn("__has_product", F.lit(True))
    checked = grouped.join(known_orders, "order_number", "left").join(known_codes, CODE, "left")
    n = F.col("__n")
    line_counts = checked.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.sum(F.when(F.col("__has_order").isNull(), n)), F.lit(0)).cast("bigint").alias("lines_unknown_order"),
        F.coalesce(F.sum(F.when(F.col("order_number") == 0, n)), F.lit(0)).cast("bigint").alias("lines_order_zero"),
        F.coalesce(F.sum(F.when(F.col("__has_product").isNull(), n)), F.lit(0)).cast("bigint").alias("lines_unknown_product"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("duplicate_lines"),
    )
    product_counts = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.coalesce(F.sum(F.when(F.col(CODE).isNull(), F.col("__n"))), F.lit(0)).alias("null_code"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("duplicates"),
    )
    unknown_warehouse = (
        products.join(warehouses.select("warehouse_code").distinct(), "warehouse_code", "left_anti")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    orders_without_lines = (
        orders.join(lines.select("order_number").distinct(), "order_number", "left_anti")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    customers_without_rep = (
        customers.join(
            employees.select(F.col("employee_number").alias("sales_rep_employee_number")).distinct(),
            "sales_rep_employee_number",
            "left_anti",
        )
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    return line_counts.select(
        "line_count",
        "lines_unknown_order",
        "lines_order_zero",
        "lines_unknown_product",
        "duplicate_lines",
        product_counts.select("null_code").scalar().cast("bigint").alias("products_null_code"),
        product_counts.select("duplicates").scalar().cast("bigint").alias("duplicate_product_rows"),
        unknown_warehouse.cast("bigint").alias("products_unknown_warehouse"),
        orders_without_lines.cast("bigint").alias("orders_without_lines"),
        customers_without_rep.cast("bigint").alias("customers_without_rep"),
    )


def product_margin_report(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Realised revenue against cost at buy price, per product with sales.

    Per code: units and exact revenue from the lines (summed before the join), cost = units x
    buy_price, gross margin, margin as a percentage of revenue, and the mean realised price's
    discount from list price (msrp). Should catalogue copies disagree, the smallest
    (name, buy price, list price) wins.
    """
    catalogue = (
        products.filter(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(F.min(F.struct(NAME, "buy_price", "msrp")).alias("__p"))
        .select(CODE, F.col(f"__p.{NAME}").alias(NAME), "__p.buy_price", "__p.msrp")
    )
    per_code = lines.groupBy(CODE).agg(
        F.sum(QTY).alias("units"), F.sum(_line_revenue(lines)).alias("__revenue")
    )
    joined = catalogue.join(per_code, CODE)
    revenue = F.col("__revenue").cast(MONEY_TOTAL)
    cost = (F.col("units").cast("decimal(20,0)") * F.col("buy_price")).cast(MONEY_TOTAL)
    return joined.select(
        CODE,
        NAME,
        "units",
        revenue.alias("revenue"),
        cost.alias("cost"),
        (revenue - cost).cast(MONEY_TOTAL).alias("gross_margin"),
        safe_ratio(revenue - cost, revenue, 100.0).alias("margin_pct"),
        (F.lit(100.0) - safe_ratio(safe_ratio(revenue, "units"), "msrp", 100.0)).alias("discount_from_list_pct"),
    )


def warehouse_capacity_use(warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Stock per warehouse against the share of capacity the warehouse reports in use.

    The implied capacity is stock / (pct_cap / 100) and the free capacity what remains; both
    NULL when the reported share is 0. Products match warehouses by exact code.
    """
    stock = products.groupBy("warehouse_code").agg(F.sum(STOCK).alias("__stock"))
    joined = warehouses.join(stock, "warehouse_code", "left")
    total = F.coalesce("__stock", F.lit(0)).cast("bigint")
    capacity = safe_ratio(total, F.col("warehouse_pct_cap"), 100.0)
    return joined.select(
        "warehouse_code",
        "warehouse_name",
        "warehouse_pct_cap",
        total.alias("total_inventory"),
        capacity.alias("implied_capacity"),
        (capacity - total).alias("free_capacity"),
    )


def null_comparison(products: DataFrame) -> DataFrame:
    """Per column: all rows, rows that ``column = NULL`` keeps (always 0), and rows that are NULL."""
    counts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(c) == F.lit(None)).alias("equals_null_rows"),
            F.count_if(F.col(c).isNull()).alias("is_null_rows"),
        )
        for c in products.columns
    ]
    return products.agg(F.array(*counts).alias("__columns")).select(F.inline("__columns"))
