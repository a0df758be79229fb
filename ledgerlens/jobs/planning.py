"""Stock planning jobs: allocation to open orders, product classes and companions, warehouse closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import stock_planning
from ledgerlens.sources import read_table


def open_order_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each line of an open order gets of the stock, oldest order first, and what must wait."""
    return stock_planning.open_order_allocation(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "order_details"),
        read_table(spark, data_dir, "order_headers"),
    )


OPEN_ORDER_ALLOCATION_SQL = """
WITH stock AS (
  SELECT product_code, arg_min(quantity_in_stock, (product_name, quantity_in_stock)) AS s
  FROM products WHERE product_code IS NOT NULL GROUP BY product_code
), queue AS (
  SELECT DISTINCT d.order_number, d.order_line_number, d.product_code, d.quantity_ordered, d.price_each, o.order_date
  FROM order_details d JOIN order_headers o USING (order_number)
  WHERE o.status IN ('In Process', 'On Hold')
), served AS (
  SELECT q.*, s, SUM(quantity_ordered) OVER (
    PARTITION BY product_code
    ORDER BY order_date NULLS LAST, order_number, order_line_number, quantity_ordered, price_each
    ROWS UNBOUNDED PRECEDING) AS through
  FROM queue q JOIN stock USING (product_code)
)
SELECT order_number, order_line_number, product_code, quantity_ordered, price_each, order_date,
       CAST(quantity_ordered - LEAST(quantity_ordered, GREATEST(through - s, 0)) AS BIGINT) AS allocated_quantity,
       CAST(LEAST(quantity_ordered, GREATEST(through - s, 0)) AS BIGINT) AS backorder_quantity
FROM served
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products classed A, B or C by their part in total revenue."""
    return stock_planning.product_abc_classes(
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "order_details")
    )


PRODUCT_ABC_CLASSES_SQL = """
WITH sold AS (
  SELECT product_code, CAST(COALESCE(SUM(quantity_ordered * price_each), 0) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT DISTINCT product_code FROM products WHERE product_code IS NOT NULL)
  LEFT JOIN order_details USING (product_code) GROUP BY product_code
), ranked AS (
  SELECT *, ROW_NUMBER() OVER best AS revenue_rank, SUM(revenue) OVER best AS through, SUM(revenue) OVER () AS total
  FROM sold WINDOW best AS (ORDER BY revenue DESC, product_code ROWS UNBOUNDED PRECEDING)
)
SELECT product_code, revenue, revenue_rank, CAST(through AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS cumulative_share,
       CASE WHEN revenue = 0 THEN 'C' WHEN (through - revenue) * 100 < total * 80 THEN 'A'
            WHEN (through - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others most often bought in the same orders."""
    return stock_planning.product_companions(
        read_table(spark, data_dir, "order_details"), read_table(spark, data_dir, "order_headers")
    )


PRODUCT_COMPANIONS_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_number, product_code FROM order_details SEMI JOIN order_headers USING (order_number)
), held AS (
  SELECT product_code, COUNT(*) AS n FROM baskets GROUP BY product_code
), pairs AS (
  SELECT a.product_code, b.product_code AS companion_code, COUNT(*) AS pair_orders
  FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product_code <> b.product_code GROUP BY 1, 2
), best AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY pair_orders DESC, companion_code) AS INT)
            AS companion_rank
  FROM pairs
)
SELECT best.product_code, companion_code, companion_rank, pair_orders, p.n AS product_orders,
       pair_orders / p.n AS confidence,
       (pair_orders / p.n) / (c.n / (SELECT COUNT(DISTINCT order_number) FROM baskets)) AS lift
FROM best JOIN held p ON p.product_code = best.product_code JOIN held c ON c.product_code = companion_code
WHERE companion_rank <= 10
"""


def warehouse_relocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each warehouse in turn, where its products would go if it closed."""
    return stock_planning.warehouse_relocation_plan(
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "warehouses")
    )


def warehouse_relocation_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed warehouse, the products and units for which no other warehouse has room."""
    return stock_planning.relocation_shortfall(warehouse_relocation_plan(spark, data_dir))
