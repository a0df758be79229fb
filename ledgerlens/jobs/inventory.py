"""Order book jobs: catalogue checks, demand, turnover, warehouses, revenue and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import inventory as inv
from ledgerlens.operators import sales_reports
from ledgerlens.sources import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with no product code, all columns unchanged."""
    (products,) = _t(spark, data_dir, "products")
    return inv.null_key_audit(products)


NULL_KEY_AUDIT_SQL = "SELECT * FROM products WHERE product_code IS NULL"


def null_key_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue without rows lacking a product code; with the audit it partitions the input."""
    (products,) = _t(spark, data_dir, "products")
    return inv.null_key_purge(products)


NULL_KEY_PURGE_SQL = "SELECT * FROM products WHERE product_code IS NOT NULL"


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with 0 < stock < limit, strictly; sales are not consulted."""
    (products,) = _t(spark, data_dir, "products")
    return inv.low_stock(products, limit=1000)


LOW_STOCK_SQL = """
SELECT product_code, product_name, quantity_in_stock
FROM products WHERE quantity_in_stock > 0 AND quantity_in_stock < 1000
"""


def discount_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the buy price where 0 < stock < limit, rounding half up to cents."""
    (products,) = _t(spark, data_dir, "products")
    return inv.discount_low_stock(products, limit=500, factor="0.80")


DISCOUNT_LOW_STOCK_SQL = """
SELECT product_code, product_name, product_line, product_scale, product_vendor, product_description,
       quantity_in_stock,
       CAST(CASE WHEN quantity_in_stock > 0 AND quantity_in_stock < 500
                 THEN ROUND(buy_price * 0.80, 2) ELSE buy_price END AS DECIMAL(10,2)) AS buy_price,
       msrp, warehouse_code
FROM products
"""


def top_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most units ordered, ties broken by ascending code."""
    products, lines = _t(spark, data_dir, "products", "order_details")
    return inv.top_demand(products, lines, k=10)


def reorder_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line of a product stocked at or below 1000 units: 1000 - stock - ordered."""
    products, lines, orders = _t(spark, data_dir, "products", "order_details", "order_headers")
    return inv.reorder_quantity(products, lines, orders, target=1000)


def product_line_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a code per product line, fewest first; a line without codes shows 0."""
    (products,) = _t(spark, data_dir, "products")
    return inv.product_line_sizes(products)


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer who has any, most first. Orders are counted before the join."""
    customers, orders = _t(spark, data_dir, "customer_accounts", "order_headers")
    return inv.customer_order_counts(customers, orders)


def sales_rep_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per representative through their assigned customers, most first."""
    employees, customers, orders = _t(spark, data_dir, "employees", "customer_accounts", "order_headers")
    return inv.sales_rep_orders(employees, customers, orders)


def warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per warehouse (exact code match), sorted by warehouse then stock."""
    warehouses, products = _t(spark, data_dir, "warehouses", "products")
    return inv.warehouse_stock(warehouses, products)


def stock_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock beside all-time units ordered, most first; unsold products show NULL, sorted last."""
    products, lines = _t(spark, data_dir, "products", "order_details")
    return inv.stock_vs_sales(products, lines)


def non_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with no lines (order_number NULL), plus each pairing with a line on order 0."""
    products, lines = _t(spark, data_dir, "products", "order_details")
    return inv.non_moving(products, lines)


def low_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products whose all-time units ordered / stock is under 0.5, highest first."""
    products, lines = _t(spark, data_dir, "products", "order_details")
    return inv.low_turnover(products, lines, threshold=0.5)


def never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows whose code appears on no order line (NULL codes match nothing)."""
    products, lines = _t(spark, data_dir, "products", "order_details")
    return inv.never_sold(products, lines)


def product_line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and units per product line, most orders first."""
    products, lines = _t(spark, data_dir, "products", "order_details")
    return inv.product_line_sales(products, lines)


def recent_slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered in the six months before the latest order, divided by stock, under 0.5."""
    products, lines, orders = _t(spark, data_dir, "products", "order_details", "order_headers")
    return inv.recent_slow_movers(products, lines, orders, months=6, threshold=0.5)


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product and calendar month, all years pooled; undated orders form a NULL month."""
    products, lines, orders = _t(spark, data_dir, "products", "order_details", "order_headers")
    return inv.seasonal_demand(products, lines, orders)


def storage_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock profile per product line over products stored in a known warehouse, largest first."""
    products, warehouses = _t(spark, data_dir, "products", "warehouses")
    return inv.storage_by_product_line(products, warehouses)


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock profile of one warehouse, chosen ignoring letter case; no row if it stores nothing."""
    products, warehouses = _t(spark, data_dir, "products", "warehouses")
    return inv.warehouse_summary(products, warehouses, code="a")


def warehouse_closure_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse's stock profile and its share of all stock held in known warehouses."""
    warehouses, products = _t(spark, data_dir, "warehouses", "products")
    return inv.warehouse_closure_scenarios(warehouses, products)


WAREHOUSE_CLOSURE_SCENARIOS_SQL = """
WITH per_w AS (
  SELECT w.warehouse_code, w.warehouse_name, COUNT(p.warehouse_code) AS product_rows,
         CAST(COALESCE(SUM(p.quantity_in_stock), 0) AS BIGINT) AS total_inventory,
         AVG(p.quantity_in_stock) AS avg_inventory,
         COUNT(DISTINCT p.product_code) AS total_products
  FROM warehouses w LEFT JOIN products p ON w.warehouse_code = p.warehouse_code
  GROUP BY w.warehouse_code, w.warehouse_name
)
SELECT *, CAST(total_inventory AS DOUBLE) / NULLIF(CAST(SUM(total_inventory) OVER () AS DOUBLE), 0)
          AS inventory_share
FROM per_w
"""


def monthly_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, exact revenue and distinct orders per product and calendar month, years apart."""
    lines, orders = _t(spark, data_dir, "order_details", "order_headers")
    return inv.monthly_product_demand(lines, orders)


MONTHLY_PRODUCT_DEMAND_SQL = """
SELECT d.product_code, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(SUM(d.quantity_ordered) AS BIGINT) AS total_quantity,
       CAST(SUM(d.quantity_ordered * d.price_each) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT d.order_number) AS order_count
FROM order_details d JOIN order_headers o ON d.order_number = o.order_number
GROUP BY d.product_code, year(o.order_date), month(o.order_date)
"""


def product_line_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue and units per product line and calendar month; lines are summed per code first."""
    products, lines, orders = _t(spark, data_dir, "products", "order_details", "order_headers")
    return inv.product_line_monthly_revenue(products, lines, orders)


PRODUCT_LINE_MONTHLY_REVENUE_SQL = """
WITH cat AS (
  SELECT product_code, MIN(product_line) AS product_line
  FROM products WHERE product_code IS NOT NULL GROUP BY product_code
)
SELECT c.product_line, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(SUM(d.quantity_ordered * d.price_each) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(d.quantity_ordered) AS BIGINT) AS total_quantity
FROM order_details d
JOIN cat c ON d.product_code = c.product_code
JOIN order_headers o ON d.order_number = o.order_number
GROUP BY c.product_line, year(o.order_date), month(o.order_date)
"""


def customer_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordering customer: orders, lines, units, exact revenue, first and last order dates."""
    customers, orders, lines = _t(spark, data_dir, "customer_accounts", "order_headers", "order_details")
    return inv.customer_order_value(customers, orders, lines)


CUSTOMER_ORDER_VALUE_SQL = """
WITH per_order AS (
  SELECT order_number, COUNT(*) AS n, SUM(quantity_ordered) AS q, SUM(quantity_ordered * price_each) AS r
  FROM order_details GROUP BY order_number
)
SELECT c.customer_number, c.customer_name, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS line_count,
       CAST(COALESCE(SUM(p.q), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(p.r), 0) AS DECIMAL(38,2)) AS revenue,
       MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS last_order_date
FROM customer_accounts c
JOIN order_headers o ON c.customer_number = o.customer_number
LEFT JOIN per_order p ON o.order_number = p.order_number
GROUP BY c.customer_number, c.customer_name
"""


def sales_rep_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per representative named by a customer: customers, their orders and exact order revenue."""
    employees, customers, orders, lines = _t(
        spark, data_dir, "employees", "customer_accounts", "order_headers", "order_details"
    )
    return inv.sales_rep_revenue(employees, customers, orders, lines)


SALES_REP_REVENUE_SQL = """
WITH per_order AS (
  SELECT order_number, SUM(quantity_ordered * price_each) AS r FROM order_details GROUP BY order_number
), per_customer AS (
  SELECT o.customer_number, COUNT(*) AS n_orders, SUM(p.r) AS r
  FROM order_headers o LEFT JOIN per_order p ON o.order_number = p.order_number
  GROUP BY o.customer_number
)
SELECT e.employee_number, e.first_name, e.last_name, COUNT(*) AS customer_count,
       CAST(COALESCE(SUM(pc.n_orders), 0) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(pc.r), 0) AS DECIMAL(38,2)) AS revenue
FROM employees e
JOIN customer_accounts c ON e.employee_number = c.sales_rep_employee_number
LEFT JOIN per_customer pc ON c.customer_number = pc.customer_number
GROUP BY e.employee_number, e.first_name, e.last_name
"""


def open_order_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units still to ship per product on open orders, against stock, with the shortfall."""
    products, lines, orders = _t(spark, data_dir, "products", "order_details", "order_headers")
    return inv.open_order_shortfall(products, lines, orders)


OPEN_ORDER_SHORTFALL_SQL = """
WITH cat AS (
  SELECT product_code, product_name, quantity_in_stock FROM (
    SELECT product_code, product_name, quantity_in_stock,
           ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY product_name, quantity_in_stock) AS rn
    FROM products WHERE product_code IS NOT NULL
  ) WHERE rn = 1
), open_q AS (
  SELECT d.product_code, SUM(d.quantity_ordered) AS q
  FROM order_details d
  WHERE d.order_number IN (SELECT order_number FROM order_headers WHERE status IN ('In Process', 'On Hold'))
  GROUP BY d.product_code
)
SELECT c.product_code, c.product_name, c.quantity_in_stock, CAST(q AS BIGINT) AS open_quantity,
       CAST(GREATEST(q - c.quantity_in_stock, 0) AS BIGINT) AS shortfall
FROM cat c JOIN open_q USING (product_code)
"""


def inventory_reorganization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct catalogue row with a code: stock, warehouse, all-time demand, turnover."""
    products, warehouses, lines = _t(spark, data_dir, "products", "warehouses", "order_details")
    return inv.inventory_reorganization_report(products, warehouses, lines)


INVENTORY_REORGANIZATION_REPORT_SQL = """
WITH cat AS (
  SELECT DISTINCT product_code, product_name, product_line, quantity_in_stock, warehouse_code
  FROM products WHERE product_code IS NOT NULL
), per_code AS (
  SELECT product_code, COUNT(*) AS n, SUM(quantity_ordered) AS q FROM order_details GROUP BY product_code
)
SELECT c.product_code, c.product_name, c.product_line, c.quantity_in_stock, c.warehouse_code, w.warehouse_name,
       CAST(COALESCE(pc.n, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(pc.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(pc.q, 0) AS DOUBLE) / NULLIF(CAST(c.quantity_in_stock AS DOUBLE), 0) AS turnover,
       COALESCE(pc.n, 0) = 0 AS never_sold
FROM cat c
LEFT JOIN warehouses w ON c.warehouse_code = w.warehouse_code
LEFT JOIN per_code pc ON c.product_code = pc.product_code
"""


def unsold_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value at buy price of stock of never-sold products, per stored warehouse code."""
    products, lines = _t(spark, data_dir, "products", "order_details")
    return inv.unsold_stock_value(products, lines)


UNSOLD_STOCK_VALUE_SQL = """
WITH cat AS (SELECT DISTINCT * FROM products WHERE product_code IS NOT NULL)
SELECT warehouse_code, COUNT(*) AS unsold_products,
       CAST(SUM(quantity_in_stock) AS BIGINT) AS unsold_units,
       CAST(SUM(quantity_in_stock * buy_price) AS DECIMAL(38,2)) AS unsold_value
FROM cat c
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.product_code = c.product_code)
GROUP BY warehouse_code
"""


def order_book_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of referential and duplicate counts over the order book."""
    lines, orders, products, warehouses, customers, employees = _t(
        spark, data_dir, "order_details", "order_headers", "products", "warehouses", "customer_accounts", "employees"
    )
    return inv.order_book_integrity_audit(lines, orders, products, warehouses, customers, employees)


ORDER_BOOK_INTEGRITY_AUDIT_SQL = """
SELECT
  (SELECT COUNT(*) FROM order_details) AS line_count,
  (SELECT COUNT(*) FROM order_details d
    WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_number = d.order_number)) AS lines_unknown_order,
  (SELECT COUNT(*) FROM order_details WHERE order_number = 0) AS lines_order_zero,
  (SELECT COUNT(*) FROM order_details d
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = d.product_code)) AS lines_unknown_product,
  (SELECT COUNT(*) FROM order_details) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_details))
    AS duplicate_lines,
  (SELECT COUNT(*) FROM products WHERE product_code IS NULL) AS products_null_code,
  (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
    AS duplicate_product_rows,
  (SELECT COUNT(*) FROM products p
    WHERE NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_code = p.warehouse_code))
    AS products_unknown_warehouse,
  (SELECT COUNT(*) FROM order_headers o
    WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_number = o.order_number)) AS orders_without_lines,
  (SELECT COUNT(*) FROM customer_accounts c
    WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_number = c.sales_rep_employee_number))
    AS customers_without_rep
"""


def rep_hierarchy_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per employee directly and through everyone reporting to them, with team size and depth."""
    from ledgerlens.operators.hierarchy import rep_hierarchy_order_rollup as rollup

    employees, customers, orders = _t(spark, data_dir, "employees", "customer_accounts", "order_headers")
    return rollup(employees, customers, orders)


REP_HIERARCHY_ORDER_ROLLUP_SQL = """
WITH RECURSIVE edges AS (
  SELECT e.employee_number AS member, e.reports_to AS ancestor
  FROM employees e JOIN employees m ON e.reports_to = m.employee_number
), closure(member, ancestor) AS (
  SELECT member, ancestor FROM edges
  UNION
  SELECT c.member, e.ancestor FROM closure c JOIN edges e ON c.ancestor = e.member
), direct AS (
  SELECT c.sales_rep_employee_number AS employee_number, COUNT(*) AS n
  FROM customer_accounts c JOIN order_headers o ON o.customer_number = c.customer_number
  GROUP BY 1
), cyc AS (
  SELECT DISTINCT member AS x FROM closure WHERE member = ancestor
), team AS (
  SELECT employee_number AS leader, employee_number AS member FROM employees
  UNION
  SELECT ancestor, member FROM closure
)
SELECT e.employee_number, e.reports_to, CAST(COALESCE(d.n, 0) AS BIGINT) AS direct_orders,
       (SELECT COUNT(*) FROM team t WHERE t.leader = e.employee_number) AS team_size,
       (SELECT CAST(COALESCE(SUM(d2.n), 0) AS BIGINT)
          FROM team t LEFT JOIN direct d2 ON d2.employee_number = t.member
         WHERE t.leader = e.employee_number) AS team_orders,
       CASE WHEN EXISTS (SELECT 1 FROM closure c JOIN cyc ON c.ancestor = cyc.x WHERE c.member = e.employee_number)
            THEN NULL
            ELSE CAST((SELECT COUNT(DISTINCT ancestor) FROM closure c WHERE c.member = e.employee_number) AS INTEGER)
       END AS depth
FROM employees e LEFT JOIN direct d ON d.employee_number = e.employee_number
"""


def product_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised revenue against cost at buy price, per product with sales."""
    products, lines = _t(spark, data_dir, "products", "order_details")
    return inv.product_margin_report(products, lines)


PRODUCT_MARGIN_REPORT_SQL = """
WITH cat AS (
  SELECT product_code, product_name, buy_price, msrp FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY product_name, buy_price, msrp) AS rn
    FROM products WHERE product_code IS NOT NULL
  ) WHERE rn = 1
), per_code AS (
  SELECT product_code, SUM(quantity_ordered) AS units, SUM(quantity_ordered * price_each) AS revenue
  FROM order_details GROUP BY product_code
), m AS (
  SELECT c.product_code, c.product_name, CAST(p.units AS BIGINT) AS units,
         CAST(p.revenue AS DECIMAL(38,2)) AS revenue,
         CAST(p.units * c.buy_price AS DECIMAL(38,2)) AS cost, c.msrp
  FROM cat c JOIN per_code p ON c.product_code = p.product_code
)
SELECT product_code, product_name, units, revenue, cost, CAST(revenue - cost AS DECIMAL(38,2)) AS gross_margin,
       CAST(revenue - cost AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct,
       100 - (CAST(revenue AS DOUBLE) / NULLIF(CAST(units AS DOUBLE), 0)) / NULLIF(CAST(msrp AS DOUBLE), 0) * 100
         AS discount_from_list_pct
FROM m
"""


def warehouse_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock per warehouse against the share of capacity the warehouse reports in use."""
    warehouses, products = _t(spark, data_dir, "warehouses", "products")
    return inv.warehouse_capacity_use(warehouses, products)


WAREHOUSE_CAPACITY_USE_SQL = """
WITH stock AS (SELECT warehouse_code, SUM(quantity_in_stock) AS s FROM products GROUP BY warehouse_code)
SELECT w.warehouse_code, w.warehouse_name, w.warehouse_pct_cap, CAST(COALESCE(s.s, 0) AS BIGINT) AS total_inventory,
       CAST(COALESCE(s.s, 0) AS DOUBLE) / NULLIF(CAST(w.warehouse_pct_cap AS DOUBLE), 0) * 100 AS implied_capacity,
       CAST(COALESCE(s.s, 0) AS DOUBLE) / NULLIF(CAST(w.warehouse_pct_cap AS DOUBLE), 0) * 100
         - CAST(COALESCE(s.s, 0) AS DOUBLE) AS free_capacity
FROM warehouses w LEFT JOIN stock s ON w.warehouse_code = s.warehouse_code
"""


def null_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show per catalogue column that comparing with NULL finds no row, beside the rows that are NULL."""
    return inv.null_comparison(read_table(spark, data_dir, "products"))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting month order again in any later span of months."""
    return sales_reports.customer_retention_cohorts(*_t(spark, data_dir, "order_headers"))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT customer_number, CAST(date_trunc('month', order_date) AS DATE) AS m FROM order_headers WHERE order_date IS NOT NULL
), months AS (SELECT DISTINCT m FROM active),
firsts AS (SELECT customer_number, MIN(m) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS n FROM firsts GROUP BY 1),
counted AS (
  SELECT cohort, f.m AS a, t.m AS b, COUNT(DISTINCT customer_number) AS n
  FROM active JOIN firsts USING (customer_number) JOIN months f ON f.m >= cohort AND f.m <= active.m JOIN months t ON t.m >= active.m
  GROUP BY ALL
)
SELECT s.cohort AS cohort_month, f.m AS from_month, t.m AS to_month, s.n AS cohort_size, COALESCE(c.n, 0) AS active_customers,
       COALESCE(c.n, 0) / s.n * 100 AS active_pct
FROM sizes s JOIN months f ON f.m >= s.cohort JOIN months t ON t.m >= f.m
LEFT JOIN counted c ON c.cohort = s.cohort AND c.a = f.m AND c.b = t.m
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by product line, representative, country and month with every subtotal."""
    return sales_reports.sales_cube(*_t(spark, data_dir, "products", "order_details", "order_headers", "customer_accounts"))


SALES_CUBE_SQL = """
WITH line_of AS (SELECT product_code, MIN(product_line) AS product_line FROM products WHERE product_code IS NOT NULL GROUP BY 1),
sales AS (
  SELECT l.product_line, c.sales_rep_employee_number AS sales_rep, c.country, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
         quantity_ordered, price_each, o.order_number, c.customer_number
  FROM order_details JOIN line_of l USING (product_code) JOIN order_headers o USING (order_number) JOIN customer_accounts c USING (customer_number)
)
SELECT concat_ws(',', CASE WHEN GROUPING(product_line) = 0 THEN 'product_line' END, CASE WHEN GROUPING(sales_rep) = 0 THEN 'sales_rep' END,
                 CASE WHEN GROUPING(country) = 0 THEN 'country' END, CASE WHEN GROUPING(month) = 0 THEN 'month' END) AS level,
       product_line, sales_rep, country, month,
       CAST(SUM(CAST(quantity_ordered AS DECIMAL(18, 0)) * price_each) AS DECIMAL(38, 2)) AS revenue,
       CAST(SUM(quantity_ordered) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT order_number) AS order_count, COUNT(DISTINCT customer_number) AS customer_count
FROM sales GROUP BY CUBE (product_line, sales_rep, country, month) HAVING COUNT(*) > 0
"""


def just_in_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries that products would have taken if stock were only replenished when it runs short."""
    return sales_reports.just_in_time_replay(*_t(spark, data_dir, "products", "order_details", "order_headers"))
