"""Streaming jobs: each reads its table as a stream, runs until the available input is
processed, and returns the maintained result read back from storage.

State and results lie in ``state_dir``; a later run with the same folder goes on where the last
one stopped. Without it each run starts afresh. ``files_each`` limits the files of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.cleaning import REMOVE_DUPLICATES_SQL
from ledgerlens.jobs.sql_fragments import LATEST_CASES, day_first, lead_int, pct
from ledgerlens.jobs.pipelines import CASE_REPORT_UPSERT_SQL
from ledgerlens.sources import SCHEMAS, new_run_dir, read_stream, stream_glob
from ledgerlens.streaming import aggregates, corrections, fulfilment, reports


def _source(spark: SparkSession, data_dir: str, name: str, files_each: int | None) -> DataFrame:
    return read_stream(spark, stream_glob(data_dir, name), name, max_files_per_trigger=files_each)


def case_report_latest_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_each: int | None = None) -> DataFrame:
    """Stream the case reports into a latest-report table and read it."""
    out = state_dir or new_run_dir(spark, "case_report_latest_stream")
    reports.start_case_report_latest(spark, _source(spark, data_dir, "case_reports", files_each), out).awaitTermination()
    return reports.read_case_report_latest(spark, out)


CASE_REPORT_LATEST_STREAM_SQL = CASE_REPORT_UPSERT_SQL


def global_daily_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_each: int | None = None) -> DataFrame:
    """Stream the case reports into per-day global totals kept current under revisions, and read them."""
    out = state_dir or new_run_dir(spark, "global_daily_stream")
    reports.start_global_daily(spark, _source(spark, data_dir, "case_reports", files_each), out).awaitTermination()
    return reports.read_global_daily(spark, out)


GLOBAL_DAILY_STREAM_SQL = f"""
WITH {LATEST_CASES.strip()}
SELECT report_date, new_cases, new_deaths, {pct('new_deaths', 'new_cases')} AS death_pct FROM (
  SELECT report_date, CAST(SUM(new_cases) AS BIGINT) AS new_cases,
         CAST(SUM({lead_int('new_deaths')}) AS BIGINT) AS new_deaths
  FROM country_days GROUP BY report_date
)
"""


def rolling_vaccinations_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_each: int | None = None) -> DataFrame:
    """Stream the vaccination reports into per-location running doses, and read them."""
    out = state_dir or new_run_dir(spark, "rolling_vaccinations_stream")
    reports.start_rolling_vaccinations(
        spark, _source(spark, data_dir, "vaccination_reports", files_each), out
    ).awaitTermination()
    return reports.read_rolling_vaccinations(spark, out)


ROLLING_VACCINATIONS_STREAM_SQL = f"""
WITH latest AS (
  SELECT * FROM vaccination_reports
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
), days AS (
  SELECT location, {day_first('date')} AS report_date,
         {lead_int("NULLIF(new_vaccinations, '')")} AS new_vaccinations
  FROM latest WHERE {day_first('date')} IS NOT NULL
)
SELECT *, CAST(SUM(COALESCE(new_vaccinations, 0)) OVER (PARTITION BY location ORDER BY report_date) AS BIGINT)
          AS rolling_vaccinations
FROM days
"""


def product_demand_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_each: int | None = None) -> DataFrame:
    """Stream the order lines into running per-product line counts, units and revenue, and read them."""
    out = state_dir or new_run_dir(spark, "product_demand_stream")
    aggregates.start_product_demand(spark, _source(spark, data_dir, "order_details", files_each), out).awaitTermination()
    return aggregates.read_product_demand(spark, out)


PRODUCT_DEMAND_STREAM_SQL = """
SELECT product_code, COUNT(*) AS line_count, CAST(SUM(quantity_ordered) AS BIGINT) AS total_quantity,
       CAST(SUM(quantity_ordered * price_each) AS DECIMAL(38,2)) AS revenue
FROM order_details GROUP BY product_code
"""


def property_transfer_dedup_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_each: int | None = None) -> DataFrame:
    """Stream the property transfers and keep the lowest-id record of each sale, and read them."""
    out = state_dir or new_run_dir(spark, "property_transfer_dedup_stream")
    aggregates.start_transfer_dedup(spark, _source(spark, data_dir, "property_transfers", files_each), out).awaitTermination()
    return aggregates.read_transfer_dedup(spark, out, SCHEMAS["property_transfers"].fieldNames())


PROPERTY_TRANSFER_DEDUP_STREAM_SQL = REMOVE_DUPLICATES_SQL


def order_fulfilment_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_each: int | None = None) -> DataFrame:
    """Match orders with shipments as both arrive: when each order left, which left late, which still wait."""
    out = state_dir or new_run_dir(spark, "order_fulfilment_stream")
    orders, shipments = (_source(spark, data_dir, name, files_each) for name in ("order_headers", "shipments"))
    for query in fulfilment.start_order_fulfilment(spark, orders, shipments, out):
        query.awaitTermination()
    return fulfilment.read_order_fulfilment(spark, out)


ORDER_FULFILMENT_STREAM_SQL = """
WITH sent AS (
  SELECT o.order_number, COUNT(*) AS n, SUM(s.cartons) AS cartons, MIN(s.shipped_at) AS first_at, MAX(s.shipped_at) AS last_at
  FROM order_headers o JOIN (SELECT DISTINCT * FROM shipments) s ON s.order_number = o.order_number
   AND epoch(s.shipped_at) >= epoch(CAST(o.order_date AS TIMESTAMP))
   AND epoch(s.shipped_at) < epoch(CAST(o.order_date AS TIMESTAMP)) + 60 * 86400
  GROUP BY o.order_number
)
SELECT o.order_number, customer_number, order_date, required_date, COALESCE(n, 0) AS shipment_count,
       CAST(COALESCE(cartons, 0) AS BIGINT) AS cartons, first_at AS first_shipped_at, last_at AS last_shipped_at,
       CAST(last_at AT TIME ZONE 'UTC' AS DATE) > required_date AS shipped_late
FROM order_headers o LEFT JOIN sent USING (order_number) WHERE order_date IS NOT NULL
"""


def revenue_under_corrections(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_each: int | None = None) -> DataFrame:
    """Stream inserted, changed and deleted order lines into monthly revenue that follows every correction."""
    out = state_dir or new_run_dir(spark, "revenue_under_corrections")
    changes = _source(spark, data_dir, "order_line_changes", files_each)
    corrections.start_revenue_under_corrections(spark, changes, out).awaitTermination()
    return corrections.read_revenue_under_corrections(spark, out)


REVENUE_UNDER_CORRECTIONS_SQL = """
WITH valid AS (
  SELECT * FROM order_line_changes
  WHERE lower(change_type) = 'delete' OR (lower(change_type) IN ('insert', 'update')
    AND quantity_ordered IS NOT NULL AND price_each IS NOT NULL AND order_date IS NOT NULL)
), last AS (
  SELECT * FROM valid
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_number, order_line_number ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, COUNT(*) AS line_count,
       CAST(SUM(quantity_ordered) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(quantity_ordered AS DECIMAL(18, 0)) * price_each) AS DECIMAL(38, 2)) AS revenue
FROM last WHERE lower(change_type) <> 'delete' GROUP BY ALL
"""
