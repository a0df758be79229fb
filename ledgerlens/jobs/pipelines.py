"""Jobs with side effects: ingest with quarantine, upserts, staging, views and snapshots.

Each run writes under a fresh folder of the cluster's shared checkpoint folder and returns its
main result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.cleaning import CLEAN_PROPERTY_TRANSFERS_SQL
from ledgerlens.jobs.epidemic import COVERAGE_SERIES_SQL
from ledgerlens.jobs.sql_fragments import day_first, strict_int
from ledgerlens.plans import ingest, snapshots, staging
from ledgerlens.plans.upsert import LatestTable, year_of_arrival
from ledgerlens.sources import new_run_dir, publish_table, read_table, table_path


_DAY_FIRST = day_first("date")


def case_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the case reports, quarantining invalid rows, and read back the typed rows."""
    path = new_run_dir(spark, "case_report_ingest")
    ingest.ingest_case_reports(read_table(spark, data_dir, "case_reports"), path)
    return ingest.read_valid(spark, path, ingest.CASE_TYPED)


def _case_ingest_sql() -> str:
    checks = {c: strict_int(c, True) for c in ("population", "total_deaths", "new_deaths")}
    valid = " AND ".join(ok for ok, _ in checks.values())
    return f"""
SELECT iso_code, continent, location, {_DAY_FIRST} AS report_date, {checks['population'][1]} AS population,
       total_cases, new_cases, {checks['total_deaths'][1]} AS total_deaths, {checks['new_deaths'][1]} AS new_deaths,
       reported_at
FROM case_reports WHERE {_DAY_FIRST} IS NOT NULL AND {valid}
"""


CASE_REPORT_INGEST_SQL = _case_ingest_sql()


def vaccination_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the vaccination reports, quarantining invalid rows, and read back the
    typed rows."""
    path = new_run_dir(spark, "vaccination_report_ingest")
    ingest.ingest_vaccination_reports(read_table(spark, data_dir, "vaccination_reports"), path)
    return ingest.read_valid(spark, path, ingest.VACCINATION_TYPED)


def _vaccination_ingest_sql() -> str:
    names = ("total_vaccinations", "new_vaccinations", "people_vaccinated")
    checks = {c: strict_int(c, False) for c in names}
    valid = " AND ".join(ok for ok, _ in checks.values())
    typed = ", ".join(f"{checks[c][1]} AS {c}" for c in names)
    return f"""
SELECT iso_code, location, {_DAY_FIRST} AS report_date, {typed}, reported_at
FROM vaccination_reports WHERE {_DAY_FIRST} IS NOT NULL AND {valid}
"""


VACCINATION_REPORT_INGEST_SQL = _vaccination_ingest_sql()


def order_book_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check distinct order lines against orders and products, quarantining failures, and read back
    the clean dated lines."""
    path = new_run_dir(spark, "order_book_ingest")
    ingest.ingest_order_lines(
        read_table(spark, data_dir, "order_details"),
        read_table(spark, data_dir, "order_headers"),
        read_table(spark, data_dir, "products"),
        path,
    )
    return ingest.read_valid(spark, path, ingest.ORDER_LINE_TYPED)


ORDER_BOOK_INGEST_SQL = """
WITH dl AS (
  SELECT DISTINCT order_number, order_line_number, product_code, quantity_ordered, price_each FROM order_details
)
SELECT dl.order_number, dl.order_line_number, dl.product_code, dl.quantity_ordered, dl.price_each,
       o.order_date, o.customer_number
FROM dl JOIN order_headers o ON dl.order_number = o.order_number
WHERE EXISTS (SELECT 1 FROM products p WHERE p.product_code = dl.product_code)
"""


def case_report_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the case reports in batches by arrival year into a current table.

    The table lies in ``state_dir``, where a later run goes on after the last merged batch; without
    one it is a fresh table.
    """
    reports = read_table(spark, data_dir, "case_reports")
    table = LatestTable(spark, state_dir or new_run_dir(spark, "case_report_upsert"), ["location", "date"])
    table.merge_split(reports, year_of_arrival("reported_at"))
    return table.current()


CASE_REPORT_UPSERT_SQL = """
SELECT * FROM case_reports
QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
"""


def vaccination_report_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the vaccination reports in batches by arrival year into a current table.

    The table lies in ``state_dir``, where a later run goes on after the last merged batch; without
    one it is a fresh table.
    """
    reports = read_table(spark, data_dir, "vaccination_reports")
    table = LatestTable(
        spark, state_dir or new_run_dir(spark, "vaccination_report_upsert"), ["iso_code", "date"], ascending_ties=["location"]
    )
    table.merge_split(reports, year_of_arrival("reported_at"))
    return table.current()


VACCINATION_REPORT_UPSERT_SQL = """
SELECT * FROM vaccination_reports
QUALIFY ROW_NUMBER() OVER (PARTITION BY iso_code, date ORDER BY reported_at DESC, location ASC) = 1
"""


def vaccination_coverage_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and re-create the staging table at a fresh shared location, insert the typed rows,
    and report running doses as a percentage of population from the stored rows."""
    return staging.stage_vaccination_coverage(
        spark,
        read_table(spark, data_dir, "case_reports"),
        read_table(spark, data_dir, "vaccination_reports"),
        location=new_run_dir(spark, "vaccination_coverage_staging"),
    )


VACCINATION_COVERAGE_STAGED_SQL = f"""
SELECT continent, location, CAST(date AS TIMESTAMP) AS date, CAST(population AS DECIMAL(10,0)) AS population,
       CAST(new_vaccinations AS DECIMAL(10,0)) AS new_vaccinations,
       CAST(rolling_vaccinations AS DECIMAL(10,0)) AS rolling_vaccinations,
       CAST(rolling_vaccinations AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS percent_vaccinated
FROM ({COVERAGE_SERIES_SQL})
"""


def vaccination_coverage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the named view of the typed country-day series and read it back."""
    return staging.publish_vaccination_series(
        spark, read_table(spark, data_dir, "case_reports"), read_table(spark, data_dir, "vaccination_reports")
    )


VACCINATION_COVERAGE_VIEW_SQL = f"""
SELECT continent, location, date, population, new_vaccinations_text AS new_vaccinations, rolling_vaccinations
FROM ({COVERAGE_SERIES_SQL})
"""


def property_transfer_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the property transfers, write them as a new snapshot and read it back."""
    return snapshots.snapshot_cleaned_transfers(
        spark, read_table(spark, data_dir, "property_transfers"), new_run_dir(spark, "property_transfer_cleaning")
    )


PROPERTY_TRANSFER_CLEANING_SQL = CLEAN_PROPERTY_TRANSFERS_SQL


def product_catalog_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rows without a code, then discount low-stock prices once, as a new snapshot."""
    return snapshots.maintain_catalog(
        spark, read_table(spark, data_dir, "products"), new_run_dir(spark, "product_catalog_maintenance")
    )


PRODUCT_CATALOG_MAINTENANCE_SQL = """
SELECT product_code, product_name, product_line, product_scale, product_vendor, product_description,
       quantity_in_stock,
       CAST(CASE WHEN quantity_in_stock > 0 AND quantity_in_stock < 500
                 THEN ROUND(buy_price * 0.80, 2) ELSE buy_price END AS DECIMAL(10,2)) AS buy_price,
       msrp, warehouse_code
FROM products WHERE product_code IS NOT NULL
"""


def published_products(spark: SparkSession, data_dir: str, database: str = "order_book") -> DataFrame:
    """Publish the products as a table of a named database, and read them from there.

    Any job takes ``database:<name>`` in place of a folder; the session's current database stays.
    """
    publish_table(spark, database, "products", table_path(data_dir, "products"))
    return read_table(spark, f"database:{database}", "products")


PUBLISHED_PRODUCTS_SQL = "SELECT * FROM products"
