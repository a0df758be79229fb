"""Declared schemas of the raw tables, and readers that apply them.

Reading with a declared schema skips inference, fixes the types the operators rely on, and
lets Spark prune columns and push filters into the Parquet scan. Each table is one Parquet
file or folder named ``<table>.parquet`` under a data directory given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerlens.sources.catalog import scan_namespaced


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(10, 2)

CASE_REPORTS = _schema(
    ("iso_code", StringType()),
    ("continent", StringType()),
    ("location", StringType()),
    ("date", StringType()),
    ("population", StringType()),
    ("total_cases", LongType()),
    ("new_cases", LongType()),
    ("total_deaths", StringType()),
    ("new_deaths", StringType()),
    ("reported_at", TimestampType()),
)

VACCINATION_REPORTS = _schema(
    ("iso_code", StringType()),
    ("location", StringType()),
    ("date", StringType()),
    ("total_vaccinations", StringType()),
    ("new_vaccinations", StringType()),
    ("people_vaccinated", StringType()),
    ("reported_at", TimestampType()),
)

PRODUCTS = _schema(
    ("product_code", StringType()),
    ("product_name", StringType()),
    ("product_line", StringType()),
    ("product_scale", StringType()),
    ("product_vendor", StringType()),
    ("product_description", StringType()),
    ("quantity_in_stock", IntegerType()),
    ("buy_price", MONEY),
    ("msrp", MONEY),
    ("warehouse_code", StringType()),
)

WAREHOUSES = _schema(
    ("warehouse_code", StringType()),
    ("warehouse_name", StringType()),
    ("warehouse_pct_cap", IntegerType()),
)

EMPLOYEES = _schema(
    ("employee_number", LongType()),
    ("last_name", StringType()),
    ("first_name", StringType()),
    ("extension", StringType()),
    ("email", StringType()),
    ("office_code", StringType()),
    ("reports_to", LongType()),
    ("job_title", StringType()),
)

CUSTOMER_ACCOUNTS = _schema(
    ("customer_number", LongType()),
    ("customer_name", StringType()),
    ("contact_last_name", StringType()),
    ("contact_first_name", StringType()),
    ("phone", StringType()),
    ("address_line1", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("sales_rep_employee_number", LongType()),
    ("credit_limit", MONEY),
)

ORDER_HEADERS = _schema(
    ("order_number", LongType()),
    ("order_date", DateType()),
    ("required_date", DateType()),
    ("shipped_date", DateType()),
    ("status", StringType()),
    ("comments", StringType()),
    ("customer_number", LongType()),
)

ORDER_DETAILS = _schema(
    ("order_number", LongType()),
    ("product_code", StringType()),
    ("quantity_ordered", IntegerType()),
    ("price_each", MONEY),
    ("order_line_number", IntegerType()),
)

PROPERTY_TRANSFERS = _schema(
    ("unique_id", LongType()),
    ("parcel_id", StringType()),
    ("land_use", StringType()),
    ("property_address", StringType()),
    ("sale_date", StringType()),
    ("sale_price", StringType()),
    ("legal_reference", StringType()),
    ("sold_as_vacant", StringType()),
    ("owner_name", StringType()),
    ("owner_address", StringType()),
    ("acreage", DoubleType()),
    ("tax_district", StringType()),
    ("land_value", LongType()),
    ("building_value", LongType()),
    ("total_value", LongType()),
    ("year_built", IntegerType()),
    ("bedrooms", IntegerType()),
    ("full_bath", IntegerType()),
    ("half_bath", IntegerType()),
)

SHIPMENTS = _schema(
    ("shipment_id", LongType()),
    ("order_number", LongType()),
    ("shipped_at", TimestampType()),
    ("warehouse_code", StringType()),
    ("cartons", IntegerType()),
)

ORDER_LINE_CHANGES = _schema(
    ("change_id", LongType()),
    ("order_number", LongType()),
    ("order_line_number", IntegerType()),
    ("change_type", StringType()),
    ("product_code", StringType()),
    ("quantity_ordered", IntegerType()),
    ("price_each", MONEY),
    ("order_date", DateType()),
    ("changed_at", TimestampType()),
)

PRODUCT_RATINGS = _schema(
    ("rating_id", LongType()),
    ("customer_number", LongType()),
    ("product_code", StringType()),
    ("stars", IntegerType()),
    ("rated_at", TimestampType()),
)

ASSESSED_SALES = _schema(
    ("sale_id", LongType()),
    ("land_use", StringType()),
    ("owner_name", StringType()),
    ("mailing_address", StringType()),
    ("sale_date", DateType()),
    ("sale_price", LongType()),
    ("acreage", DoubleType()),
    ("living_area", IntegerType()),
    ("land_value", LongType()),
    ("building_value", LongType()),
    ("total_value", LongType()),
    ("year_built", IntegerType()),
    ("bedrooms", IntegerType()),
    ("full_bath", IntegerType()),
    ("half_bath", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "products": PRODUCTS,
    "warehouses": WAREHOUSES,
    "employees": EMPLOYEES,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "property_transfers": PROPERTY_TRANSFERS,
    "shipments": SHIPMENTS,
    "order_line_changes": ORDER_LINE_CHANGES,
    "product_ratings": PRODUCT_RATINGS,
    "assessed_sales": ASSESSED_SALES,
}


DATABASE_PREFIX = "database:"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read every row and column of a table with its declared schema (and only those columns,
    even when the files sit in partition folders).

    ``data_dir`` is a folder, or ``database:<name>`` for the tables of a catalogue database.
    """
    schema = SCHEMAS[name]
    if data_dir.startswith(DATABASE_PREFIX):
        return scan_namespaced(spark, data_dir.removeprefix(DATABASE_PREFIX), name).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def stream_glob(data_dir: str, name: str) -> str:
    """A file pattern matching table ``name`` under ``data_dir``, whether one file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's Parquet files (a folder or a file pattern) as a stream with its declared
    schema; files that appear later are picked up by later micro-batches."""
    schema = SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*schema.fieldNames())
