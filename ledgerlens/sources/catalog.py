"""Catalog operations: namespaced scans, staging tables, inserts by position, views and drops.

Tables change by producing new DataFrames and new snapshots, never in place. A staging table is
an external Parquet table at a fresh location, so dropping it never deletes data it did not make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table or view."""
    return spark.table(name)


def scan_namespaced(spark: SparkSession, db: str, name: str) -> DataFrame:
    """Resolve ``name`` in database ``db`` without changing the session's current database."""
    return spark.table(f"`{db}`.`{name}`")


def publish_table(spark: SparkSession, db: str, name: str, location: str) -> None:
    """Make the Parquet files at ``location`` the table ``db.name``, in place of any table of that name.

    The table is external: replacing it leaves all files as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    spark.catalog.createTable(f"`{db}`.`{name}`", path=location, source="parquet")


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Drop a table or temporary view; strictly, or only when it exists."""
    if spark.catalog.tableExists(name) and _is_temp_view(spark, name):
        spark.catalog.dropTempView(name)
        return
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}`{name}`")


def _is_temp_view(spark: SparkSession, name: str) -> bool:
    return any(t.name == name and t.isTemporary for t in spark.catalog.listTables())


def create_staging_table(spark: SparkSession, name: str, schema: StructType, location: str) -> DataFrame:
    """Create an empty, typed Parquet table ``name`` at ``location`` (dropping any old one)."""
    drop_table(spark, name, if_exists=True)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def insert_select(df: DataFrame, target: str) -> None:
    """Append ``df`` to table ``target`` by column position, converting to the target's types."""
    spark = df.sparkSession
    fields = spark.table(target).schema.fields
    if len(fields) != len(df.columns):
        raise ValueError(f"{target} has {len(fields)} columns, the query gives {len(df.columns)}")
    typed = df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, fields)]
    )
    typed.write.insertInto(target)
    spark.catalog.refreshTable(target)


def create_view(spark: SparkSession, name: str, query: DataFrame | str) -> DataFrame:
    """Create or replace a session view, and return its rows.

    The view keeps the file list of its tables; ``read_view`` renews it.
    """
    if isinstance(query, str):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
    else:
        query.createOrReplaceTempView(name)
    return read_view(spark, name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """The view's rows as its tables stand now, with files that arrived since it was made."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
