"""Staged and published vaccination coverage.

The staged report declares a six-column table, fills it with typed country rows and reports
the vaccinated percentage from the stored rows. The published series is a session view over
the same transformation, evaluated on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType

from ledgerlens.functions import percent
from ledgerlens.operators.epidemic import coverage_series
from ledgerlens.sources.catalog import create_staging_table, create_view, insert_select

STAGING_SCHEMA = StructType(
    [
        StructField("continent", StringType()),
        StructField("location", StringType()),
        StructField("date", TimestampNTZType()),
        StructField("population", DecimalType(10, 0)),
        StructField("new_vaccinations", DecimalType(10, 0)),
        StructField("rolling_vaccinations", DecimalType(10, 0)),
    ]
)
STAGING_TABLE = "vaccination_coverage_staging"
VIEW_NAME = "vaccination_coverage_series"


def stage_vaccination_coverage(
    spark: SparkSession, cases: DataFrame, vacc: DataFrame, location: str, table: str = STAGING_TABLE
) -> DataFrame:
    """Drop and re-create the staging table at ``location``, insert the typed rows, and report
    running doses as a percentage of population from the stored rows."""
    create_staging_table(spark, table, STAGING_SCHEMA, location)
    series = coverage_series(cases, vacc)
    insert_select(
        series.select(
            "continent",
            "location",
            F.col("date").cast("timestamp_ntz"),
            "population",
            "new_vaccinations",
            "rolling_vaccinations",
        ),
        table,
    )
    staged = spark.table(table)
    return staged.withColumn("percent_vaccinated", percent("rolling_vaccinations", "population"))


def publish_vaccination_series(spark: SparkSession, cases: DataFrame, vacc: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Create or replace the named view of the typed country-day series and read it back."""
    series = coverage_series(cases, vacc).select(
        "continent",
        "location",
        "date",
        "population",
        F.col("new_vaccinations_text").alias("new_vaccinations"),
        "rolling_vaccinations",
    )
    return create_view(spark, name, series)
