"""Approximate aggregates over the order book and the property transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sketches
from ledgerlens.sources import read_table


def approx_distinct_orders_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders and exact units per product line (relative error about 1.04 /
    sqrt(2**lg_config_k), 0.8% at the default)."""
    return sketches.approx_distinct_orders_per_line(
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "order_details")
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and quantity quantiles per product line, both exact."""
    return sketches.approx_quantity_quantiles(
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "order_details")
    )


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose share of all units ordered is at least 1%, with their shares."""
    return sketches.approx_heavy_hitter_products(read_table(spark, data_dir, "order_details"))


def approx_distinct_parcels_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parcels per city (city from each parcel's first address with a comma)."""
    return sketches.approx_distinct_parcels_per_city(read_table(spark, data_dir, "property_transfers"))
