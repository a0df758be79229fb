"""Approximate aggregates that stay cheap when the order book is very large.

* Distinct counts use mergeable HyperLogLog sketches: one sketch per product code is built by a
  partial aggregate (a hot code costs one sketch per task), and sketches are unioned per
  product line after the small catalogue join.
* Quantiles are exact, from per-line counts of each distinct quantity.
* Heavy hitters come from exact sums per code: one row per code and task is all that is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import parcel_cities

CODE, QTY = "product_code", "quantity_ordered"


def approx_distinct_orders_per_line(products: DataFrame, lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct orders and exact units per product line (relative error about
    1.04 / sqrt(2**lg_config_k), 0.8% at the default)."""
    per_code = lines.groupBy(CODE).agg(
        F.hll_sketch_agg("order_number", lg_config_k).alias("__sketch"),
        F.sum(QTY).alias("__units"),
    )
    joined = products.select(CODE, "product_line").join(per_code, CODE)
    return joined.groupBy("product_line").agg(
        F.hll_sketch_estimate(F.hll_union_agg("__sketch")).alias("approx_orders"),
        F.sum("__units").alias("total_quantity"),
    )


def approx_distinct_parcels_per_city(transfers: DataFrame) -> DataFrame:
    """Distinct parcels per city (city from each parcel's first address with a comma).

    Finding the city leaves one row per parcel, so the count is exact at no further cost.
    """
    return parcel_cities(transfers).groupBy("city").agg(F.count("parcel_id").alias("approx_parcels"))


def approx_quantity_quantiles(
    products: DataFrame, lines: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Exact line counts and quantity quantiles per product line.

    Lines are first counted per (code, quantity): a partial aggregate, so a best-selling code
    becomes one row per distinct quantity before the catalogue join. One running count over the
    distinct quantities of a product line then gives every rank (ceil(q x n)) exactly.
    """
    catalogue = products.filter(F.col(CODE).isNotNull()).groupBy(CODE).agg(
        F.min("product_line").alias("product_line")
    )
    per_code = lines.filter(F.col(QTY).isNotNull()).groupBy(CODE, QTY).agg(F.count(F.lit(1)).alias("__c"))
    hist = per_code.join(catalogue, CODE).groupBy("product_line", QTY).agg(F.sum("__c").alias("__c"))
    by_quantity = Window.partitionBy("product_line").orderBy(QTY)
    ranked = hist.select(
        "product_line",
        QTY,
        F.sum("__c").over(by_quantity).alias("__upto"),
        F.sum("__c").over(Window.partitionBy("product_line")).alias("line_count"),
    )
    return ranked.groupBy("product_line", "line_count").agg(
        *[
            F.min(F.when(F.col("__upto") >= F.ceil(F.col("line_count") * F.lit(q)), F.col(QTY))).alias(f"p{round(q * 100)}")
            for q in quantiles
        ]
    )


def approx_heavy_hitter_products(lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Codes whose share of all units is at least ``threshold``, with their shares, largest first.

    Units are summed per code before the shuffle, so a hot code is one row per task; the total
    is the sum of those sums. Lines without a code or a quantity are left out.
    """
    units = lines.filter(F.col(CODE).isNotNull()).groupBy(CODE).agg(F.sum(QTY).alias("__units"))
    share = F.col("__units").cast("double") / units.agg(F.sum("__units")).scalar()
    return units.select(CODE, share.alias("approx_share")).filter(F.col("approx_share") >= threshold).orderBy(
        F.col("approx_share").desc()
    )
