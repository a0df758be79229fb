"""Studies of property sales: a price index from resales, and how assessments follow prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import parse_month_name, whole_dollars
from ledgerlens.operators.cleaning import SALE_FIELDS, distinct_sales
from ledgerlens.operators.running import sums_before


def resales(transfers: DataFrame) -> DataFrame:
    """Neighbouring sales of one parcel in different quarters: both quarters and the log of the price ratio.

    Quarters count from year 0. Sales without a readable date or a price above 0 are left out.
    """
    day = F.col("day")
    sales = distinct_sales(transfers).select(
        "parcel_id", parse_month_name("sale_date").alias("day"), whole_dollars("sale_price").alias("price"), "legal_reference"
    ).filter(day.isNotNull() & (F.col("price") > 0))
    in_order = Window.partitionBy("parcel_id").orderBy("day", "price", "legal_reference")
    quarter = F.year("day") * 4 + F.quarter("day") - 1
    return sales.select(
        F.lag(quarter).over(in_order).alias("sold"),
        quarter.alias("resold"),
        F.log(F.col("price") / F.lag("price").over(in_order)).alias("log_ratio"),
    ).filter(F.col("sold") != F.col("resold"))


def quarter_levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares price levels of quarters from ``sold``, ``resold``, ``n`` and the summed ``log_ratio``.

    The earliest quarter has index 100; quarters that no chain of resales links to it have none.
    """
    quarters = np.unique(pairs[["sold", "resold"]].to_numpy())
    start, end = np.searchsorted(quarters, pairs["sold"]), np.searchsorted(quarters, pairs["resold"])
    weight, ratio = pairs["n"].to_numpy(dtype=float), pairs["log_ratio"].to_numpy(dtype=float)

    linked = np.zeros(len(quarters), dtype=bool)
    linked[0] = True
    while (grown := linked[start] != linked[end]).any():
        linked[start[grown]] = linked[end[grown]] = True

    normal, target = np.zeros((len(quarters),) * 2), np.zeros(len(quarters))
    np.add.at(normal, (start, start), weight)
    np.add.at(normal, (end, end), weight)
    np.add.at(normal, (start, end), -weight)
    np.add.at(normal, (end, start), -weight)
    np.add.at(target, end, ratio)
    np.add.at(target, start, -ratio)
    free = np.flatnonzero(linked)[1:]
    index = np.full(len(quarters), np.nan)
    index[0] = 100.0
    index[free] = 100.0 * np.exp(np.linalg.solve(normal[np.ix_(free, free)], target[free]))
    return pd.DataFrame({
        "year": quarters // 4,
        "quarter": quarters % 4 + 1,
        "resale_count": np.bincount(end, weights=weight, minlength=len(quarters)).astype("int64"),
        "price_index": pd.Series([None if np.isnan(value) else value for value in index.tolist()], dtype=object),
    })


def repeat_sales_price_index(transfers: DataFrame) -> DataFrame:
    """Quarterly house price index from parcels sold more than once, 100 in the first quarter.

    Spark reduces the resales to one row per pair of quarters, which the calendar bounds; the
    least-squares problem over those few rows is solved in the driver.
    """
    pairs = resales(transfers).groupBy("sold", "resold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_ratio").alias("log_ratio")
    ).toPandas()
    levels = quarter_levels(pairs).to_dict("split")["data"] if len(pairs) else []
    return transfers.sparkSession.createDataFrame(levels, "year int, quarter int, resale_count bigint, price_index double")


def assessment_ratio_study(transfers: DataFrame) -> DataFrame:
    """Per tax district: how high and how evenly assessed values lie against sale prices.

    Copied records count once, with the district and value of the lowest id. Medians are exact:
    ratios are numbered across slices, so no task orders a whole district.
    """
    district, value = F.col("__first.tax_district"), F.col("__first.total_value")
    sales = (
        transfers.groupBy(*SALE_FIELDS)
        .agg(F.min(F.struct("unique_id", "tax_district", "total_value")).alias("__first"))
        .select(district.alias("tax_district"), value.alias("value"), whole_dollars("sale_price").alias("price"))
        .filter(F.col("tax_district").isNotNull() & (F.col("value") > 0) & (F.col("price") > 0))
        .withColumn("ratio", F.col("value") / F.col("price"))
    )
    ranked = sums_before(sales, ["tax_district"], [F.col("ratio")], {"rank": F.lit(1)})
    totals = ranked.groupBy("tax_district").agg(
        F.count(F.lit(1)).alias("sale_count"),
        (F.avg("ratio") / (F.sum("value") / F.sum("price"))).alias("price_related_differential"),
    )
    is_middle = (F.col("rank") == F.floor((F.col("sale_count") - 1) / 2)) | (F.col("rank") == F.floor(F.col("sale_count") / 2))
    medians = (
        ranked.join(totals, "tax_district").filter(is_middle).groupBy("tax_district").agg(F.avg("ratio").alias("median_ratio"))
    )
    spread = (
        ranked.join(medians, "tax_district")
        .groupBy("tax_district", "median_ratio")
        .agg((F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.col("median_ratio") * 100).alias("dispersion_pct"))
    )
    return totals.join(spread, "tax_district").select(
        "tax_district", "sale_count", "median_ratio", "dispersion_pct", "price_related_differential"
    )
