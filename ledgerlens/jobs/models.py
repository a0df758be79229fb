"""Forecasting and prediction jobs. Their results have no single right answer, so they have
no SQL statement; the tests assess them by held-out accuracy and by exact recovery of series
built to follow the model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import forecast, recommendations
from ledgerlens.sources import read_table
from ledgerlens.sources.storage import new_run_dir, read_snapshot, write_snapshot

log = logging.getLogger(__name__)


def monthly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product line for the six months after the last order, from the recent level
    and growth times a factor for each calendar month."""
    return forecast.monthly_demand_forecast(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "order_details"),
        read_table(spark, data_dir, "order_headers"),
        horizon=6,
    )


def case_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's weekly new cases for the four weeks after its last reported week, from a
    log-linear trend over its last eight complete weeks (negatives read as 0)."""
    return forecast.case_trend_forecast(read_table(spark, data_dir, "case_reports"), weeks=4, history_weeks=8)


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sale price model on 80% of the records (chosen by a hash of the id) and score every
    record: unique_id, actual price, predicted price and whether it was used for training."""
    return forecast.sale_price_model(read_table(spark, data_dir, "property_transfers"))


def case_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the weekly case trend forecast, per country."""
    return forecast.case_trend_backtest(read_table(spark, data_dir, "case_reports"), weeks=4, history_weeks=8)


def _recommendations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    learned, held_out = recommendations.split_ratings(read_table(spark, data_dir, "product_ratings"))
    rated = recommendations.rated_products(learned)
    path = new_run_dir(spark, "recommendations")
    write_snapshot(recommendations.recommend_products(rated), path)
    recommended = read_snapshot(spark, path)
    return recommended, recommendations.recommendation_hits(recommended, rated, held_out)


def customer_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer that they haven't rated, best first. Each customer's newest
    rating is held out, and the log tells how many of those the recommendations hit."""
    recommended, hits = _recommendations(spark, data_dir)
    found = hits.first()
    log.info(
        "recommendations hit %d of %d held-out ratings, the most rated products %d",
        found.hits, found.test_cases, found.most_rated_hits,
    )
    return recommended


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out ratings the product recommendations hit, beside the most rated products."""
    return _recommendations(spark, data_dir)[1]
