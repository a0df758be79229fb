"""Forecasts and the price model, assessed by held-out accuracy and by exact recovery."""

import datetime
import math
import os

from pyspark.sql import functions as F

from ledgerlens.jobs import models
from ledgerlens.operators import forecast
from ledgerlens.sources import SCHEMAS, read_table


def _tables(spark, data_dir):
    return [read_table(spark, data_dir, n) for n in ("products", "order_details", "order_headers")]


def test_monthly_forecast_beats_history_mean_on_held_out_half_year(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    products, lines, orders = _tables(spark, data_dir)
    last = orders.agg(F.max("order_date")).first()[0]
    history_end = datetime.date(last.year - 1, last.month, 1)
    fc = forecast.monthly_demand_forecast(products, lines, orders, horizon=6, history_end=history_end)
    actual = forecast.monthly_line_units(products, lines, orders).select(
        "product_line",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "units",
    )
    mean = forecast.monthly_line_units(products, lines, orders, history_end).groupBy("product_line").agg(
        F.avg("units").alias("mean_units")
    )
    scored = fc.join(actual, ["product_line", "year", "month"]).join(mean, "product_line")
    row = scored.agg(
        F.avg(F.abs(F.col("forecast_quantity") - F.col("units"))).alias("model"),
        F.avg(F.abs(F.col("mean_units") - F.col("units"))).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n == 6 * mean.count()
    assert row.model < 0.5 * row.mean


def test_monthly_forecast_follows_a_new_level_and_keeps_the_seasons(spark):
    # made-up demand: a December peak, and a third more in every month from month 36 on
    def units(m):
        return (200.0 if m % 12 == 11 else 100.0) * (4 / 3 if m >= 36 else 1.0)

    history = spark.createDataFrame([("Cars", m, units(m)) for m in range(42)], "product_line string, m int, units double")
    got = forecast.seasonal_forecast(history).orderBy("year", "month").collect()
    assert [12 * r.year + r.month - 1 for r in got] == list(range(42, 48))
    assert all(abs(r.forecast_quantity / units(m) - 1) < 0.1 for r, m in zip(got, range(42, 48)))


def test_monthly_forecast_covers_each_line_and_month(spark, data_root):
    out = models.monthly_demand_forecast(spark, os.path.join(data_root, "odd"))
    rows = out.collect()
    lines = {r.product_line for r in rows}
    assert len(rows) == 6 * len(lines) and all(r.forecast_quantity >= 0 for r in rows)


def test_case_trend_recovers_an_exponential_series(spark):
    # made-up reports: one country whose weekly cases grow by 10% a week, all on Mondays
    rows = []
    start = datetime.date(2021, 1, 4)
    for k in range(12):
        day = start + datetime.timedelta(weeks=k)
        cases = round(math.exp(5 + 0.1 * k) - 1)
        rows.append(("X1", "Test", "Testland", day.strftime("%d/%m/%Y"), "1000", None, cases, "", "",
                     datetime.datetime(2021, 6, 1)))
    df = spark.createDataFrame(rows, SCHEMAS["case_reports"])
    out = forecast.case_trend_forecast(df, weeks=2, history_weeks=8).orderBy("week_start").collect()
    assert [r.week_start for r in out] == [start + datetime.timedelta(weeks=12), start + datetime.timedelta(weeks=13)]
    for r, k in zip(out, (12, 13)):
        assert abs(r.forecast_new_cases - (math.exp(5 + 0.1 * k) - 1)) <= 0.01 * math.exp(5 + 0.1 * k)


def test_case_trend_forecast_runs_on_reports(spark, data_root):
    out = models.case_trend_forecast(spark, os.path.join(data_root, "odd"))
    rows = out.collect()
    assert rows and all(r.forecast_new_cases >= 0 for r in rows)
    per_location = {}
    for r in rows:
        per_location[r.location] = per_location.get(r.location, 0) + 1
    assert set(per_location.values()) == {4}


def test_sale_price_model_scores_every_record_and_matches_the_mean_on_held_out(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scored = models.sale_price_model(spark, data_dir)
    assert scored.count() == read_table(spark, data_dir, "property_transfers").count()
    train_mean = scored.filter("in_training AND sale_price > 0").agg(F.avg(F.log1p("sale_price"))).first()[0]
    held = scored.filter("NOT in_training AND sale_price > 0").select(
        F.log1p("sale_price").alias("y"), F.log1p("predicted_price").alias("p")
    )
    row = held.agg(
        F.sqrt(F.avg((F.col("y") - F.col("p")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("y") - F.lit(train_mean)) ** 2)).alias("mean"),
    ).first()
    # the assessed values in these tables carry little signal, so the bar is the mean predictor
    assert row.model <= 1.02 * row.mean
    assert scored.filter(F.col("predicted_price").isNull() | (F.col("predicted_price") <= 0)).count() == 0


def test_case_trend_backtest_scores_an_exact_trend(spark):
    # made-up reports: weekly cases grow by 10% a week (all on Mondays), plus a partial last week
    rows = []
    start = datetime.date(2021, 1, 4)
    for k in range(16):
        day = start + datetime.timedelta(weeks=k)
        cases = round(math.exp(5 + 0.1 * k) - 1)
        rows.append(("X1", "Test", "Testland", day.strftime("%d/%m/%Y"), "1000", None, cases, "", "",
                     datetime.datetime(2021, 6, 1)))
    df = spark.createDataFrame(rows, SCHEMAS["case_reports"])
    out = forecast.case_trend_backtest(df, weeks=4, history_weeks=8).collect()
    assert len(out) == 1 and out[0].weeks_scored == 4
    # the trend is exact up to rounding, and beats repeating the last week by far
    assert out[0].mae_model < 0.01 * out[0].mae_last_week and out[0].skill > 0.99


def test_case_trend_backtest_runs_on_reports(spark, data_root):
    rows = models.case_trend_backtest(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and all(1 <= r.weeks_scored <= 4 and r.mae_model >= 0 for r in rows)
