"""Forecasts and a price model, fitted with Spark aggregates and Spark ML.

The time-series models are small closed-form fits computed per series with ``groupBy``
aggregates (sums of t, y, t*y and t*t give ordinary least squares), so a series never leaves
Spark and the number of series can grow without limit. Each series holds one row per month or
week, so its size is bounded by the calendar, not by the data volume. The history is
checkpointed to shared storage once, so the several fits that read it do not rescan the raw
tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import whole_dollars
from ledgerlens.operators.epidemic import country_days
from ledgerlens.operators.tasks import tasks_for
from ledgerlens.sources.storage import ensure_checkpoint_dir

CODE = "product_code"


def _ols(series: DataFrame, keys: list[str], t: str, y: str) -> DataFrame:
    """Per-series least-squares line y = a + b t: columns keys, a, b, n, t_last."""
    s = series.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(F.col(t)).cast("double").alias("st"),
        F.sum(F.col(y)).cast("double").alias("sy"),
        F.sum(F.col(t) * F.col(y)).cast("double").alias("sty"),
        F.sum(F.col(t) * F.col(t)).cast("double").alias("stt"),
        F.max(F.col(t)).alias("t_last"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    b = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    return s.withColumn("b", b).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))


def _month_index(d: Column) -> Column:
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def monthly_line_units(products: DataFrame, lines: DataFrame, orders: DataFrame, history_end=None) -> DataFrame:
    """Units per product line and month index, zero-filled between the book's first and last
    month (or ``history_end``, a date, when given). Undated orders are left out."""
    ensure_checkpoint_dir(lines.sparkSession)
    catalogue = products.filter(F.col(CODE).isNotNull()).groupBy(CODE).agg(F.min("product_line").alias("product_line"))
    dated = orders.filter(F.col("order_date").isNotNull()).select(
        "order_number", _month_index(F.col("order_date")).alias("m")
    )
    if history_end is not None:
        dated = dated.filter(F.col("m") <= _month_index(F.lit(history_end).cast("date")))
    # Dealt by order, then by product and month, so that a task holds a bounded number of lines.
    tasks = tasks_for(lines)
    sold = lines.select("order_number", CODE, "quantity_ordered").repartition(tasks, "order_number").join(dated, "order_number")
    per_code = sold.repartition(tasks, CODE, "m").groupBy(CODE, "m").agg(F.sum("quantity_ordered").alias("units"))
    per_line = per_code.join(catalogue, CODE).groupBy("product_line", "m").agg(F.sum("units").alias("units")).checkpoint()
    span = dated.agg(F.min("m").alias("m0"), F.max("m").alias("m1"))
    grid = (
        per_line.select("product_line").distinct()
        .withColumn("m", F.explode(F.sequence(span.select("m0").scalar(), span.select("m1").scalar())))
    )
    return grid.join(per_line, ["product_line", "m"], "left").withColumn(
        "units", F.coalesce(F.col("units"), F.lit(0)).cast("double")
    )


def monthly_demand_forecast(
    products: DataFrame, lines: DataFrame, orders: DataFrame, horizon: int = 6, history_end=None
) -> DataFrame:
    """Units per product line for the ``horizon`` months after the history."""
    return seasonal_forecast(monthly_line_units(products, lines, orders, history_end), horizon)


def seasonal_forecast(history: DataFrame, horizon: int = 6, fade: float = 0.6) -> DataFrame:
    """The ``horizon`` months after each product line's monthly ``units``: recent level and growth by season.

    A calendar month's factor is its median ratio to the year around it, so neither growth nor a
    sudden change of level passes for a season. The level is the mean of the months without their
    season, each month further back weighing ``fade`` times as much; growth is the median change
    over a year.
    """
    ensure_checkpoint_dir(history.sparkSession)
    line = Window.partitionBy("product_line").orderBy("m")
    around = [F.avg("units").over(line.rowsBetween(a, a + 11)) for a in (-6, -5)]
    whole_year = F.lag("m", 6).over(line).isNotNull() & F.lead("m", 6).over(line).isNotNull()
    hist = history.select(
        "product_line", "m", "units", (F.col("m") % 12).alias("cal"), F.when(whole_year, (around[0] + around[1]) / 2).alias("year_mean")
    ).checkpoint()
    season = hist.groupBy("product_line", "cal").agg(
        F.coalesce(F.median(F.try_divide("units", "year_mean")), F.lit(1.0)).alias("seasonal_factor")
    )
    plain = hist.join(season, ["product_line", "cal"]).select(
        "product_line", "m", F.coalesce(F.try_divide("units", "seasonal_factor"), "units").alias("plain")
    )
    growth = plain.select(
        "product_line", "m", "plain", ((F.col("plain") - F.lag("plain", 12).over(line)) / 12).alias("change"),
        F.max("m").over(Window.partitionBy("product_line")).alias("last"),
    )
    slope = F.coalesce(F.median("change"), F.lit(0.0))
    age = F.col("last") - F.col("m")
    weight = F.pow(F.lit(fade), age)
    fit = growth.groupBy("product_line", "last").agg(
        slope.alias("slope"),
        ((F.sum(weight * F.col("plain")) + slope * F.sum(weight * age)) / F.sum(weight)).alias("level"),
    )
    ahead = fit.withColumn("m", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)))
    trend = F.greatest(F.col("level") + F.col("slope") * (F.col("m") - F.col("last")), F.lit(0.0))
    factor = F.coalesce("seasonal_factor", F.lit(1.0))
    return ahead.withColumn("cal", F.col("m") % 12).join(season, ["product_line", "cal"], "left").select(
        "product_line",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        (trend * factor).alias("forecast_quantity"),
        trend.alias("trend_quantity"),
        factor.alias("seasonal_factor"),
    )


def weekly_country_cases(cases: DataFrame, history_end=None) -> DataFrame:
    """New cases and last reported day per country and Monday-started week, from the latest reports."""
    days = country_days(cases).select(
        "location", "report_date", F.coalesce("new_cases", F.lit(0)).alias("new_cases")
    )
    if history_end is not None:
        days = days.filter(F.col("report_date") <= F.lit(history_end).cast("date"))
    week = F.date_trunc("week", F.col("report_date")).cast("date")
    return days.groupBy("location", week.alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.max("report_date").alias("last_day")
    )


def case_trend_forecast(cases: DataFrame, weeks: int = 4, history_weeks: int = 8, history_end=None) -> DataFrame:
    """Each country's weekly new cases for the ``weeks`` weeks after its last reported week,
    from a log-linear trend over its last ``history_weeks`` complete weeks (negatives read as 0)."""
    # week number counted from Monday 1970-01-05 (day 4 of the epoch)
    ensure_checkpoint_dir(cases.sparkSession)
    weekly = weekly_country_cases(cases, history_end).withColumn(
        "w", ((F.unix_date("week_start") - 4) / 7).cast("int")
    ).checkpoint()
    last = weekly.groupBy("location").agg(F.max("w").alias("__last"), F.max("last_day").alias("__day"))
    # a last week without its Sunday is incomplete, and left out of the fit
    last = last.select("location", "__last", (F.col("__last") - (F.weekday("__day") < 6).cast("int")).alias("__full"))
    recent = weekly.join(last, "location").filter(
        (F.col("w") <= F.col("__full")) & (F.col("w") > F.col("__full") - history_weeks)
    ).withColumn("z", F.log1p(F.greatest(F.col("new_cases"), F.lit(0)).cast("double")))
    fit = _ols(recent, ["location"], "w", "z").join(last, "location")
    ahead = fit.select(
        "location", "a", "b", F.explode(F.sequence(F.col("__last") + 1, F.col("__last") + weeks)).alias("w")
    )
    return ahead.select(
        "location",
        F.date_from_unix_date(F.col("w") * 7 + 4).alias("week_start"),
        F.greatest(F.expm1(F.col("a") + F.col("b") * F.col("w")), F.lit(0.0)).alias("forecast_new_cases"),
    )


PRICE_FEATURES = ["acreage", "land_value", "building_value", "total_value", "year_built", "bedrooms", "full_bath", "half_bath"]


def sale_price_frame(transfers: DataFrame) -> DataFrame:
    """Records with a parsed price, numeric features as doubles and a known-details flag."""
    return transfers.select(
        "unique_id",
        "land_use",
        whole_dollars("sale_price").alias("price"),
        *[F.col(c).cast("double").alias(c) for c in PRICE_FEATURES],
        F.col("total_value").isNotNull().cast("double").alias("has_assessment"),
    )


def fit_sale_price_model(frame: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Linear model of log price on land use, assessed values, year built and rooms.

    Missing numbers are imputed with the training median, beside a flag that says whether the
    assessment is known; land use is one-hot encoded, unseen values get their own slot.
    """
    imputed = [f"{c}_filled" for c in PRICE_FEATURES]
    stages = [
        StringIndexer(inputCol="land_use", outputCol="land_use_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["land_use_idx"], outputCols=["land_use_vec"], handleInvalid="keep"),
        Imputer(inputCols=PRICE_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=["land_use_vec", *imputed, "has_assessment"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", regParam=reg_param, elasticNetParam=0.0),
    ]
    train = frame.filter(F.col("price") > 0).withColumn("log_price", F.log1p(F.col("price").cast("double")))
    return Pipeline(stages=stages).fit(train)


def sale_price_model(transfers: DataFrame, holdout_pct: int = 20) -> DataFrame:
    """Fit on most records (a hash of the id holds out ``holdout_pct`` percent) and score every
    record: unique_id, actual price, predicted price and whether it was used for training."""
    frame = sale_price_frame(transfers).withColumn(
        "in_training", (F.abs(F.xxhash64("unique_id")) % 100) >= holdout_pct
    )
    model = fit_sale_price_model(frame.filter("in_training"))
    scored = model.transform(frame)
    return scored.select(
        "unique_id",
        F.col("price").alias("sale_price"),
        F.expm1(F.col("prediction")).alias("predicted_price"),
        "in_training",
    )


def case_trend_backtest(cases: DataFrame, weeks: int = 4, history_weeks: int = 8) -> DataFrame:
    """Held-out accuracy of the weekly case trend forecast, per country.

    The last ``weeks`` complete weeks are held out; the log-linear trend is fitted on the
    ``history_weeks`` complete weeks before them and scored against the held-out actuals, beside
    a baseline that repeats the last week before the hold-out. ``skill`` = 1 - model error /
    baseline error (positive when the trend beats the baseline; NULL when the baseline is exact).
    """
    ensure_checkpoint_dir(cases.sparkSession)
    weekly = weekly_country_cases(cases).withColumn(
        "w", ((F.unix_date("week_start") - 4) / 7).cast("int")
    ).checkpoint()
    framed = weekly.join(weekly.groupBy("location").agg(F.max("w").alias("__last")), "location")
    held_from = F.col("__last") - weeks
    history = framed.filter((F.col("w") < held_from) & (F.col("w") >= held_from - history_weeks)).withColumn(
        "z", F.log1p(F.greatest(F.col("new_cases"), F.lit(0)).cast("double"))
    )
    fit = _ols(history, ["location"], "w", "z").select("location", "a", "b")
    baseline = framed.filter(F.col("w") == held_from - 1).select("location", F.col("new_cases").alias("__naive"))
    held = framed.filter((F.col("w") >= held_from) & (F.col("w") < F.col("__last")))
    scored = held.join(fit, "location").join(baseline, "location", "left").withColumn(
        "__pred", F.greatest(F.expm1(F.col("a") + F.col("b") * F.col("w")), F.lit(0.0))
    )
    out = scored.groupBy("location").agg(
        F.count(F.lit(1)).alias("weeks_scored"),
        F.avg(F.abs(F.col("__pred") - F.col("new_cases"))).alias("mae_model"),
        F.avg(F.abs(F.col("__naive") - F.col("new_cases"))).alias("mae_last_week"),
    )
    return out.withColumn("skill", F.lit(1.0) - F.try_divide(F.col("mae_model"), F.col("mae_last_week")))
