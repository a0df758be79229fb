"""How daily case reports change and hold together over time.

Reports are first reduced to one row per (location, day) or per version with partial
aggregates, so windows per location hold at most one row per calendar day and date text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import blank_to_null, leading_integer, parse_any_date, parse_day_first, percent, strict_integer
from ledgerlens.operators.epidemic import country_days, latest_reports


def case_series_reconciliation(cases: DataFrame) -> DataFrame:
    """Per location: its reported and missing days, and days whose totals disagree with the new cases.

    A day is compared with the calendar day before when both have a total and the day has new
    cases. The latest report of each day counts; rows without a readable date don't.
    """
    dated = cases.select(
        "location", parse_any_date("date").alias("day"), "reported_at", "date", "total_cases", "new_cases"
    ).filter(F.col("day").isNotNull())
    days = latest_reports(dated, ["location", "day"], tie=["date"])
    by_day = Window.partitionBy("location").orderBy("day")
    follows = F.lag("day").over(by_day) == F.date_sub("day", 1)
    rise = days.select(
        "location",
        "day",
        "new_cases",
        F.when(follows, F.col("total_cases") - F.lag("total_cases").over(by_day)).alias("rise"),
    )
    difference = F.col("rise") - F.col("new_cases")
    return rise.groupBy("location").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count(F.lit(1)).alias("reported_days"),
        (F.date_diff(F.max("day"), F.min("day")) + 1 - F.count(F.lit(1))).alias("missing_days"),
        F.count(difference).alias("compared_days"),
        F.count_if(difference != 0).alias("mismatch_days"),
        F.count_if(difference.isNotNull() & (F.col("rise") < 0)).alias("falling_days"),
        F.coalesce(F.sum(difference), F.lit(0)).alias("net_difference"),
    )


def case_report_versions(cases: DataFrame) -> DataFrame:
    """Every version of each (location, date) report with the time from which and until which it held.

    Rows sent twice are one version. The newest version has no end; ``new_cases_change`` compares a
    version with the one before.
    """
    rest = ["iso_code", "continent", "population", "total_cases", "new_cases", "total_deaths", "new_deaths"]
    versions = cases.groupBy("location", "date", "reported_at").agg(F.min(F.struct(*rest)).alias("__row"))
    by_arrival = Window.partitionBy("location", "date").orderBy("reported_at")
    new_cases = F.col("__row.new_cases")
    return versions.select(
        "location",
        "date",
        F.row_number().over(by_arrival).alias("version"),
        F.col("reported_at").alias("valid_from"),
        F.lead("reported_at").over(by_arrival).alias("valid_to"),
        *[f"__row.{c}" for c in rest],
        (new_cases - F.lag(new_cases).over(by_arrival)).alias("new_cases_change"),
    ).select(
        "location", "date", "version", "valid_from", "valid_to", *rest, "new_cases_change"
    )


def fatality_by_vaccination_coverage(
    cases: DataFrame, vacc: DataFrame, levels: Sequence[int] = (10, 50, 100)
) -> DataFrame:
    """Per continent and level of doses per 100 people: country days, cases, deaths and deaths per case.

    A country day counts at the highest of ``levels`` that the doses given so far reach, or at 0.
    """
    doses = latest_reports(vacc, ["location", "date"]).select(
        "location", "date", F.coalesce(leading_integer(blank_to_null("new_vaccinations")), F.lit(0)).alias("doses")
    )
    days = (
        country_days(cases)
        .withColumn("people", strict_integer("population")[1])
        .filter(F.col("people") > 0)
        .join(doses, ["location", "date"], "left")
    )
    so_far = F.sum(F.coalesce("doses", F.lit(0))).over(Window.partitionBy("location").orderBy("report_date"))
    reached = [F.when(F.col("so_far") * 100 >= F.col("people") * level, level) for level in levels]
    return (
        days.withColumn("so_far", so_far)
        .groupBy("continent", F.greatest(F.lit(0), *reached).alias("coverage_from_pct"))
        .agg(
            F.count(F.lit(1)).alias("country_days"),
            F.coalesce(F.sum("new_cases"), F.lit(0)).alias("new_cases"),
            F.coalesce(F.sum(leading_integer("new_deaths")), F.lit(0)).alias("new_deaths"),
        )
        .withColumn("death_pct", percent("new_deaths", "new_cases"))
    )


def vaccinations_known_at_report(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Beside each case report the vaccination total that was known when it arrived.

    Of the dose reports of the same ``iso_code`` that had arrived, the one for the latest day counts,
    then the latest to arrive, then the greatest total. Case reports sent twice are one.

    Arrivals are cut into days: what earlier days brought is one row per day, and only the reports
    of a single day are put in order with each other.
    """
    total = F.when(F.col("total_vaccinations").rlike(r"^[0-9]{1,18}\z"), F.col("total_vaccinations").cast("bigint"))
    known = F.struct(parse_day_first("date").alias("day"), "reported_at", total.alias("total"))
    doses = vacc.select("iso_code", "reported_at", known.alias("known")).filter("known.day IS NOT NULL AND known.total IS NOT NULL")
    doses = doses.groupBy("iso_code", "reported_at").agg(F.max("known").alias("known"))
    reports = cases.groupBy("location", "date", "reported_at").agg(F.min(F.struct("iso_code", "new_cases")).alias("row"))
    arrivals = doses.unionByName(reports.select(F.col("row.iso_code").alias("iso_code"), "reported_at").distinct(), allowMissingColumns=True)
    arrivals = arrivals.withColumn("arrived", F.floor(F.unix_seconds("reported_at") / 86_400))

    days = Window.partitionBy("iso_code").orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
    earlier = arrivals.groupBy("iso_code", "arrived").agg(F.max("known").alias("known"))
    earlier = earlier.select("iso_code", "arrived", F.max("known").over(days).alias("earlier"))
    within = Window.partitionBy("iso_code", "arrived").orderBy("reported_at")  # equal times count as arrived
    so_far = arrivals.select("iso_code", "arrived", "reported_at", F.max("known").over(within).alias("same_day")).distinct()
    latest = so_far.join(earlier, ["iso_code", "arrived"]).select(
        "iso_code", "reported_at", F.greatest("earlier", "same_day").alias("known")
    )
    return reports.select("location", "date", "reported_at", "row.*").join(latest, ["iso_code", "reported_at"], "left").select(
        "location", "date", "reported_at", "iso_code", "new_cases",
        F.col("known.day").alias("known_date"), F.col("known.reported_at").alias("known_reported_at"), F.col("known.total").alias("known_vaccinations"),
    )
