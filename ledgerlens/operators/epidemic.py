"""Epidemic time-series analyses over daily case and vaccination reports.

``cases`` has the columns of ``case_reports`` and ``vacc`` those of ``vaccination_reports``.
Counts arrive as text; dates as day-first text. A *country row* has a continent that is
neither NULL nor ``''`` (aggregate rows such as World carry ``''``).

Scale notes. Every running total is computed in two steps: values are first summed per
(location, day), then the window runs over those per-day rows and the totals are joined back.
A location's window partition therefore holds at most one row per calendar day, however many
reports or repeated rows the location has. Where the rows are case x vaccination pairs, the
per-day sums come from one partial aggregate of each side, not from the pair join. "Latest report per key" is a ``max`` over a struct
led by ``reported_at``: a partial aggregate, so a key repeated many times never gathers its rows
in one task, and ties (which are identical rows) resolve deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    blank_to_null,
    equals_ignore_case,
    hours_since_utc_midnight,
    is_not_blank,
    leading_integer,
    leading_number,
    parse_day_first,
    percent,
    safe_ratio,
)



def _country() -> Column:
    """A country row: continent neither NULL nor blank."""
    return is_not_blank("continent")


# --- building blocks --------------------------------------------------------------------------------

def latest_reports(df: DataFrame, keys: Sequence[str], order: str = "reported_at", tie: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (then greatest ``tie`` columns).

    Rows tied on ``order`` are expected to be identical; any remaining tie is broken by the
    remaining columns, so the result never depends on arrival order or partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c != order and c not in tie]
    packed = F.struct(
        *[F.col(order)],
        *[F.col(c) for c in tie],
        *[F.col(c) for c in rest],
    )
    latest = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    return latest.select(*[F.col(k) for k in keys], "__latest.*").select(*df.columns)


def country_days(cases: DataFrame, already_latest: bool = False) -> DataFrame:
    """Latest report per (location, date text), country rows only, with the parsed day."""
    latest = cases if already_latest else latest_reports(cases, ["location", "date"])
    return latest.filter(_country()).withColumn("report_date", parse_day_first("date")).filter(
        F.col("report_date").isNotNull()
    )


# --- the exploration queries --------------------------------------------------------------------------

def case_series(cases: DataFrame) -> DataFrame:
    """The unfiltered daily series, values exactly as stored."""
    return cases.select("location", "date", "total_cases", "new_cases", "population")


def case_fatality(cases: DataFrame, location: str) -> DataFrame:
    """Cumulative deaths as a percentage of cumulative cases for one location (case ignored)."""
    return cases.filter(equals_ignore_case("location", location)).select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        percent(leading_number("total_deaths", exponent=False), "total_cases").alias("death_pct"),
    )


def infection_rate(cases: DataFrame, location: str) -> DataFrame:
    """Cumulative cases as a percentage of population for one location (case ignored)."""
    return cases.filter(equals_ignore_case("location", location)).select(
        "location",
        "date",
        "population",
        "total_cases",
        percent("total_cases", leading_number("population")).alias("infected_pct"),
    )


def peak_infection(cases: DataFrame) -> DataFrame:
    """Highest share of population infected per (location, population); all rows kept."""
    return (
        cases.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("peak_cases"),
            (F.max(safe_ratio("total_cases", leading_number("population"))) * F.lit(100.0)).alias("infected_pct"),
        )
        .orderBy(F.col("infected_pct").desc_nulls_last())
    )


def deaths_by_location(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per country, compared as numbers, descending."""
    return (
        cases.filter(_country())
        .groupBy("location")
        .agg(F.max(leading_integer("total_deaths")).alias("death_count"))
        .orderBy(F.col("death_count").desc())
    )


def deaths_by_continent(cases: DataFrame) -> DataFrame:
    """Highest single-country cumulative death count per continent (a maximum, not a sum)."""
    return (
        cases.filter(_country())
        .groupBy("continent")
        .agg(F.max(leading_integer("total_deaths")).alias("death_count"))
        .orderBy(F.col("death_count").desc())
    )


def global_daily(cases: DataFrame) -> DataFrame:
    """New cases and new deaths summed per date text over country rows; not cumulative."""
    return (
        cases.filter(_country())
        .groupBy("date")
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum(leading_integer("new_deaths")).alias("total_deaths"),
        )
        .withColumn("death_pct", percent("total_deaths", "total_cases"))
    )


def cases_with_vaccinations(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Case rows beside vaccination rows of the same location and date text.

    NULL continents drop out, blank ones stay; repeated rows multiply pairs.
    """
    c = cases.filter(F.col("continent").isNotNull()).select(
        "continent", "location", "date", "population", "new_cases"
    )
    v = vacc.select("location", "date", "new_vaccinations")
    return c.join(v, ["location", "date"]).select(
        "continent", "location", "date", "population", "new_cases", "new_vaccinations"
    )


def _pair_day_sums(c: DataFrame, v: DataFrame, dose: Column) -> DataFrame:
    """Per (location, date text): the sum of ``dose`` over all (case row, vaccination row) pairs.

    Every case row of a (location, date) pairs with every vaccination row of it, so the pair sum
    is (number of case rows) x (sum over vaccination rows). Both factors are partial aggregates
    of one side, so the per-day sums never need the pair join itself.
    """
    case_rows = c.groupBy("location", "date").agg(F.count(F.lit(1)).alias("__n"))
    dose_sums = v.groupBy("location", "date").agg(F.sum(dose).alias("__s"))
    return case_rows.join(dose_sums, ["location", "date"]).select(
        "location", "date", (F.col("__n") * F.col("__s")).alias("__day_sum")
    )


def _running(per_day: DataFrame, day: str, name: str) -> DataFrame:
    """Running sum of ``__day_sum`` per location over ``day`` (NULL days first)."""
    w = Window.partitionBy("location").orderBy(F.col(day).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.select("location", day, F.sum("__day_sum").over(w).alias(name))


def rolling_vaccinations(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Running doses per country over matched days, ordered by the date *as stored text*.

    Day-first text does not sort chronologically ('01/02/2021' precedes '31/01/2021'); this
    reproduces that ordering on purpose. For a chronological total use ``coverage_series``.
    NULL doses add nothing and the total is NULL until some dose is known. The running totals
    come from per-day sums of each side (one row per location and day in the window), joined
    back to the pairs.
    """
    c = cases.filter(F.col("continent") != F.lit("")).select("continent", "location", "date", "population")
    v = vacc.select("location", "date", "new_vaccinations")
    totals = _running(_pair_day_sums(c, v, leading_integer("new_vaccinations")), "date", "rolling_vaccinations")
    pairs = c.join(v, ["location", "date"])
    return pairs.join(totals, ["location", "date"]).select(
        "continent", "location", "date", "population", "new_vaccinations", "rolling_vaccinations"
    )


def vaccination_coverage(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """The text-ordered running doses plus doses as a percentage of population (not capped)."""
    rolling = rolling_vaccinations(cases, vacc)
    return rolling.withColumn(
        "vaccinated_pct", percent("rolling_vaccinations", leading_number("population"))
    )


# --- typed, chronological series ------------------------------------------------------------------------

def coverage_series(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Typed country-day pairs of cases and vaccinations with chronological running doses.

    Columns: continent, location, date (parsed day-first, NULL if unparseable), population
    (integer, NULL if blank), new_vaccinations_text (NULL if blank), new_vaccinations (integer,
    NULL if blank or NULL), rolling_vaccinations (sum with missing doses as 0, NULL dates first).
    Date texts that parse to the same day share one total.
    """
    c = cases.filter(_country()).select("continent", "location", "date", "population")
    v = vacc.select("location", "date", "new_vaccinations")
    dose = F.coalesce(leading_integer(blank_to_null("new_vaccinations")), F.lit(0))
    per_text = _pair_day_sums(c, v, dose).withColumn("day", parse_day_first("date"))
    per_day = per_text.groupBy("location", "day").agg(F.sum("__day_sum").alias("__day_sum"))
    totals = _running(per_day, "day", "rolling_vaccinations").withColumnRenamed("location", "__loc")
    pairs = c.join(v, ["location", "date"]).select(
        "continent",
        "location",
        parse_day_first("date").alias("date"),
        leading_integer(blank_to_null("population")).alias("population"),
        blank_to_null("new_vaccinations").alias("new_vaccinations_text"),
        leading_integer(blank_to_null("new_vaccinations")).alias("new_vaccinations"),
    )
    joined = pairs.join(
        totals, (pairs["location"] == totals["__loc"]) & pairs["date"].eqNullSafe(totals["day"]), "left"
    )
    return joined.drop("__loc", "day")


def coverage_milestone_dates(cases: DataFrame, vacc: DataFrame, thresholds: Sequence[int] = (10, 50, 100)) -> DataFrame:
    """First day each country's running doses reach each threshold percentage of population.

    The running doses are those of ``coverage_series``. Case rows are counted per (location, date,
    population) before they meet the doses of their date, so the pairs themselves are never built.
    """
    reports = cases.filter(_country()).groupBy("location", "date", "population").agg(F.count(F.lit(1)).alias("__n"))
    dose = F.coalesce(leading_integer(blank_to_null("new_vaccinations")), F.lit(0))
    given = vacc.groupBy("location", "date").agg(F.sum(dose).alias("__doses"))
    days = reports.join(given, ["location", "date"]).select(
        "location",
        leading_integer(blank_to_null("population")).alias("population"),
        parse_day_first("date").alias("date"),
        (F.col("__n") * F.col("__doses")).alias("__doses"),
    )
    so_far = Window.partitionBy("location").orderBy(F.col("date").asc_nulls_first())
    series = days.withColumn("rolling_vaccinations", F.sum("__doses").over(so_far)).filter(
        F.col("date").isNotNull() & (F.col("population") > 0)
    )
    crossed = series.withColumn("threshold_pct", F.explode(F.array(*[F.lit(int(t)) for t in thresholds]))).filter(
        F.col("rolling_vaccinations") * F.lit(100) >= F.col("threshold_pct") * F.col("population")
    )
    first = crossed.groupBy("location", "threshold_pct").agg(
        F.min(F.struct("date", "rolling_vaccinations")).alias("__first")
    )
    return first.select(
        "location",
        "threshold_pct",
        F.col("__first.date").alias("first_date"),
        F.col("__first.rolling_vaccinations").alias("rolling_vaccinations"),
    )


def location_daily_metrics(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """One chronological row per country and day from the latest report of each day, with
    deaths, rates, doses and running doses."""
    c = country_days(cases)
    v = latest_reports(vacc, ["location", "date"]).select(
        "location", "date", leading_integer(blank_to_null("new_vaccinations")).alias("new_vaccinations")
    )
    joined = c.join(v, ["location", "date"], "left").select(
        "continent",
        "location",
        "report_date",
        leading_integer(blank_to_null("population")).alias("population"),
        "total_cases",
        "new_cases",
        leading_integer(blank_to_null("total_deaths")).alias("total_deaths"),
        "new_vaccinations",
    )
    w = Window.partitionBy("location").orderBy("report_date")
    with_total = joined.withColumn(
        "rolling_vaccinations", F.sum(F.coalesce("new_vaccinations", F.lit(0))).over(w)
    )
    return with_total.select(
        "continent",
        "location",
        "report_date",
        "population",
        "total_cases",
        "new_cases",
        "total_deaths",
        percent("total_deaths", "total_cases").alias("death_pct"),
        percent("total_cases", "population").alias("infected_pct"),
        "new_vaccinations",
        "rolling_vaccinations",
        percent("rolling_vaccinations", "population").alias("vaccinated_pct"),
    )


def continent_daily_totals(cases: DataFrame) -> DataFrame:
    """New cases, new deaths and reporting countries per continent and calendar day."""
    return country_days(cases).groupBy("continent", "report_date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum(leading_integer("new_deaths")).alias("new_deaths"),
        F.count_distinct("location").alias("reporting_locations"),
    )


def global_daily_totals(cases: DataFrame, already_latest: bool = False) -> DataFrame:
    """New cases, new deaths and the death percentage per calendar day over countries, from the
    latest report of each location and day (``already_latest`` skips that reduction)."""
    return (
        country_days(cases, already_latest)
        .groupBy("report_date")
        .agg(F.sum("new_cases").alias("new_cases"), F.sum(leading_integer("new_deaths")).alias("new_deaths"))
        .withColumn("death_pct", percent("new_deaths", "new_cases"))
    )


def rolling_doses_by_day(vacc: DataFrame, already_latest: bool = False) -> DataFrame:
    """Chronological running doses per location from the latest report of each location and day.

    One row per (location, parsed day): new_vaccinations (NULL if blank or NULL) and the running
    total with missing doses counted as 0. A location's window holds one row per reported day.
    """
    latest = vacc if already_latest else latest_reports(vacc, ["location", "date"])
    days = latest.select(
        "location",
        parse_day_first("date").alias("report_date"),
        leading_integer(blank_to_null("new_vaccinations")).alias("new_vaccinations"),
    ).filter(F.col("report_date").isNotNull())
    w = Window.partitionBy("location").orderBy("report_date")
    return days.withColumn("rolling_vaccinations", F.sum(F.coalesce("new_vaccinations", F.lit(0))).over(w))


def location_peak_day(cases: DataFrame) -> DataFrame:
    """Per country, the earliest day with the most new cases, that count and the total then."""
    days = country_days(cases).filter(F.col("new_cases").isNotNull())
    best = days.groupBy("location").agg(
        F.max(
            F.struct(
                F.col("new_cases"),
                (-F.unix_date("report_date")).alias("neg_day"),
                F.col("total_cases"),
            )
        ).alias("__best")
    )
    return best.select(
        "location",
        F.date_from_unix_date(-F.col("__best.neg_day")).alias("peak_date"),
        F.col("__best.new_cases").alias("peak_new_cases"),
        F.col("__best.total_cases").alias("peak_total_cases"),
    )


def report_latency_by_location(cases: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """How late and how often revised each location's case reports arrive."""
    dated = cases.select(
        "location", "reported_at", parse_day_first("date").alias("report_date")
    ).filter(F.col("report_date").isNotNull())
    dated = dated.withColumn("delay", hours_since_utc_midnight("reported_at", "report_date"))
    per_day = dated.groupBy("location", "report_date").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(F.col("delay") >= late_hours).alias("__late"),
        F.max("delay").alias("__max_delay"),
        F.count_distinct("reported_at").alias("__versions"),
    )
    return per_day.groupBy("location").agg(
        F.sum("__rows").cast("bigint").alias("report_count"),
        F.sum("__late").cast("bigint").alias("late_count"),
        F.max("__max_delay").alias("max_delay_hours"),
        F.count_if(F.col("__versions") >= 2).alias("revised_days"),
    )


# --- field audit ---------------------------------------------------------------------------------------------

def _count_category(c: Column) -> Column:
    return (
        F.when(c.isNull(), "null")
        .when(c == F.lit(""), "blank")
        .when(c.rlike(r"^-?\d+\z"), "clean")
        .when(c.rlike(r"^\d+\.\d+\z"), "fractional")
        .otherwise("other")
    )


def _date_category(c: Column) -> Column:
    return (
        F.when(c.isNull(), "null")
        .when(c == F.lit(""), "blank")
        .when(parse_day_first(c).isNotNull(), "clean")
        .otherwise("other")
    )


def field_profile(df: DataFrame, table_name: str, date_fields: Sequence[str], count_fields: Sequence[str]) -> DataFrame:
    """NULL, blank, clean, fractional and other counts for each text field of one table.

    Each row is turned into one (field, category) pair per field inside the task and counted
    with a partial aggregate, so the table is scanned once whatever the number of fields.
    """
    pairs = [F.struct(F.lit(f).alias("column_name"), _date_category(F.col(f)).alias("cat")) for f in date_fields]
    pairs += [F.struct(F.lit(f).alias("column_name"), _count_category(F.col(f)).alias("cat")) for f in count_fields]
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.cat")
    return exploded.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("cat") == "null").alias("null_count"),
        F.count_if(F.col("cat") == "blank").alias("blank_count"),
        F.count_if(F.col("cat") == "clean").alias("clean_count"),
        F.count_if(F.col("cat") == "fractional").alias("fractional_count"),
        F.count_if(F.col("cat") == "other").alias("other_count"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def report_field_audit(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Field profiles of the text-typed report columns of both report tables."""
    return field_profile(
        cases, "case_reports", ["date"], ["population", "total_deaths", "new_deaths"]
    ).unionByName(
        field_profile(
            vacc, "vaccination_reports", ["date"], ["total_vaccinations", "new_vaccinations", "people_vaccinated"]
        )
    )
