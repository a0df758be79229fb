"""Typed ingest with a quarantine: read raw files, validate, type, and write both outcomes.

Each ingest scans its input once and writes once: every row is tagged ``valid`` or
``quarantine`` and the output is partitioned by that tag, so the typed table and the quarantine
are two partitions of one atomic, overwriting write. A rerun into the same folder replaces the
previous output wholesale, so no row is ever written twice; a run that stops before its job
commits leaves no visible output. Valid rows keep only their typed columns, quarantined rows
only their raw columns and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import parse_day_first, strict_integer
from ledgerlens.sources.storage import write_snapshot

OUTCOME = "outcome"


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """Comma-separated names of the failed checks; '' when all pass."""
    return F.concat_ws(", ", *[F.when(~ok, F.lit(label)) for ok, label in checks])


def _write_outcomes(
    tagged: DataFrame, typed_cols: list[str], raw_cols: list[str], path: str
) -> None:
    valid = F.col("reason") == F.lit("")
    out = tagged.select(
        *[F.when(valid, F.col(f"__t_{c}")).alias(f"__t_{c}") for c in typed_cols],
        *[F.when(~valid, F.col(c)).alias(f"__r_{c}") for c in raw_cols],
        F.when(~valid, F.col("reason")).alias("reason"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias(OUTCOME),
    )
    write_snapshot(out, path, partition_by=[OUTCOME])


def read_valid(spark: SparkSession, path: str, typed_cols: list[str]) -> DataFrame:
    df = spark.read.parquet(path).filter(F.col(OUTCOME) == "valid")
    return df.select(*[F.col(f"__t_{c}").alias(c) for c in typed_cols])


def read_quarantine(spark: SparkSession, path: str, raw_cols: list[str]) -> DataFrame:
    df = spark.read.parquet(path).filter(F.col(OUTCOME) == "quarantine")
    return df.select(*[F.col(f"__r_{c}").alias(c) for c in raw_cols], "reason")


CASE_TYPED = [
    "iso_code", "continent", "location", "report_date", "population",
    "total_cases", "new_cases", "total_deaths", "new_deaths", "reported_at",
]


def ingest_case_reports(raw: DataFrame, path: str) -> None:
    """Validate and type case reports into ``path`` (typed rows and quarantine).

    Valid: a real day-first date, and population, total_deaths and new_deaths each NULL,
    blank, or an optional sign and digits optionally followed by ``.0``.
    """
    date = parse_day_first("date")
    pop_ok, pop = strict_integer("population", allow_zero_fraction=True)
    td_ok, td = strict_integer("total_deaths", allow_zero_fraction=True)
    nd_ok, nd = strict_integer("new_deaths", allow_zero_fraction=True)
    checks = [
        (F.coalesce(date.isNotNull(), F.lit(False)), "bad date"),
        (pop_ok, "bad population"),
        (td_ok, "bad total_deaths"),
        (nd_ok, "bad new_deaths"),
    ]
    typed = {
        "iso_code": F.col("iso_code"), "continent": F.col("continent"), "location": F.col("location"),
        "report_date": date, "population": pop, "total_cases": F.col("total_cases"),
        "new_cases": F.col("new_cases"), "total_deaths": td, "new_deaths": nd,
        "reported_at": F.col("reported_at"),
    }
    tagged = raw.select(
        "*", *[e.alias(f"__t_{c}") for c, e in typed.items()], _reasons(checks).alias("reason")
    )
    _write_outcomes(tagged, CASE_TYPED, raw.columns, path)


VACCINATION_TYPED = [
    "iso_code", "location", "report_date", "total_vaccinations", "new_vaccinations",
    "people_vaccinated", "reported_at",
]


def ingest_vaccination_reports(raw: DataFrame, path: str) -> None:
    """Validate and type vaccination reports into ``path`` (typed rows and quarantine).

    Valid: a real day-first date, and the three counts each NULL, blank, or sign and digits.
    """
    date = parse_day_first("date")
    counts = {c: strict_integer(c) for c in ("total_vaccinations", "new_vaccinations", "people_vaccinated")}
    checks = [(F.coalesce(date.isNotNull(), F.lit(False)), "bad date")]
    checks += [(ok, f"bad {c}") for c, (ok, _) in counts.items()]
    typed = {
        "iso_code": F.col("iso_code"), "location": F.col("location"), "report_date": date,
        **{c: v for c, (_, v) in counts.items()}, "reported_at": F.col("reported_at"),
    }
    tagged = raw.select(
        "*", *[e.alias(f"__t_{c}") for c, e in typed.items()], _reasons(checks).alias("reason")
    )
    _write_outcomes(tagged, VACCINATION_TYPED, raw.columns, path)


ORDER_LINE_TYPED = [
    "order_number", "order_line_number", "product_code", "quantity_ordered", "price_each",
    "order_date", "customer_number",
]
ORDER_LINE_RAW = ["order_number", "order_line_number", "product_code", "quantity_ordered", "price_each"]


def ingest_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, path: str) -> None:
    """Check each distinct order line's order and product; write clean dated lines and a
    quarantine with the reason (unknown order, unknown product, or both).

    Identical lines count once. Lines are checked against distinct keys of the small sides, so
    the line table is shuffled once by the de-duplication and joined without fan-out.
    """
    distinct_lines = lines.select(*ORDER_LINE_RAW).distinct()
    known_orders = orders.select("order_number", "order_date", "customer_number", F.lit(True).alias("__order"))
    known_codes = (
        products.select("product_code").where(F.col("product_code").isNotNull()).distinct()
        .withColumn("__product", F.lit(True))
    )
    checked = distinct_lines.join(known_orders, "order_number", "left").join(known_codes, "product_code", "left")
    checks = [
        (F.col("__order").isNotNull(), "unknown order"),
        (F.col("__product").isNotNull(), "unknown product"),
    ]
    tagged = checked.select(
        *ORDER_LINE_RAW,
        *[F.col(c).alias(f"__t_{c}") for c in ORDER_LINE_TYPED],
        _reasons(checks).alias("reason"),
    )
    _write_outcomes(tagged, ORDER_LINE_TYPED, ORDER_LINE_RAW, path)
