"""Pieces of DuckDB SQL shared by the statements that state what the jobs return."""

from __future__ import annotations


def lead_int(x: str) -> str:
    """Integer from the leading sign and digits of text ``x``; blank or junk gives 0."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE COALESCE(TRY_CAST("
        f"NULLIF(regexp_extract({x}, '^\\s*([+-]?\\d+)', 1), '') AS BIGINT), 0) END)"
    )


def lead_num(x: str) -> str:
    """Double from the leading number of text ``x``; blank or junk gives 0."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract({x}, "
        f"'^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', 1), '') AS DOUBLE), 0) END)"
    )


def day_first(x: str) -> str:
    """Date from day-first text ``x`` (d/m/yyyy), NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
    )


def pct(num: str, den: str) -> str:
    """num / den * 100 as double, NULL for a zero or NULL divisor."""
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100)"


def strict_int(x: str, fraction: bool) -> tuple[str, str]:
    """(is valid, value) for integer text: NULL or blank, or sign and digits (optionally .0)."""
    shape = "[+-]?\\d+(\\.0)?" if fraction else "[+-]?\\d+"
    value = f"TRY_CAST(regexp_extract({x}, '^([+-]?\\d+)', 1) AS BIGINT)"
    ok = f"({x} IS NULL OR {x} = '' OR (regexp_full_match({x}, '{shape}') AND {value} IS NOT NULL))"
    typed = f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL ELSE {value} END)"
    return ok, typed


# The latest case report per (location, date text), and its country rows with a parsed day.
LATEST_CASES = """
latest AS (
  SELECT * FROM case_reports
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
), country_days AS (
  SELECT *, {day} AS report_date FROM latest
  WHERE continent IS NOT NULL AND continent <> '' AND {day} IS NOT NULL
)""".format(day=day_first("date"))
