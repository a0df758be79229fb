"""Dates written as text, and calendar arithmetic.

Parsing is strict: the text must have the stated shape and name a real calendar day,
otherwise the result is NULL. Month names are read in any letter case, in English.
Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import ColumnOrName, _col

DAY_FIRST_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
MONTH_NAME_SHAPE = r"^[A-Za-z]+ \d{1,2}, \d{4}\z"


def parse_day_first(c: ColumnOrName) -> Column:
    """Parse ``d/m/yyyy`` (one- or two-digit day and month) into a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_SHAPE), F.try_to_date(c, "d/M/yyyy"))


def parse_any_date(c: ColumnOrName) -> Column:
    """Parse ``d/m/yyyy`` or ``yyyy-mm-dd`` into a date; anything else is NULL."""
    c = _col(c)
    return F.coalesce(parse_day_first(c), F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd")))


def parse_month_name(c: ColumnOrName) -> Column:
    """Parse ``Month d, yyyy`` (``April 9, 2013``) into a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(MONTH_NAME_SHAPE), F.try_to_date(c, "MMMM d, yyyy"))


def month_of(d: ColumnOrName) -> Column:
    """Calendar month, 1 to 12."""
    return F.month(_col(d))


def months_back(d: ColumnOrName, n: int) -> Column:
    """Go back ``n`` calendar months, clamping the day to the end of a shorter month."""
    return F.add_months(_col(d), -int(n))


def hours_since_utc_midnight(ts: ColumnOrName, d: ColumnOrName) -> Column:
    """Hours from midnight UTC of date ``d`` to the instant ``ts``, as double."""
    micros = F.unix_micros(_col(ts)) - F.unix_date(_col(d)).cast("bigint") * F.lit(86_400_000_000)
    return micros.cast("double") / F.lit(3_600_000_000.0)
