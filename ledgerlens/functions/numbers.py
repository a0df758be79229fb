"""Numbers held as text, and ratios that never raise.

Exports store counts as text with blanks beside NULLs. Two conversions are in use:

* ``leading_integer`` reads the integer prefix of the text the way a lenient SQL cast to a
  signed integer does: optional white space, optional sign, digits. ``''`` and text without a
  leading number give 0, NULL stays NULL, and a value too large for 64 bits gives 0.
* ``leading_number`` does the same for a decimal prefix and returns a double.

Both are built from ``regexp_extract`` and ``try_cast`` so they stay inside whole-stage codegen
and never fail under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Leading integer: white space, optional sign, digits.
LEADING_INTEGER_PATTERN = r"^\s*([+-]?\d+)"
# Leading decimal: white space, optional sign, digits with an optional fraction, optional exponent.
LEADING_NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_integer(c: ColumnOrName) -> Column:
    """Integer from the leading sign and digits of a text; blank or junk gives 0, NULL stays NULL."""
    c = _col(c)
    digits = F.regexp_extract(c, LEADING_INTEGER_PATTERN, 1)
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))
    )


def leading_number(c: ColumnOrName, exponent: bool = True) -> Column:
    """Double from the leading number of a text, with a fraction and, if allowed, an exponent; blank gives 0."""
    c = _col(c)
    digits = F.regexp_extract(c, LEADING_NUMBER_PATTERN, 1)
    if not exponent:
        digits = F.regexp_extract(digits, r"^([^eE]*)", 1)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(digits.try_cast("double"), F.lit(0.0))
    )


def strict_integer(c: ColumnOrName, allow_zero_fraction: bool = False) -> tuple[Column, Column]:
    """Validate and convert an integer text.

    Returns ``(is_valid, value)``. NULL and ``''`` are valid with a NULL value. Otherwise the
    text must be an optional sign and digits (optionally ``.0`` when ``allow_zero_fraction``)
    whose value fits in 64 bits.
    """
    c = _col(c)
    pattern = r"^[+-]?\d+(\.0)?\z" if allow_zero_fraction else r"^[+-]?\d+\z"
    integer_part = F.regexp_extract(c, r"^([+-]?\d+)", 1)
    value = F.when(c.rlike(pattern), integer_part.try_cast("bigint"))
    empty = c.isNull() | (c == F.lit(""))
    is_valid = empty | value.isNotNull()
    return is_valid, F.when(~empty, value)


def blank_to_null(c: ColumnOrName) -> Column:
    """NULLIF(c, ''): turn the blank sentinel into NULL."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """``c = ''``: NULL for NULL input, so NULL rows never match."""
    return _col(c) == F.lit("")


def is_not_blank(c: ColumnOrName) -> Column:
    """Present and not ``''``: both NULL and blank fail."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def safe_ratio(num: ColumnOrName, den: ColumnOrName, scale: float | None = None) -> Column:
    """``num / den`` as double; a zero or NULL divisor gives NULL. ``scale`` multiplies afterwards."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return ratio * F.lit(float(scale)) if scale is not None else ratio


def percent(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den * 100`` as double, dividing first; NULL when the divisor is 0 or NULL."""
    return safe_ratio(num, den, 100.0)
