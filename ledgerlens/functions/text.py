"""Text fields: positions, slices, delimiter-separated fields and case-insensitive matching.

Splits never trim, matching the way the address columns were split at the source:
``'1 X ST, TOWN'`` splits into ``'1 X ST'`` and ``' TOWN'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import ColumnOrName, _col


def locate(needle: str, c: ColumnOrName) -> Column:
    """1-based position of ``needle`` in ``c``, 0 when absent."""
    return F.locate(needle, _col(c))


def substring(c: ColumnOrName, pos: Column | int, length: Column | int | None = None) -> Column:
    """SQL SUBSTRING: 1-based; a length below 1 gives ``''``; no length runs to the end."""
    c = _col(c)
    pos_c = pos if isinstance(pos, Column) else F.lit(pos)
    if length is None:
        return c.substr(pos_c, F.greatest(F.length(c), F.lit(1)))
    len_c = length if isinstance(length, Column) else F.lit(length)
    return F.when(len_c < 1, F.when(c.isNotNull(), F.lit(""))).otherwise(c.substr(pos_c, len_c))


def substring_index(c: ColumnOrName, delim: str, n: int) -> Column:
    """Text before the ``n``-th delimiter; a negative ``n`` counts from the right."""
    return F.substring_index(_col(c), delim, n)


def before_first(c: ColumnOrName, delim: str = ",") -> Column:
    """Text before the first delimiter; ``''`` when there is none; NULL stays NULL."""
    c = _col(c)
    pos = F.locate(delim, c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        pos > 0, F.substring_index(c, delim, 1)
    ).otherwise(F.lit(""))


def after_first(c: ColumnOrName, delim: str = ",") -> Column:
    """Text after the first delimiter; the whole text when there is none; NULL stays NULL."""
    c = _col(c)
    pos = F.locate(delim, c)
    start = pos + F.lit(len(delim))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        pos > 0, c.substr(start, F.greatest(F.length(c), F.lit(1)))
    ).otherwise(c)


def field_repeat_last(c: ColumnOrName, n: int, delim: str = ",") -> Column:
    """The ``n``-th delimited field; with fewer fields the last one present is used again."""
    return F.substring_index(F.substring_index(_col(c), delim, n), delim, -1)


def equals_ignore_case(c: ColumnOrName, value: str) -> Column:
    """Equality that ignores letter case; accents and spaces still count."""
    return F.lower(_col(c)) == F.lower(F.lit(value))


def whole_dollars(c: ColumnOrName) -> Column:
    """Price text such as ``'$125,400'`` or ``'125400'`` as a bigint; other text gives NULL."""
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast("bigint")
