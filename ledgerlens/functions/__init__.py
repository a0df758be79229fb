"""Column-level helpers: lenient numbers, safe ratios, date parsing and text fields."""

from ledgerlens.functions.numbers import (
    blank_to_null,
    is_blank,
    is_not_blank,
    leading_integer,
    leading_number,
    percent,
    safe_ratio,
    strict_integer,
)
from ledgerlens.functions.dates import (
    month_of,
    months_back,
    parse_any_date,
    parse_day_first,
    parse_month_name,
    hours_since_utc_midnight,
)
from ledgerlens.functions.text import (
    after_first,
    before_first,
    equals_ignore_case,
    field_repeat_last,
    locate,
    substring,
    substring_index,
    whole_dollars,
)

__all__ = [
    "blank_to_null",
    "is_blank",
    "is_not_blank",
    "leading_integer",
    "leading_number",
    "percent",
    "safe_ratio",
    "strict_integer",
    "month_of",
    "months_back",
    "parse_any_date",
    "parse_day_first",
    "parse_month_name",
    "hours_since_utc_midnight",
    "after_first",
    "before_first",
    "equals_ignore_case",
    "field_repeat_last",
    "locate",
    "substring",
    "substring_index",
    "whole_dollars",
]
