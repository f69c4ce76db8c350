"""Column expressions shared by the operators."""

from revtrail.functions.columns import (
    DAY_MICROS,
    acquisition_channel,
    any_present,
    count_where,
    decimal_text,
    half_even_pct,
    hours_between,
    money,
    safe_ratio,
    sum_or_zero,
    utc_date,
    utc_midnight,
    utc_timestamp_literal,
)
from revtrail.functions.ordering import pick_one

__all__ = [
    "DAY_MICROS",
    "acquisition_channel",
    "any_present",
    "count_where",
    "decimal_text",
    "half_even_pct",
    "hours_between",
    "money",
    "pick_one",
    "safe_ratio",
    "sum_or_zero",
    "utc_date",
    "utc_midnight",
    "utc_timestamp_literal",
]
