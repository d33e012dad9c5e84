"""Column-level building blocks: exact means, strict typing, durations, keywords."""

from peerlens.functions.durations import iso_duration_seconds, is_iso_duration
from peerlens.functions.numeric import MART_DECIMAL, exact_mean, exact_ratio, scaled_units
from peerlens.functions.text import contains_any, contains_none
from peerlens.functions.typing import (
    blank_to_null,
    to_decimal,
    to_iso_date,
    to_iso_timestamp,
    to_long,
    to_month_day_year,
)

__all__ = [
    "MART_DECIMAL",
    "blank_to_null",
    "contains_any",
    "contains_none",
    "exact_mean",
    "exact_ratio",
    "is_iso_duration",
    "iso_duration_seconds",
    "scaled_units",
    "to_decimal",
    "to_iso_date",
    "to_iso_timestamp",
    "to_long",
    "to_month_day_year",
]
