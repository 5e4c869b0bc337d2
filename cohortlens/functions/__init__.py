"""Column expressions shared by the operators: time parsing, elapsed time, periods and exact ratios."""

from cohortlens.functions.ratios import exact_ratio, rounded_ratio_units
from cohortlens.functions.times import (
    CLIENT_TIME_PATTERN,
    day_of,
    epoch_seconds,
    has_text,
    hour_of,
    month_of,
    month_text,
    parse_client_time,
    wall_clock,
    week_of,
    whole_hours,
    whole_minutes,
    whole_seconds,
)

__all__ = [
    "CLIENT_TIME_PATTERN",
    "day_of",
    "epoch_seconds",
    "exact_ratio",
    "has_text",
    "hour_of",
    "month_of",
    "month_text",
    "parse_client_time",
    "rounded_ratio_units",
    "wall_clock",
    "week_of",
    "whole_hours",
    "whole_minutes",
    "whole_seconds",
]
