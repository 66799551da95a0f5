"""Column expressions shared by the operators."""

from linewise.functions.exprs import (
    day_label,
    day_of,
    hour_label,
    hour_number,
    lag_seconds,
    nan_to_null,
    planned_by_calendar,
    ratio,
    weekday_label,
)
from linewise.functions.labels import percent_label, thousands_label, whole_label
from linewise.functions.rounding import mean_of_rounded, rnd, rnd_sql

__all__ = [
    "day_label",
    "day_of",
    "hour_label",
    "hour_number",
    "lag_seconds",
    "mean_of_rounded",
    "nan_to_null",
    "percent_label",
    "planned_by_calendar",
    "ratio",
    "rnd",
    "rnd_sql",
    "thousands_label",
    "weekday_label",
    "whole_label",
]
