"""Text labels for the KPI cards, rounded on the exact double, ties to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linewise.functions.rounding import rnd


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_label(fraction, decimals: int = 1) -> Column:
    """'85.0%' for 0.85: the fraction times 100 with fixed decimals and a percent sign."""
    x = _col(fraction).cast("double") * F.lit(100.0)
    text = F.format_string(f"%.{decimals}f", rnd(x, decimals, half_even=True))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit("%")))


def whole_label(value, suffix: str) -> Column:
    """'11 h' for 11.08: the value rounded to a whole number, then the suffix."""
    x = _col(value).cast("double")
    text = F.format_string("%.0f", rnd(x, 0, half_even=True))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit(suffix)))


def thousands_label(value) -> Column:
    """'349,009' for 349009: an integer with ',' between groups of three digits."""
    x = _col(value).cast("long")
    digits = F.abs(x).cast("string")
    # Reverse, insert a comma after every third digit, reverse back.
    grouped = F.reverse(F.regexp_replace(F.reverse(digits), r"(\d{3})(?=\d)", "$1,"))
    signed = F.when(x < 0, F.concat(F.lit("-"), grouped)).otherwise(grouped)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(signed)
