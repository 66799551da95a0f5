"""Time buckets, null-safe ratios and calendar flags as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linewise.schema import SHIFT_END_HOUR, SHIFT_START_HOUR

# English month and weekday abbreviations used by the report labels; fixed
# here so labels never depend on the session locale.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
WEEKDAY_ABBREVIATIONS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A double column with NaN replaced by NULL."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def ratio(numerator, denominator) -> Column:
    """Floating division that is NULL when an operand is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def day_of(ts="timestamp") -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def hour_number(ts="timestamp") -> Column:
    """Clock hours from 1970 to a zone-less timestamp."""
    return F.date_diff(day_of(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(_col(ts))


def hour_label(ts="timestamp") -> Column:
    """Clock-hour bucket label 'yyyy-MM-dd HH:00'."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:00")


def planned_by_calendar(ts="timestamp", start: int = SHIFT_START_HOUR, end: int = SHIFT_END_HOUR) -> Column:
    """1 when the hour of ``ts`` lies in [start, end), else 0; NULL for a NULL time."""
    h = F.hour(_col(ts))
    return F.when(h.isNull(), F.lit(None)).otherwise(((h >= start) & (h < end)).cast("int"))


def day_label(d="date") -> Column:
    """'Jun 01': English month abbreviation, a space and the two-digit day."""
    x = _col(d)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(months, F.month(x)), F.lit(" "), F.lpad(F.dayofmonth(x).cast("string"), 2, "0"))


def weekday_label(d="date") -> Column:
    """'Mon' .. 'Sun' for a date, independent of locale."""
    x = _col(d)
    days = F.array(*[F.lit(w) for w in WEEKDAY_ABBREVIATIONS])
    # weekday(): 0 = Monday .. 6 = Sunday.
    return F.element_at(days, F.weekday(x) + 1)


def lag_seconds(later="received_at", earlier="timestamp") -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (negative if ahead)."""
    # Zone-less subtraction gives a day-time interval; no session time zone is involved.
    seconds = (_col(later) - _col(earlier)).cast("interval second").cast("decimal(20,6)")
    return F.floor(seconds).cast("long")
