"""Decimal rounding judged on the exact binary value of a double.

``round(x, d)`` in most engines first turns the double into its shortest
decimal text, so 0.94375 (stored just below 0.94375) becomes 0.9438. The
reports must round the value that is actually stored, half away from zero,
so 906/960 shows as 0.9437.

The rounding error of ``p = |x| * 10^d`` is recovered exactly with Dekker's
error-free product (Numerische Mathematik 18, 1971): split ``|x|`` into a
26-bit high part and the rest, so ``|x| * 10^d = p + err`` holds exactly for
``d <= 7``. The sign of ``err`` decides a tie in the fraction of ``p``.

The same arithmetic is written as Spark columns (``rnd``) and as SQL text
(``rnd_sql``), so reference queries in SQL engines round identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitter for doubles: 2**27 + 1.
_SPLITTER = 134217729.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, d: int, half_even: bool = False) -> Column:
    """Round ``c`` to ``d`` decimals on its exact double value.

    Ties go away from zero, or to the even digit when ``half_even``.
    NULL stays NULL; negative zero becomes zero.
    """
    if not 0 <= d <= 7:
        raise ValueError("decimals must be between 0 and 7")
    x = _col(c).cast("double")
    s = float(10**d)
    a = F.abs(x)
    p = a * F.lit(s)
    t = a * F.lit(_SPLITTER)
    hi = t - (t - a)
    err = (hi * F.lit(s) - p) + (a - hi) * F.lit(s)
    whole = F.floor(p).cast("double")
    frac = p - whole
    if half_even:
        odd = F.pmod(whole, F.lit(2.0)) == F.lit(1.0)
        tie_up = (err > 0) | ((err == 0) & odd)
    else:
        tie_up = err >= 0
    up = (frac > 0.5) | ((frac == 0.5) & tie_up)
    r = (whole + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(s)
    return F.when(x < 0, -r).otherwise(r) + F.lit(0.0)


def rnd_sql(expr: str, d: int) -> str:
    """SQL text that rounds ``expr`` like ``rnd(expr, d)`` (half away from zero).

    Written for engines whose numeric literals may be decimals, so every
    constant is cast to DOUBLE.
    """
    s = f"CAST({10**d} AS DOUBLE)"
    a = f"ABS(CAST(({expr}) AS DOUBLE))"
    p = f"({a} * {s})"
    t = f"({a} * CAST({_SPLITTER!r} AS DOUBLE))"
    hi = f"({t} - ({t} - {a}))"
    err = f"(({hi} * {s} - {p}) + ({a} - {hi}) * {s})"
    whole = f"FLOOR({p})"
    frac = f"({p} - {whole})"
    up = f"(CASE WHEN {frac} > 0.5 OR ({frac} = 0.5 AND {err} >= 0) THEN 1.0 ELSE 0.0 END)"
    r = f"((CAST({whole} AS DOUBLE) + {up}) / {s})"
    return f"(CASE WHEN ({expr}) IS NULL THEN NULL WHEN ({expr}) < 0 THEN -{r} ELSE {r} END + 0.0)"


def mean_of_rounded(c, places: int = 4) -> Column:
    """Mean of values already rounded to ``places`` decimals, as an aggregate.

    The decimals are summed as exact integers and divided once, so the mean
    does not depend on summation order or partitioning. NULLs are skipped;
    the mean of no values is NULL.
    """
    x = _col(c).cast("double")
    scale = float(10**places)
    units = F.sum(F.round(x * F.lit(scale)).cast("long"))
    return F.try_divide(units.cast("double"), F.count(x).cast("double") * F.lit(scale))


def mean_of_rounded_sql(expr: str, places: int = 4) -> str:
    """SQL aggregate text matching ``mean_of_rounded``."""
    scale = f"CAST({10**places} AS DOUBLE)"
    return (
        f"(CAST(SUM(CAST(ROUND(({expr}) * {scale}) AS BIGINT)) AS DOUBLE)"
        f" / NULLIF(CAST(COUNT({expr}) AS DOUBLE) * {scale}, 0))"
    )
