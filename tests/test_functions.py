"""Rounding on the exact double, calendar expressions and KPI labels."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from linewise.functions import (
    day_label,
    lag_seconds,
    percent_label,
    planned_by_calendar,
    rnd,
    thousands_label,
    weekday_label,
    whole_label,
)


def _exact(x: float, d: int, mode) -> float:
    r = float(Decimal(x).quantize(Decimal(1).scaleb(-d), rounding=mode))
    return 0.0 if r == 0 else r


def test_rnd_matches_exact_decimal_rounding(spark):
    rng = random.Random(7)
    values = [906 / 960, 0.94375, 2.675, -2.675, 0.5, -0.5, 12.25, 84.35, 1e6 / 3, -1e-9, 0.0]
    values += [rng.randint(0, 40000) / 20000 for _ in range(3000)]
    values += [rng.uniform(-500, 500) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    cols = [rnd("x", d).alias(f"a{d}") for d in range(5)] + [rnd("x", d, half_even=True).alias(f"e{d}") for d in range(3)]
    for row in df.select("x", *cols).collect():
        for d in range(5):
            assert row[f"a{d}"] == _exact(row["x"], d, ROUND_HALF_UP), (row["x"], d)
        for d in range(3):
            assert row[f"e{d}"] == _exact(row["x"], d, ROUND_HALF_EVEN), (row["x"], d)


def test_rnd_keeps_null_and_drops_negative_zero(spark):
    got = spark.createDataFrame([(None,), (-0.00001,)], "x double").select(rnd("x", 2).alias("r")).collect()
    assert got[0]["r"] is None
    assert str(got[1]["r"]) == "0.0"


def test_906_over_960_rounds_down(spark):
    got = spark.range(1).select(rnd(F.lit(906.0) / F.lit(960.0), 4).alias("r")).first()["r"]
    assert got == 0.9437


def test_calendar_labels_and_planned_flag(spark):
    rows = [(dt.datetime(2026, 6, 1, 5, 59),), (dt.datetime(2026, 6, 1, 6, 0),), (dt.datetime(2026, 6, 2, 21, 59),), (dt.datetime(2026, 6, 2, 22, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = df.select(
        planned_by_calendar("ts").alias("p"),
        day_label(F.to_date("ts")).alias("d"),
        weekday_label(F.to_date("ts")).alias("w"),
    ).collect()
    assert [r["p"] for r in got] == [0, 1, 1, 0]
    assert [r["d"] for r in got] == ["Jun 01", "Jun 01", "Jun 02", "Jun 02"]
    assert [r["w"] for r in got] == ["Mon", "Mon", "Tue", "Tue"]


def test_lag_seconds_rounds_down(spark):
    rows = [
        (dt.datetime(2026, 6, 1, 10, 0), dt.datetime(2026, 6, 1, 10, 0, 5, 900000)),
        (dt.datetime(2026, 6, 1, 10, 0, 30), dt.datetime(2026, 6, 1, 10, 0, 0, 500000)),
        (dt.datetime(2026, 6, 1, 10, 0), dt.datetime(2026, 6, 3, 10, 0, 1)),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz, r timestamp_ntz")
    assert [x["s"] for x in df.select(lag_seconds("r", "t").alias("s")).collect()] == [5, -30, 172801]


def test_kpi_labels(spark):
    df = spark.createDataFrame([(0.849995, 0.967552, 665 / 60, 349009), (None, 0.00125, 10.5, 1234567890), (None, None, None, None)],
                               "o double, a double, h double, u long")
    got = df.select(
        percent_label("o").alias("o"), percent_label("a").alias("a"), whole_label("h", " h").alias("h"), thousands_label("u").alias("u")
    ).collect()
    assert tuple(got[0]) == ("85.0%", "96.8%", "11 h", "349,009")
    # 0.125 % is an exact tie and goes to the even digit; 10.5 h likewise.
    assert tuple(got[1]) == (None, "0.1%", "10 h", "1,234,567,890")
    assert tuple(got[2]) == (None, None, None, None)
