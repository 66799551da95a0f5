"""Data-quality and trend reports over landed readings.

Repeated deliveries, missing minutes, late arrival and unregistered machines
are facts of gateway data; these reports measure them. Sensor trends and
quantiles summarise the series for charts. Everything is a partial
aggregate or a per-row projection; quantiles use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions import day_of, lag_seconds, nan_to_null, planned_by_calendar, ratio
from linewise.operators.joins import small_side
from linewise.operators.sequence import gaps_of
from linewise.operators.spc import running_readings, sensor_values, unpivoted
from linewise.schema import READINGS_COLUMNS, SENSORS
from linewise.sources import timed_readings


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Every machine and minute that landed more than once.

    copies = rows, messages = distinct msg_id, versions = distinct contents
    ignoring msg_id and received_at (NULL equals NULL and NaN equals NaN, as
    in grouping). Repeated keys are found first on the two key columns (a
    partial aggregate); only their rows are then compared column by column.
    """
    timed = timed_readings(readings)
    content = [c for c in READINGS_COLUMNS if c not in ("msg_id", "received_at")]
    repeated = (
        timed.groupBy("machine_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("machine_id", "timestamp")
    )
    rows = timed.join(small_side(repeated), ["machine_id", "timestamp"], "left_semi")
    return rows.groupBy("machine_id", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("msg_id").alias("messages"),
        F.countDistinct(F.struct(*content)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Gaps longer than a minute between a machine's consecutive distinct timestamps."""
    gaps = gaps_of(timed_readings(readings), 60)
    return gaps.select(
        "machine_id",
        "after_ts",
        "before_ts",
        (F.floor(F.col("gap_seconds") / 60) - 1).cast("long").alias("missing_min"),
    )


def late_readings(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per plant and day: rows, rows arriving over an hour late, share and worst lag."""
    lag = lag_seconds("received_at", "timestamp")
    g = (
        timed_readings(readings)
        .select("plant_id", day_of("timestamp").alias("day"), lag.alias("_lag"))
        .groupBy("plant_id", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") > late_after_seconds, 1)).alias("late_rows"),
            F.max("_lag").alias("max_lag_sec"),
        )
    )
    return g.select("plant_id", "day", "rows", "late_rows", ratio("late_rows", "rows").alias("late_share"), "max_lag_sec")


def arrival_lag_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per plant: exact count and maximum, and approximate median and p99 of arrival lag.

    ``percentile_approx`` merges per-partition sketches, so the large plant
    is summarised in parallel; its rank error is at most 1 / accuracy.
    """
    lag = lag_seconds("received_at", "timestamp")
    g = (
        timed_readings(readings)
        .select("plant_id", lag.alias("_lag"))
        .groupBy("plant_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("_lag", [0.5, 0.99], accuracy).alias("_q"),
            F.max("_lag").alias("max_lag_sec"),
        )
    )
    return g.select(
        "plant_id",
        "n",
        F.col("_q")[0].cast("long").alias("p50_sec"),
        F.col("_q")[1].cast("long").alias("p99_sec"),
        "max_lag_sec",
    )


def sensor_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per machine and sensor over running readings: exact n, approximate p50 and p95."""
    long = sensor_values(running_readings(readings), keep=["machine_id"]).where(F.col("value").isNotNull())
    g = long.groupBy("machine_id", "sensor").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q")
    )
    return g.select("machine_id", "sensor", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def unknown_machines(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Machine codes that send readings but are missing from the master, exactly as stored."""
    seen = timed_readings(readings).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.countDistinct("plant_id").alias("plants"),
    )
    return seen.join(machines.select("machine_id"), "machine_id", "left_anti")


def planned_flag(readings: DataFrame) -> DataFrame:
    """The landed planned flag next to the one the shift calendar gives."""
    calc = planned_by_calendar("timestamp")
    return timed_readings(readings).select(
        "msg_id",
        "machine_id",
        "timestamp",
        "planned",
        calc.alias("planned_calc"),
        (F.col("planned") == calc).alias("agrees"),
    )


def status_minutes_daily(readings: DataFrame) -> DataFrame:
    """Minutes and planned minutes per machine, day and status as stored."""
    return (
        timed_readings(readings)
        .groupBy("machine_id", day_of("timestamp").alias("day"), "status")
        .agg(
            F.count(F.lit(1)).alias("minutes"),
            F.count(F.when(F.col("planned") == 1, 1)).alias("planned_minutes"),
        )
    )


def sensor_daily_trend(readings: DataFrame) -> DataFrame:
    """Per machine, day and sensor: count, mean, minimum and maximum of the values."""
    days = timed_readings(readings).groupBy("machine_id", day_of("timestamp").alias("day"))
    return unpivoted(days.agg(*[_value_range(s) for s in SENSORS]), ["machine_id", "day"])


def _value_range(sensor: str) -> Column:
    v = nan_to_null(sensor)
    values = F.count(v).alias("n"), F.avg(v).alias("mean"), F.min(v).alias("min_value"), F.max(v).alias("max_value")
    return F.struct(*values).alias(sensor)


def sensor_trend(readings: DataFrame) -> DataFrame:
    """Long-format series: one row per reading and sensor, NULL values kept."""
    return sensor_values(timed_readings(readings), keep=["machine_id", "timestamp", "status"])


# Reference SQL, over a view named ``readings``.

_CONTENT = ", ".join(
    f"CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END" if c in SENSORS else c
    for c in READINGS_COLUMNS
    if c not in ("msg_id", "received_at")
)

DUPLICATE_READINGS_SQL = f"""
SELECT machine_id, "timestamp", COUNT(*) AS copies, COUNT(DISTINCT msg_id) AS messages,
       COUNT(DISTINCT row({_CONTENT})) AS versions,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM readings WHERE "timestamp" IS NOT NULL
GROUP BY machine_id, "timestamp" HAVING COUNT(*) > 1
"""

READING_GAPS_SQL = """
SELECT machine_id, after_ts, before_ts,
       CAST(FLOOR(epoch(before_ts - after_ts) / 60) - 1 AS BIGINT) AS missing_min
FROM (SELECT machine_id, LAG(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS after_ts, ts AS before_ts
      FROM (SELECT DISTINCT machine_id, "timestamp" AS ts FROM readings WHERE "timestamp" IS NOT NULL) AS d) AS p
WHERE after_ts IS NOT NULL AND epoch(before_ts - after_ts) > 60
"""

_LAG_SQL = 'CAST(FLOOR(epoch(received_at - "timestamp")) AS BIGINT)'

LATE_READINGS_SQL = f"""
SELECT plant_id, CAST("timestamp" AS DATE) AS day, COUNT(*) AS rows,
       COUNT(CASE WHEN {_LAG_SQL} > 3600 THEN 1 END) AS late_rows,
       CAST(COUNT(CASE WHEN {_LAG_SQL} > 3600 THEN 1 END) AS DOUBLE) / COUNT(*) AS late_share,
       MAX({_LAG_SQL}) AS max_lag_sec
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

UNKNOWN_MACHINES_SQL = """
SELECT machine_id, COUNT(*) AS rows, MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts,
       COUNT(DISTINCT plant_id) AS plants
FROM readings WHERE "timestamp" IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines)
GROUP BY machine_id
"""

PLANNED_FLAG_SQL = """
SELECT msg_id, machine_id, "timestamp", planned,
       CAST(CASE WHEN hour("timestamp") >= 6 AND hour("timestamp") < 22 THEN 1 ELSE 0 END AS INTEGER) AS planned_calc,
       planned = CAST(CASE WHEN hour("timestamp") >= 6 AND hour("timestamp") < 22 THEN 1 ELSE 0 END AS INTEGER) AS agrees
FROM readings WHERE "timestamp" IS NOT NULL
"""

STATUS_MINUTES_DAILY_SQL = """
SELECT machine_id, CAST("timestamp" AS DATE) AS day, status, COUNT(*) AS minutes,
       COUNT(CASE WHEN planned = 1 THEN 1 END) AS planned_minutes
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

_ALL_LONG_SQL = " UNION ALL ".join(
    f"SELECT machine_id, \"timestamp\", status, '{s}' AS sensor, CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS value "
    f"FROM readings WHERE \"timestamp\" IS NOT NULL"
    for s in SENSORS
)

SENSOR_DAILY_TREND_SQL = f"""
SELECT machine_id, CAST("timestamp" AS DATE) AS day, sensor, COUNT(value) AS n, AVG(value) AS mean,
       MIN(value) AS min_value, MAX(value) AS max_value
FROM ({_ALL_LONG_SQL}) AS l GROUP BY 1, 2, 3
"""

SENSOR_TREND_SQL = f"""
SELECT machine_id, "timestamp", status, sensor, value FROM ({_ALL_LONG_SQL}) AS l
"""

__all__ = [
    "arrival_lag_quantiles",
    "duplicate_readings",
    "late_readings",
    "planned_flag",
    "reading_gaps",
    "sensor_daily_trend",
    "sensor_quantiles",
    "sensor_trend",
    "status_minutes_daily",
    "unknown_machines",
]
