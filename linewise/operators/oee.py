"""Overall equipment effectiveness and cycle time from per-minute readings.

One reading is one minute. For a machine and calendar day:

* availability = running minutes / planned minutes
* performance  = ideal cycle seconds * units / (running minutes * 60)
* quality      = good units / units
* oee          = availability * performance * quality, from unrounded parts

Running minutes count every ``RUNNING`` row, planned or not, and are NULL
(not 0) when nothing ran, so a wholly lost day has NULL ratios and drops out
of every mean. Ratios are not capped. Each is rounded to 4 decimals on the
exact double. All aggregates here are partial (map-side) aggregations, so a
hot plant or machine is pre-combined before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import day_of, mean_of_rounded, ratio, rnd
from linewise.functions.rounding import mean_of_rounded_sql, rnd_sql
from linewise.schema import DOWN, OEE_TARGET, RUNNING
from linewise.sources import timed_readings

RATIOS = ("availability", "performance", "quality", "oee")


def machine_days(readings: DataFrame, keys: Sequence[str] = ("machine_id",)) -> DataFrame:
    """Per ``keys`` and calendar day: minute counts, unit sums and the ideal cycle."""
    return (
        timed_readings(readings)
        .groupBy(*keys, day_of("timestamp").alias("day"))
        .agg(
            F.sum(F.when(F.col("status") == RUNNING, 1)).alias("running_min"),
            F.sum("planned").cast("long").alias("planned_min"),
            F.sum("units_produced").alias("total_units"),
            F.sum("good_units").alias("good_units"),
            F.max("ideal_cycle_time_sec").alias("ideal"),
            F.count(F.when(F.col("status") == DOWN, 1)).alias("down_min"),
        )
    )


def with_ratios(days: DataFrame) -> DataFrame:
    """Add the four rounded OEE ratios to machine-day sums."""
    a = ratio("running_min", "planned_min")
    p = ratio(F.col("ideal") * F.col("total_units"), F.col("running_min") * 60)
    q = ratio("good_units", "total_units")
    return days.select(
        "*",
        rnd(a, 4).alias("availability"),
        rnd(p, 4).alias("performance"),
        rnd(q, 4).alias("quality"),
        rnd(a * p * q, 4).alias("oee"),
    )


def oee_daily(readings: DataFrame) -> DataFrame:
    """Daily OEE per machine: one row per machine and day with readings."""
    return daily_ratios(machine_days(readings))


#: The planned shifts with their first and last clock hour.
SHIFTS = (("06:00-14:00", 6, 13), ("14:00-22:00", 14, 21))


def oee_daily_by_shift(readings: DataFrame) -> DataFrame:
    """OEE per machine, day and planned shift; readings outside the shifts do not count."""
    hour, shift = F.hour("timestamp"), F.lit(None).cast("string")
    for name, first, last in SHIFTS:
        shift = F.when(hour.between(first, last), name).otherwise(shift)
    sums = machine_days(readings.withColumn("shift", shift).where("shift IS NOT NULL"), ("machine_id", "shift"))
    return with_ratios(sums).select(
        "machine_id", "day", "shift", "running_min", "planned_min", "total_units", "good_units", *RATIOS
    )


def daily_ratios(days: DataFrame) -> DataFrame:
    """oee_daily rows from machine-day sums."""
    return with_ratios(days).select(
        "machine_id",
        "day",
        "running_min",
        "planned_min",
        "total_units",
        "good_units",
        *RATIOS,
    )


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Per machine and clock hour: running minutes, units and the ideal cycle.

    The hour is a one-hour tumbling bucket keyed by calendar date (``day``)
    and hour of day (``hour_of_day``), read from the zone-less timestamp,
    so no session time zone or daylight-saving rule can move a reading.
    """
    ts = F.col("timestamp")
    return (
        timed_readings(readings)
        .groupBy("machine_id", day_of(ts).alias("day"), F.hour(ts).alias("hour_of_day"))
        .agg(
            F.sum(F.when(F.col("status") == RUNNING, 1)).alias("running_min"),
            F.sum("units_produced").alias("units"),
            F.max("ideal_cycle_time_sec").alias("ideal_cycle_sec"),
        )
    )


def hourly_groups(sums: DataFrame) -> DataFrame:
    """Label hours 'yyyy-MM-dd HH:00' and drop hours whose units are NULL or 0."""
    label = F.concat(
        F.date_format("day", "yyyy-MM-dd"), F.lit(" "), F.lpad(F.col("hour_of_day").cast("string"), 2, "0"), F.lit(":00")
    )
    return sums.where(F.col("units") > 0).select(
        "machine_id",
        label.alias("hour"),
        "running_min",
        "units",
        "ideal_cycle_sec",
    )


def cycle_times(hours: DataFrame) -> DataFrame:
    """Actual seconds per unit and loss against ideal, from labelled hourly groups."""
    actual = ratio(F.col("running_min") * 60, "units")
    return hours.select(
        "machine_id",
        "hour",
        "units",
        "ideal_cycle_sec",
        rnd(actual, 2).alias("actual_cycle_sec"),
        rnd(actual - F.col("ideal_cycle_sec"), 2).alias("cycle_loss_sec"),
    )


def cycle_time_hourly(readings: DataFrame) -> DataFrame:
    """Actual seconds per unit per machine and hour, and the loss against ideal."""
    return cycle_times(hourly_groups(hourly_sums(readings)))


def cycle_loss_by_machine(readings: DataFrame) -> DataFrame:
    """Per machine: hours, units, hours slower than ideal and seconds lost to slowness."""
    h = hourly_groups(hourly_sums(readings))
    actual = ratio(F.col("running_min") * 60, "units")
    rated = F.col("running_min").isNotNull() & F.col("ideal_cycle_sec").isNotNull()
    lost = F.col("running_min") * 60 - F.col("ideal_cycle_sec") * F.col("units")
    return h.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("units").alias("units"),
        F.count(F.when(actual > F.col("ideal_cycle_sec"), 1)).alias("slow_hours"),
        F.sum(F.when(rated, lost.cast("double"))).alias("lost_sec"),
    )


def plant_oee_daily(readings: DataFrame) -> DataFrame:
    """Per plant and day: machine-days, mean availability and OEE, and units."""
    md = with_ratios(machine_days(readings, ("plant_id", "machine_id")))
    return md.groupBy("plant_id", "day").agg(
        F.count(F.lit(1)).alias("machines"),
        mean_of_rounded("availability").alias("avg_availability"),
        mean_of_rounded("oee").alias("avg_oee"),
        F.coalesce(F.sum("total_units"), F.lit(0)).cast("long").alias("total_units"),
    )


def plant_kpis_by_plant(readings: DataFrame) -> DataFrame:
    """Per plant: machines, mean OEE and availability, down minutes and units."""
    md = with_ratios(machine_days(readings, ("plant_id", "machine_id")))
    return md.groupBy("plant_id").agg(
        F.countDistinct("machine_id").alias("machines"),
        mean_of_rounded("oee").alias("plant_oee"),
        mean_of_rounded("availability").alias("plant_availability"),
        F.sum("down_min").cast("long").alias("downtime_min"),
        F.coalesce(F.sum("total_units"), F.lit(0)).cast("long").alias("total_units"),
    )


def oee_trend(daily: DataFrame, target: float = OEE_TARGET) -> DataFrame:
    """Daily OEE in percent against the fixed target line."""
    return daily.select(
        "machine_id",
        "day",
        (F.col("oee") * F.lit(100.0)).alias("oee_pct"),
        F.lit(round(target * 100.0, 9)).alias("target_pct"),
    )


def oee_components(daily: DataFrame) -> DataFrame:
    """Per machine: mean daily availability, performance and quality in percent."""
    return daily.groupBy("machine_id").agg(
        *[(F.lit(100.0) * mean_of_rounded(c)).alias(f"{c}_pct") for c in ("availability", "performance", "quality")]
    )


def machine_oee_summary(daily: DataFrame) -> DataFrame:
    """Per machine: the mean of each daily ratio, rounded to 3 decimals."""
    means = daily.groupBy("machine_id").agg(*[mean_of_rounded(c).alias(f"_m_{c}") for c in RATIOS])
    return means.select("machine_id", *[rnd(f"_m_{c}", 3).alias(c) for c in RATIOS])


def oee_below_target(daily: DataFrame, target: float = OEE_TARGET) -> DataFrame:
    """Per machine: days, rated days, days below target and their share."""
    counts = daily.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("oee").alias("days_rated"),
        F.count(F.when(F.col("oee") < F.lit(target), 1)).alias("days_below"),
    )
    return counts.withColumn("share_below", ratio("days_below", "days_rated"))


def worst_oee_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` machine-days with the lowest OEE, ties by day then machine."""
    order = [F.col("oee").asc(), F.col("day").asc(), F.col("machine_id").asc()]
    top = daily.where(F.col("oee").isNotNull()).orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "machine_id", "day", "oee")


def oee_target_streaks(daily: DataFrame, target: float = OEE_TARGET) -> DataFrame:
    """Runs of calendar-consecutive days a machine stayed below the target.

    The input has one row per machine-day, so the window holds one row per
    day of a machine's history.
    """
    below = daily.where(F.col("oee").isNotNull() & (F.col("oee") < F.lit(target)))
    by_day = Window.partitionBy("machine_id").orderBy("day")
    # Consecutive days minus their rank in the run give one constant per run.
    keyed = below.withColumn("_run", F.date_sub("day", F.row_number().over(by_day)))
    return keyed.groupBy("machine_id", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.min("oee").alias("min_oee"),
    ).drop("_run")


# Reference SQL, over a view named ``readings``, for testing the operators above.

MACHINE_DAYS_SQL = """
SELECT machine_id, plant_id, CAST("timestamp" AS DATE) AS day,
       CAST(SUM(CASE WHEN status = 'RUNNING' THEN 1 END) AS BIGINT) AS running_min,
       CAST(SUM(planned) AS BIGINT) AS planned_min,
       CAST(SUM(units_produced) AS BIGINT) AS total_units,
       CAST(SUM(good_units) AS BIGINT) AS good_units,
       MAX(ideal_cycle_time_sec) AS ideal,
       CAST(COUNT(CASE WHEN status = 'DOWN' THEN 1 END) AS BIGINT) AS down_min
FROM readings
WHERE "timestamp" IS NOT NULL
GROUP BY machine_id, plant_id, CAST("timestamp" AS DATE)
"""

_A = "CAST(running_min AS DOUBLE) / NULLIF(CAST(planned_min AS DOUBLE), 0)"
_P = "(ideal * CAST(total_units AS DOUBLE)) / NULLIF(CAST(running_min * 60 AS DOUBLE), 0)"
_Q = "CAST(good_units AS DOUBLE) / NULLIF(CAST(total_units AS DOUBLE), 0)"


def _ratios_sql(days_sql: str) -> str:
    return f"""
SELECT *, {rnd_sql("a", 4)} AS availability, {rnd_sql("p", 4)} AS performance,
       {rnd_sql("q", 4)} AS quality, {rnd_sql("a * p * q", 4)} AS oee
FROM (SELECT *, {_A} AS a, {_P} AS p, {_Q} AS q FROM ({days_sql}) AS d) AS r
"""


OEE_DAILY_SQL = f"""
SELECT machine_id, day, CAST(SUM(running_min) AS BIGINT) AS running_min,
       CAST(SUM(planned_min) AS BIGINT) AS planned_min, CAST(SUM(total_units) AS BIGINT) AS total_units,
       CAST(SUM(good_units) AS BIGINT) AS good_units, MAX(ideal) AS ideal, CAST(SUM(down_min) AS BIGINT) AS down_min
FROM ({MACHINE_DAYS_SQL}) AS g GROUP BY machine_id, day
"""

OEE_DAILY_RATIOS_SQL = _ratios_sql(OEE_DAILY_SQL)

OEE_DAILY_RESULT_SQL = f"""
SELECT machine_id, day, running_min, planned_min, total_units, good_units, availability, performance, quality, oee
FROM ({OEE_DAILY_RATIOS_SQL}) AS o
"""

HOURLY_SQL = """
SELECT machine_id, strftime("timestamp", '%Y-%m-%d %H:00') AS hour,
       CAST(SUM(CASE WHEN status = 'RUNNING' THEN 1 END) AS BIGINT) AS running_min,
       CAST(SUM(units_produced) AS BIGINT) AS units,
       MAX(ideal_cycle_time_sec) AS ideal_cycle_sec
FROM readings WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING SUM(units_produced) > 0
"""

_ACTUAL = "CAST(running_min * 60 AS DOUBLE) / NULLIF(CAST(units AS DOUBLE), 0)"

CYCLE_TIME_HOURLY_SQL = f"""
SELECT machine_id, hour, units, ideal_cycle_sec,
       {rnd_sql(_ACTUAL, 2)} AS actual_cycle_sec,
       {rnd_sql(f"({_ACTUAL}) - ideal_cycle_sec", 2)} AS cycle_loss_sec
FROM ({HOURLY_SQL}) AS h
"""

CYCLE_LOSS_BY_MACHINE_SQL = f"""
SELECT machine_id, COUNT(*) AS hours, CAST(SUM(units) AS BIGINT) AS units,
       COUNT(CASE WHEN ({_ACTUAL}) > ideal_cycle_sec THEN 1 END) AS slow_hours,
       SUM(CASE WHEN running_min IS NOT NULL AND ideal_cycle_sec IS NOT NULL
                THEN CAST(running_min * 60 AS DOUBLE) - ideal_cycle_sec * CAST(units AS DOUBLE) END) AS lost_sec
FROM ({HOURLY_SQL}) AS h GROUP BY machine_id
"""

_PLANT_RATIOS_SQL = _ratios_sql(MACHINE_DAYS_SQL)

PLANT_OEE_DAILY_SQL = f"""
SELECT plant_id, day, COUNT(*) AS machines,
       {mean_of_rounded_sql("availability")} AS avg_availability,
       {mean_of_rounded_sql("oee")} AS avg_oee,
       CAST(COALESCE(SUM(total_units), 0) AS BIGINT) AS total_units
FROM ({_PLANT_RATIOS_SQL}) AS m GROUP BY plant_id, day
"""

PLANT_KPIS_BY_PLANT_SQL = f"""
SELECT plant_id, COUNT(DISTINCT machine_id) AS machines,
       {mean_of_rounded_sql("oee")} AS plant_oee,
       {mean_of_rounded_sql("availability")} AS plant_availability,
       CAST(SUM(down_min) AS BIGINT) AS downtime_min,
       CAST(COALESCE(SUM(total_units), 0) AS BIGINT) AS total_units
FROM ({_PLANT_RATIOS_SQL}) AS m GROUP BY plant_id
"""

OEE_TREND_SQL = f"""
SELECT machine_id, day, oee * 100.0 AS oee_pct, CAST(85.0 AS DOUBLE) AS target_pct FROM ({OEE_DAILY_RESULT_SQL}) AS o
"""

OEE_COMPONENTS_SQL = f"""
SELECT machine_id,
       100.0 * {mean_of_rounded_sql("availability")} AS availability_pct,
       100.0 * {mean_of_rounded_sql("performance")} AS performance_pct,
       100.0 * {mean_of_rounded_sql("quality")} AS quality_pct
FROM ({OEE_DAILY_RESULT_SQL}) AS o GROUP BY machine_id
"""

MACHINE_OEE_SUMMARY_SQL = f"""
SELECT machine_id, {rnd_sql("ma", 3)} AS availability, {rnd_sql("mp", 3)} AS performance,
       {rnd_sql("mq", 3)} AS quality, {rnd_sql("mo", 3)} AS oee
FROM (SELECT machine_id, {mean_of_rounded_sql("availability")} AS ma, {mean_of_rounded_sql("performance")} AS mp,
             {mean_of_rounded_sql("quality")} AS mq, {mean_of_rounded_sql("oee")} AS mo
      FROM ({OEE_DAILY_RESULT_SQL}) AS o GROUP BY machine_id) AS s
"""

OEE_BELOW_TARGET_SQL = f"""
SELECT machine_id, COUNT(*) AS days, COUNT(oee) AS days_rated,
       COUNT(CASE WHEN oee < 0.85 THEN 1 END) AS days_below,
       CAST(COUNT(CASE WHEN oee < 0.85 THEN 1 END) AS DOUBLE) / NULLIF(CAST(COUNT(oee) AS DOUBLE), 0) AS share_below
FROM ({OEE_DAILY_RESULT_SQL}) AS o GROUP BY machine_id
"""

WORST_OEE_DAYS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY oee, day, machine_id) AS INTEGER) AS rank, machine_id, day, oee
FROM ({OEE_DAILY_RESULT_SQL}) AS o WHERE oee IS NOT NULL
ORDER BY oee, day, machine_id LIMIT 10
"""

OEE_TARGET_STREAKS_SQL = f"""
SELECT machine_id, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days, MIN(oee) AS min_oee
FROM (SELECT machine_id, day, oee,
             day - CAST(ROW_NUMBER() OVER (PARTITION BY machine_id ORDER BY day) AS INTEGER) AS run
      FROM ({OEE_DAILY_RESULT_SQL}) AS o WHERE oee < 0.85) AS b
GROUP BY machine_id, run
"""
