"""Where a machine's planned time and its energy went, per day.

Both are one partial aggregate over the readings they need; nothing is
rounded, so parts add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import day_of, nan_to_null, ratio
from linewise.schema import DOWN, RUNNING
from linewise.sources import timed_readings


def oee_losses(readings: DataFrame) -> DataFrame:
    """Planned minutes of every machine and day, split into six losses and productive time.

    Running time is worth ``ideal`` seconds a unit: what good units took is
    productive, defective units are quality loss, and the rest was slow. The
    parts add up to ``planned_min`` unless units or the ideal cycle are unknown.
    """
    status = F.col("status")
    known = F.coalesce(status.isin(RUNNING, DOWN, "SETUP", "IDLE"), F.lit(False))
    days = (
        timed_readings(readings)
        .where("planned = 1")
        .groupBy("machine_id", day_of("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("planned_min"),
            F.count_if(status == DOWN).alias("down_min"),
            F.count_if(status == "SETUP").alias("setup_min"),
            F.count_if(status == "IDLE").alias("idle_min"),
            F.count_if(~known).alias("other_min"),
            F.count_if(status == RUNNING).alias("running"),
            F.max("ideal_cycle_time_sec").alias("ideal"),
            F.sum("units_produced").alias("units"),
            F.sum("good_units").alias("good"),
        )
    )
    minutes_of = F.col("ideal") / 60
    return days.select(
        "machine_id",
        "day",
        "planned_min",
        "down_min",
        "setup_min",
        "idle_min",
        "other_min",
        (F.col("running") - minutes_of * F.col("units")).alias("speed_loss_min"),
        (minutes_of * (F.col("units") - F.col("good"))).alias("quality_loss_min"),
        (minutes_of * F.col("good")).alias("productive_min"),
    )


def energy_daily(readings: DataFrame) -> DataFrame:
    """Energy of every machine and day, the part used while not running, and energy per good unit."""
    energy = nan_to_null("energy")
    running = F.coalesce(F.col("status") == RUNNING, F.lit(False))
    days = (
        timed_readings(readings)
        .groupBy("machine_id", day_of("timestamp").alias("day"))
        .agg(
            F.sum(energy).alias("energy_kwh"),
            F.sum(F.when(~running, energy)).alias("standby_kwh"),
            F.sum("good_units").alias("good_units"),
        )
    )
    return days.withColumn("kwh_per_good_unit", ratio("energy_kwh", "good_units"))


# Reference SQL, over a view named ``readings``.

OEE_LOSSES_SQL = """
WITH d AS (SELECT machine_id, CAST("timestamp" AS DATE) AS day, COUNT(*) AS planned_min,
                  COUNT(*) FILTER (status = 'DOWN') AS down_min, COUNT(*) FILTER (status = 'SETUP') AS setup_min,
                  COUNT(*) FILTER (status = 'IDLE') AS idle_min, COUNT(*) FILTER (status = 'RUNNING') AS running,
                  MAX(ideal_cycle_time_sec) AS ideal, SUM(units_produced) AS units, SUM(good_units) AS good
           FROM readings WHERE planned = 1 AND "timestamp" IS NOT NULL GROUP BY ALL)
SELECT machine_id, day, planned_min, down_min, setup_min, idle_min,
       planned_min - down_min - setup_min - idle_min - running AS other_min,
       running - ideal * units / 60 AS speed_loss_min, ideal * (units - good) / 60 AS quality_loss_min,
       ideal * good / 60 AS productive_min FROM d
"""

ENERGY_DAILY_SQL = """
WITH r AS (SELECT machine_id, CAST("timestamp" AS DATE) AS day, status, good_units,
                  CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy
           FROM readings WHERE "timestamp" IS NOT NULL)
SELECT machine_id, day, SUM(energy) AS energy_kwh, SUM(energy) FILTER (status IS DISTINCT FROM 'RUNNING') AS standby_kwh,
       CAST(SUM(good_units) AS BIGINT) AS good_units, SUM(energy) / NULLIF(SUM(good_units), 0) AS kwh_per_good_unit
FROM r GROUP BY ALL
"""
