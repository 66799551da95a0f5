"""Date and machine dimensions of the report model, and joins to them.

Dimension tables are small, but their size is still checked before a
broadcast (``linewise.operators.joins``); above the bound the joins shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import day_label, day_of, weekday_label
from linewise.operators.joins import bounded_broadcast
from linewise.sources import timed_readings


def machine_dim(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Every machine code seen in the readings, with master attributes when registered."""
    seen = timed_readings(readings).select("machine_id").distinct()
    master = machines.select(
        "machine_id", "plant_id", "machine_type", "ideal_cycle_time_sec", F.lit(True).alias("_registered")
    )
    joined = seen.join(bounded_broadcast(master), "machine_id", "left")
    return joined.select(
        "machine_id",
        F.coalesce("_registered", F.lit(False)).alias("registered"),
        "plant_id",
        "machine_type",
        "ideal_cycle_time_sec",
    )


def date_dim(readings: DataFrame) -> DataFrame:
    """Every date from the first to the last reading, with 'Jun 01' and 'Mon' labels."""
    span = timed_readings(readings).agg(
        F.to_date(F.min("timestamp")).alias("_lo"), F.to_date(F.max("timestamp")).alias("_hi")
    )
    dates = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return dates.select("date", day_label("date").alias("day_label"), weekday_label("date").alias("weekday"))


def star_join(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Readings linked to the date and machine dimensions, one row per reading.

    The date dimension holds every reading's day, and its weekday follows from
    the day alone, so no join is needed for it.
    """
    day = day_of("timestamp")
    facts = timed_readings(readings).select(
        "msg_id", "machine_id", "timestamp", "status", day.alias("day"), weekday_label(day).alias("weekday")
    )
    master = machines.select("machine_id", "machine_type", F.col("plant_id").alias("master_plant_id"))
    joined = facts.join(bounded_broadcast(master), "machine_id", "left")
    return joined.select(
        "msg_id", "machine_id", "timestamp", "status", "day", "weekday", "machine_type", "master_plant_id"
    )


def machine_enrich(readings: DataFrame, machines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings of registered machines with the master's ideal cycle time.

    Returns the enriched readings and the side report of unknown machine
    codes with their row counts.
    """
    facts = timed_readings(readings)
    master = bounded_broadcast(
        machines.select("machine_id", F.col("ideal_cycle_time_sec").alias("master_ideal_cycle_sec"))
    )
    enriched = facts.join(master, "machine_id", "inner").select(
        "msg_id",
        "machine_id",
        "timestamp",
        "plant_id",
        "master_ideal_cycle_sec",
        F.col("ideal_cycle_time_sec").alias("landed_ideal_cycle_sec"),
    )
    unknown = (
        facts.join(master.select("machine_id"), "machine_id", "left_anti")
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return enriched, unknown


# Reference SQL, over views named ``readings`` and ``machines``.

MACHINE_DIM_SQL = """
SELECT s.machine_id, m.machine_id IS NOT NULL AS registered, m.plant_id, m.machine_type, m.ideal_cycle_time_sec
FROM (SELECT DISTINCT machine_id FROM readings WHERE "timestamp" IS NOT NULL) AS s
LEFT JOIN machines m ON s.machine_id = m.machine_id
"""

DATE_DIM_SQL = """
SELECT CAST(d AS DATE) AS date, strftime(d, '%b %d') AS day_label, strftime(d, '%a') AS weekday
FROM (SELECT UNNEST(generate_series(CAST(MIN("timestamp") AS DATE), CAST(MAX("timestamp") AS DATE), INTERVAL 1 DAY)) AS d
      FROM readings WHERE "timestamp" IS NOT NULL) AS s
"""

STAR_JOIN_SQL = """
SELECT r.msg_id, r.machine_id, r."timestamp", r.status, CAST(r."timestamp" AS DATE) AS day,
       strftime(r."timestamp", '%a') AS weekday, m.machine_type, m.plant_id AS master_plant_id
FROM readings r LEFT JOIN machines m ON r.machine_id = m.machine_id
WHERE r."timestamp" IS NOT NULL
"""

MACHINE_ENRICH_SQL = """
SELECT r.msg_id, r.machine_id, r."timestamp", r.plant_id, m.ideal_cycle_time_sec AS master_ideal_cycle_sec,
       r.ideal_cycle_time_sec AS landed_ideal_cycle_sec
FROM readings r JOIN machines m ON r.machine_id = m.machine_id
WHERE r."timestamp" IS NOT NULL
"""
