"""The clean fact table: one row per registered machine and minute.

Codes are compared in upper case without outer spaces. Rows that name no
machine of the master, or more than one, and rows without a time or a known
status go to quarantine with the reason. Of several readings of a machine's
minute the latest arrival is kept whole.

Every run stores a new version of the table, its quarantine and its counts,
and logs it once all three are complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import nan_to_null, planned_by_calendar
from linewise.operators.joins import bounded_broadcast
from linewise.plans.merge import latest_per_key
from linewise.schema import READINGS_COLUMNS, SENSORS
from linewise.session import commit_version, latest_version, new_version

STATUSES = ("RUNNING", "IDLE", "DOWN", "SETUP")
CLEAN_COLUMNS = ("machine_id", "timestamp", "msg_id", "plant_id", "status", *SENSORS, "units_produced", "good_units",
                 "defective_units", "planned", "ideal_cycle_time_sec")


def _clean(code: str) -> Column:
    return F.upper(F.trim(F.col(code)))


def checked_readings(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Every reading with its machine of the master as ``master`` and the ``reason`` to reject it, if any."""
    known = machines.groupBy(_clean("machine_id").alias("code")).agg(
        F.count(F.lit(1)).alias("n"),
        F.struct(*[F.max(c).alias(c) for c in ("machine_id", "plant_id", "ideal_cycle_time_sec")]).alias("master"),
    )
    reason = (
        F.when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("n").isNull(), "unknown_machine")
        .when(F.col("n") > 1, "ambiguous_machine")
        .when(~F.coalesce(_clean("status").isin(*STATUSES), F.lit(False)), "unknown_status")
    )
    joined = readings.withColumn("code", _clean("machine_id")).join(bounded_broadcast(known), "code", "left")
    return joined.select(*READINGS_COLUMNS, "master", reason.alias("reason"))


def clean_rows(checked: DataFrame) -> DataFrame:
    """The valid readings with codes, minutes and flags put right, one per machine and minute."""
    put_right = {
        "machine_id": F.col("master.machine_id"),
        "plant_id": F.col("master.plant_id"),
        "ideal_cycle_time_sec": F.coalesce("master.ideal_cycle_time_sec", "ideal_cycle_time_sec"),
        "timestamp": F.date_trunc("minute", "timestamp").cast("timestamp_ntz"),
        "status": _clean("status"),
        "planned": planned_by_calendar("timestamp"),
        **{s: nan_to_null(s) for s in SENSORS},
    }
    valid = checked.where("reason IS NULL").select(*[put_right.get(c, F.col(c)).alias(c) for c in READINGS_COLUMNS])
    return latest_per_key(valid).select(*CLEAN_COLUMNS)


def store_clean_readings(spark: SparkSession, readings: DataFrame, machines: DataFrame, root: str) -> DataFrame:
    """Store the clean table, the quarantine and their counts as the newest version below ``root``; give the table."""
    checked = checked_readings(readings, machines)
    version, folder = new_version(root)
    clean_rows(checked).withColumn("day", F.to_date("timestamp")).write.partitionBy("day").parquet(f"{folder}/readings")
    checked.where("reason IS NOT NULL").drop("master").write.parquet(f"{folder}/quarantine")
    kept, rejected = (spark.read.parquet(f"{folder}/{part}").count() for part in ("readings", "quarantine"))
    counts = [(kept, readings.count() - kept - rejected, rejected)]
    spark.createDataFrame(counts, "kept long, superseded long, quarantined long").write.parquet(f"{folder}/counts")
    commit_version(spark, root, version)
    return read_clean(spark, root)


def read_clean(spark: SparkSession, root: str, part: str = "readings") -> DataFrame:
    """The newest complete clean table, or its ``quarantine`` or ``counts``."""
    stored = spark.read.parquet(f"{latest_version(spark, root)}/{part}")
    return stored.select(*CLEAN_COLUMNS) if part == "readings" else stored


# Reference SQL, over views named ``readings`` and ``machines``.

_SENSORS_SQL = ", ".join(f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}" for s in SENSORS)

CLEAN_READINGS_SQL = f"""
WITH m AS (SELECT upper(trim(machine_id)) AS code, any_value(machine_id) AS machine_id, any_value(plant_id) AS plant_id,
                  any_value(ideal_cycle_time_sec) AS ideal FROM machines GROUP BY 1 HAVING COUNT(*) = 1),
v AS (SELECT r.* REPLACE (date_trunc('minute', r."timestamp") AS "timestamp", m.machine_id AS machine_id, m.plant_id AS plant_id,
                          upper(trim(r.status)) AS status, COALESCE(m.ideal, r.ideal_cycle_time_sec) AS ideal_cycle_time_sec,
                          CASE WHEN hour(r."timestamp") BETWEEN 6 AND 21 THEN 1 ELSE 0 END AS planned)
      FROM readings r JOIN m ON upper(trim(r.machine_id)) = m.code
      WHERE r."timestamp" IS NOT NULL AND upper(trim(r.status)) IN {STATUSES}),
k AS (SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY machine_id, "timestamp" ORDER BY received_at DESC, msg_id DESC) = 1)
SELECT machine_id, "timestamp", msg_id, plant_id, status, {_SENSORS_SQL}, units_produced, good_units, defective_units, planned,
       ideal_cycle_time_sec FROM k
"""
