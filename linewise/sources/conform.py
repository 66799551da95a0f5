"""Conform landed readings to the fact schema, and quarantine what cannot load.

A reading loads when its timestamp, machine and status are all present.
Values are not trimmed, case-folded or corrected: odd spellings and unknown
machines are the analytics' business, not the loader's. NaN sensor values
become NULL so that comparisons with limits behave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import day_of, nan_to_null
from linewise.schema import READINGS_COLUMNS, SENSORS


def _complete(df: DataFrame):
    return F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull() & F.col("status").isNotNull()


def timed_readings(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp: the input of every time-bucketed analytic."""
    return readings.where(F.col("timestamp").isNotNull())


def loaded_readings(readings: DataFrame) -> DataFrame:
    """Readings that load: timestamp, machine and status all present, NaN as NULL."""
    cols = [nan_to_null(c).alias(c) if c in SENSORS else F.col(c) for c in READINGS_COLUMNS]
    return readings.where(_complete(readings)).select(*cols)


def conform_readings(readings: DataFrame) -> DataFrame:
    """Loaded readings plus their calendar ``day``; repeated rows are kept."""
    return loaded_readings(readings).withColumn("day", day_of("timestamp"))


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Whole rows the load rejects, with the first failing check as ``reason``.

    Rows without a machine or status still carry minutes, units and breaks
    between runs, so analytics over stored data read them back from here.
    """
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("machine_id").isNull(), F.lit("null_machine_id"))
        .when(F.col("status").isNull(), F.lit("null_status"))
    )
    return readings.where(~_complete(readings)).select(*READINGS_COLUMNS, reason.alias("reason"))


def quarantine_readings(readings: DataFrame) -> DataFrame:
    """Rows the load rejects, with the first failing check as ``reason``."""
    return rejected_readings(readings).select("msg_id", "timestamp", "machine_id", "status", "received_at", "reason")


# Reference SQL, over a view named ``readings``.

_COMPLETE_SQL = '"timestamp" IS NOT NULL AND machine_id IS NOT NULL AND status IS NOT NULL'

_LOADED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in SENSORS else f'"{c}"' for c in READINGS_COLUMNS
)

LOADED_READINGS_SQL = f"SELECT {_LOADED_COLUMNS_SQL} FROM readings WHERE {_COMPLETE_SQL}"

CONFORM_READINGS_SQL = f'SELECT *, CAST("timestamp" AS DATE) AS day FROM ({LOADED_READINGS_SQL}) AS l'

QUARANTINE_READINGS_SQL = f"""
SELECT msg_id, "timestamp", machine_id, status, received_at,
       CASE WHEN "timestamp" IS NULL THEN 'null_timestamp'
            WHEN machine_id IS NULL THEN 'null_machine_id'
            ELSE 'null_status' END AS reason
FROM readings WHERE NOT ({_COMPLETE_SQL})
"""
