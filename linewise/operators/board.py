"""The machine board: what every machine is doing now, and since when.

A machine's last reading, by timestamp then message id, gives its status and
sensor values. It has had that status since the first reading after the last
one with another status (NULL is a status of its own).

Both are worked out per machine and clock hour first (``hour_states``), so
that late readings only touch their own hours; ``machine_board`` then joins
the hours, one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import hour_number, nan_to_null
from linewise.schema import SENSORS
from linewise.sources import timed_readings

#: Order of a machine's readings; the status settles a tie of readings that share a message id.
_POSITION = ("timestamp", "msg_id", "status")


def states(readings: DataFrame) -> DataFrame:
    """The board's columns of every timed reading, with its ``hour`` since 1970."""
    values = [nan_to_null(s).alias(s) for s in SENSORS]
    return timed_readings(readings).select("machine_id", hour_number("timestamp").alias("hour"), *_POSITION, "plant_id", *values)


def hour_states(rows: DataFrame) -> DataFrame:
    """Per machine and hour: the ``last`` reading, and since when in that hour its status holds.

    ``steady`` says that the hour has no other status.
    """
    position, in_hour = F.struct(*_POSITION), Window.partitionBy("machine_id", "hour")
    seen = rows.withColumn("last", F.max(F.struct(*_POSITION, "plant_id", *SENSORS)).over(in_hour))
    # The latest reading with another status ends the time before the current one.
    other = ~F.col("status").eqNullSafe(F.col("last.status"))
    return (
        seen.withColumn("cut", F.max(F.when(other, position)).over(in_hour))
        .where(F.col("cut").isNull() | (position > F.col("cut")))
        .groupBy("machine_id", "hour", "last")
        .agg(F.min("timestamp").alias("status_since"), F.max(F.col("cut").isNull()).alias("steady"))
    )


def machine_board(hours: DataFrame) -> DataFrame:
    """One row per machine, from the ``hour_states`` of its readings."""
    machine = Window.partitionBy("machine_id")
    same = F.col("last.status").eqNullSafe(F.col("now.status"))
    known = hours.withColumn("now", F.max(F.struct("hour", "last")).over(machine)["last"])
    changed = known.withColumn("changed", F.max(F.when(~(same & F.col("steady")), F.col("hour"))).over(machine))
    return (
        changed.where(F.col("changed").isNull() | (F.col("hour") > F.col("changed")) | ((F.col("hour") == F.col("changed")) & same))
        .groupBy("machine_id", "now")
        .agg(F.min("status_since").alias("status_since"))
        .select(
            "machine_id",
            "now.plant_id",
            F.col("now.timestamp").alias("last_seen"),
            "now.status",
            "status_since",
            *[f"now.{s}" for s in SENSORS],
        )
    )


# Reference SQL, over a view named ``readings``.

_SENSORS_SQL = ", ".join(f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}" for s in SENSORS)

MACHINE_BOARD_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY machine_id ORDER BY "timestamp", msg_id) AS pos
           FROM readings WHERE "timestamp" IS NOT NULL),
l AS (SELECT * FROM r QUALIFY pos = MAX(pos) OVER (PARTITION BY machine_id)),
cut AS (SELECT l.machine_id, MAX(r.pos) AS pos FROM l JOIN r ON r.machine_id IS NOT DISTINCT FROM l.machine_id
        AND r.status IS DISTINCT FROM l.status GROUP BY l.machine_id),
since AS (SELECT r.machine_id, MIN(r."timestamp") AS status_since FROM r
          LEFT JOIN cut ON cut.machine_id IS NOT DISTINCT FROM r.machine_id
          WHERE r.pos > COALESCE(cut.pos, 0) GROUP BY r.machine_id)
SELECT l.machine_id, l.plant_id, l."timestamp" AS last_seen, l.status, s.status_since, {_SENSORS_SQL}
FROM l JOIN since s ON s.machine_id IS NOT DISTINCT FROM l.machine_id
"""
