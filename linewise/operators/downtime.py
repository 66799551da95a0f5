"""Stoppages: runs of consecutive DOWN readings, their summaries and Pareto.

A stoppage is a maximal run of a machine's rows, in (timestamp, msg_id)
order, whose status is exactly ``DOWN``. Any other status (NULL, ``SETUP``,
``down``) ends it; missing minutes, midnight and shift end do not. Its
length is its number of rows. Runs are found chunk by chunk and stitched
across days (see ``linewise.operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import ratio, rnd
from linewise.functions.rounding import rnd_sql
from linewise.operators.sequence import runs_of, running_totals
from linewise.schema import DOWN
from linewise.sources import timed_readings


def downtime_events(readings: DataFrame) -> DataFrame:
    """One row per stoppage: machine, first and last minute, and length."""
    runs = runs_of(timed_readings(readings), F.col("status") == DOWN)
    return runs.select("machine_id", "start_time", "end_time", F.col("rows").alias("duration_min"))


def downtime_summary(events: DataFrame) -> DataFrame:
    """Per machine with a stoppage: count, total, mean (1 decimal) and longest."""
    g = events.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("stoppages"),
        F.sum("duration_min").alias("total_downtime_min"),
        F.max("duration_min").alias("longest_stoppage_min"),
    )
    return g.select(
        "machine_id",
        "stoppages",
        "total_downtime_min",
        rnd(ratio("total_downtime_min", "stoppages"), 1).alias("avg_stoppage_min"),
        "longest_stoppage_min",
    )


def downtime_pareto(summary: DataFrame) -> DataFrame:
    """Machines by lost minutes, largest first, with the cumulative share in percent.

    Ties are ranked by machine_id, so equal totals still get distinct ranks
    and cumulative values; the last row is 100.
    """
    base = summary.select("machine_id", "total_downtime_min", F.lit(1).cast("long").alias("_one"))
    order = [F.col("total_downtime_min").desc(), F.col("machine_id").asc()]
    ranked = running_totals(base, order, ["_one", "total_downtime_min"])
    cumulative = F.col("total_downtime_min_before") + F.col("total_downtime_min")
    return ranked.select(
        "machine_id",
        "total_downtime_min",
        (F.col("_one_before") + 1).cast("int").alias("rank"),
        (F.lit(100.0) * cumulative.cast("double") / F.col("total_downtime_min_total").cast("double")).alias(
            "cumulative_pct"
        ),
    )


def mtbf_mttr(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Per machine: mean running minutes between stoppages and mean minutes to repair.

    running_min counts rows with status exactly RUNNING; a machine without a
    stoppage keeps its row with NULL means.
    """
    minutes = timed_readings(readings).groupBy("machine_id").agg(
        F.count(F.when(F.col("status") == "RUNNING", 1)).alias("running_min")
    )
    stops = events.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("stoppages"), F.sum("duration_min").alias("downtime_min")
    )
    joined = minutes.join(stops, "machine_id", "left")
    return joined.select(
        "machine_id",
        "running_min",
        F.coalesce("stoppages", F.lit(0)).cast("long").alias("stoppages"),
        F.coalesce("downtime_min", F.lit(0)).cast("long").alias("downtime_min"),
        ratio("running_min", "stoppages").alias("mtbf_min"),
        ratio("downtime_min", "stoppages").alias("mttr_min"),
    )


def downtime_daily(events: DataFrame) -> DataFrame:
    """Stoppages per machine and the day each one started."""
    return events.groupBy("machine_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("stoppages"),
        F.sum("duration_min").alias("downtime_min"),
        F.max("duration_min").alias("longest_min"),
    )


def longest_stoppages(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest stoppages of the fleet, ties by start then machine."""
    order = [F.col("duration_min").desc(), F.col("start_time").asc(), F.col("machine_id").asc()]
    top = events.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "machine_id",
        "start_time",
        "end_time",
        "duration_min",
    )


# Reference SQL, over a view named ``readings``: one window over each machine's history.
# Runs are numbered by the count of breaking rows so far, which copies (equal rows) never change.

DOWNTIME_EVENTS_SQL = """
SELECT machine_id, MIN("timestamp") AS start_time, MAX("timestamp") AS end_time, COUNT(*) AS duration_min
FROM (SELECT machine_id, "timestamp", status,
             SUM(CASE WHEN status IS NOT DISTINCT FROM 'DOWN' THEN 0 ELSE 1 END)
                 OVER (PARTITION BY machine_id ORDER BY "timestamp", msg_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM readings WHERE "timestamp" IS NOT NULL) AS f
WHERE status = 'DOWN'
GROUP BY machine_id, grp
"""

DOWNTIME_SUMMARY_SQL = f"""
SELECT machine_id, COUNT(*) AS stoppages, CAST(SUM(duration_min) AS BIGINT) AS total_downtime_min,
       {rnd_sql("CAST(SUM(duration_min) AS DOUBLE) / COUNT(*)", 1)} AS avg_stoppage_min,
       MAX(duration_min) AS longest_stoppage_min
FROM ({DOWNTIME_EVENTS_SQL}) AS e GROUP BY machine_id
"""

DOWNTIME_PARETO_SQL = f"""
SELECT machine_id, total_downtime_min,
       CAST(ROW_NUMBER() OVER (ORDER BY total_downtime_min DESC, machine_id) AS INTEGER) AS rank,
       100.0 * CAST(SUM(total_downtime_min) OVER (ORDER BY total_downtime_min DESC, machine_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
             / CAST(SUM(total_downtime_min) OVER () AS DOUBLE) AS cumulative_pct
FROM ({DOWNTIME_SUMMARY_SQL}) AS s
"""

DOWNTIME_DAILY_SQL = f"""
SELECT machine_id, CAST(start_time AS DATE) AS day, COUNT(*) AS stoppages,
       CAST(SUM(duration_min) AS BIGINT) AS downtime_min, MAX(duration_min) AS longest_min
FROM ({DOWNTIME_EVENTS_SQL}) AS e GROUP BY 1, 2
"""

LONGEST_STOPPAGES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY duration_min DESC, start_time, machine_id) AS INTEGER) AS rank,
       machine_id, start_time, end_time, duration_min
FROM ({DOWNTIME_EVENTS_SQL}) AS e
ORDER BY duration_min DESC, start_time, machine_id LIMIT 10
"""

MTBF_MTTR_SQL = f"""
SELECT m.machine_id, m.running_min, COALESCE(s.stoppages, 0) AS stoppages, COALESCE(s.downtime_min, 0) AS downtime_min,
       CAST(m.running_min AS DOUBLE) / NULLIF(CAST(s.stoppages AS DOUBLE), 0) AS mtbf_min,
       CAST(s.downtime_min AS DOUBLE) / NULLIF(CAST(s.stoppages AS DOUBLE), 0) AS mttr_min
FROM (SELECT machine_id, COUNT(CASE WHEN status = 'RUNNING' THEN 1 END) AS running_min
      FROM readings WHERE "timestamp" IS NOT NULL GROUP BY machine_id) AS m
LEFT JOIN (SELECT machine_id, COUNT(*) AS stoppages, CAST(SUM(duration_min) AS BIGINT) AS downtime_min
           FROM ({DOWNTIME_EVENTS_SQL}) AS e GROUP BY machine_id) AS s ON s.machine_id = m.machine_id
"""
