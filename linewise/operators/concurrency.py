"""How many machines of a plant are down at the same time.

Every stoppage adds one to its plant's count when it starts and takes one off
when it ends. The count between two changes is the sum of all changes so far.
Sums run per plant and day, and each day starts from the totals of the days
before it, so a large plant is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import day_of
from linewise.operators.downtime import DOWNTIME_EVENTS_SQL
from linewise.operators.joins import bounded_broadcast
from linewise.session import materialize


def _time_down(events: DataFrame) -> DataFrame:
    """``machine_id``, ``down_from`` and ``down_until``: stoppages of a machine that overlap or touch, as one."""
    spans = events.select("machine_id", F.col("start_time").alias("a"), (F.col("end_time") + F.expr("INTERVAL 1 MINUTE")).alias("b"))
    earlier = Window.partitionBy("machine_id").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("machine_id").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("a") > F.max("b").over(earlier), F.lit(True)).cast("int")
    return (
        spans.withColumn("opens", opens)
        .withColumn("nth", F.sum("opens").over(so_far))
        .groupBy("machine_id", "nth")
        .agg(F.min("a").alias("down_from"), F.max("b").alias("down_until"))
        .drop("nth")
    )


def concurrent_stoppages(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Periods in which the same number of a plant's registered machines is down.

    ``events`` are stoppages with their first and last minute; a machine is
    down until the end of the last one. Moments at which as many machines
    recover as stop do not end a period.
    """
    plants = bounded_broadcast(machines.select("machine_id", "plant_id"))
    change = F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("down_from", 1), ("down_until", -1))]))
    changes = materialize(
        _time_down(events.join(plants.select("machine_id"), "machine_id", "left_semi"))
        .join(plants, "machine_id")
        .select("plant_id", change)
        .groupBy("plant_id", "at")
        .agg(F.sum("change").alias("change"))
        .where("change <> 0")
        .withColumn("day", day_of("at"))
    )
    by_day = Window.partitionBy("plant_id").orderBy("day")
    days = (
        changes.groupBy("plant_id", "day")
        .agg(F.sum("change").alias("total"), F.min("at").alias("first"))
        .withColumn("before", F.coalesce(F.sum("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("next_day", F.lead("first").over(by_day))
        .drop("total", "first")
    )
    in_day = Window.partitionBy("plant_id", "day").orderBy("at")
    return (
        changes.join(days, ["plant_id", "day"])
        .select(
            "plant_id",
            F.col("at").alias("period_start"),
            F.coalesce(F.lead("at").over(in_day), F.col("next_day")).alias("period_end"),
            (F.col("before") + F.sum("change").over(in_day)).alias("machines_down"),
        )
        .where("machines_down > 0")
    )


# Reference SQL, over views named ``readings`` and ``machines``.

CONCURRENT_STOPPAGES_SQL = f"""
WITH e AS ({DOWNTIME_EVENTS_SQL}),
s AS (SELECT m.plant_id, machine_id, start_time AS a, end_time + INTERVAL 1 MINUTE AS b FROM e JOIN machines m USING (machine_id)),
p AS (SELECT plant_id, a AS t FROM s UNION SELECT plant_id, b FROM s),
n AS (SELECT p.plant_id, p.t, COUNT(DISTINCT s.machine_id) AS n FROM p
      LEFT JOIN s ON s.plant_id = p.plant_id AND s.a <= p.t AND p.t < s.b GROUP BY ALL),
c AS (SELECT * FROM n QUALIFY n IS DISTINCT FROM LAG(n) OVER (PARTITION BY plant_id ORDER BY t)),
d AS (SELECT plant_id, t AS period_start, LEAD(t) OVER (PARTITION BY plant_id ORDER BY t) AS period_end, n AS machines_down FROM c)
SELECT * FROM d WHERE machines_down > 0
"""
