"""Run rules of control charts: patterns of values around the centre line.

Each rule asks how many of a sensor's last values lie beyond a line on one
side of the centre:

====  ===========================  ===============
rule  values                       line
====  ===========================  ===============
1     this one                     3 sigma
2     this one and 1 of 2 before   2 sigma
3     this one and 3 of 4 before   1 sigma
4     this one and all 7 before    the centre
====  ===========================  ===============

The values of a machine's sensors are numbered in order of time, side by side,
and cut into blocks of ``BLOCK`` numbers, each with the few values before it, so
that no task needs a whole series. Runs that meet at block edges are joined last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import day_of, nan_to_null
from linewise.operators.joins import small_side
from linewise.operators.spc import moments, running_readings
from linewise.schema import SENSORS
from linewise.session import materialize

#: Rule: values looked at, values needed beyond the line, and the line in sigmas.
RULES = {1: (1, 1, 3), 2: (3, 2, 2), 3: (5, 4, 1), 4: (8, 8, 0)}
LOOK_BACK = max(n for n, _, _ in RULES.values()) - 1
#: A value must pass a line by more than this.
MARGIN = 1e-6
BLOCK = 100_000
#: Values that one task sorts, about.
TASK_VALUES = 1_500_000

SERIES = ("machine_id", "sensor")
RUN = (*SERIES, "rule", "side")


def _passed_lines(values: DataFrame) -> DataFrame:
    """Each sensor's value as the number of lines it lies beyond, negative below the centre."""
    stats = small_side(values.groupBy("machine_id").agg(*[F.struct(*moments(F.col(s))).alias(f"_{s}") for s in SENSORS]))

    def passed(s: str) -> Column:
        away = F.col(s) - F.col(f"_{s}.mean")
        lines = sum((F.abs(away) > F.lit(float(k)) * F.col(f"_{s}.sigma") + F.lit(MARGIN)).cast("int") for _, _, k in RULES.values())
        return (F.signum(away).cast("int") * lines).cast("tinyint").alias(s)

    return values.join(stats, "machine_id").select("machine_id", "timestamp", "msg_id", *map(passed, SENSORS))


def _numbered(values: DataFrame) -> DataFrame:
    """Values by block, with their number ``pos`` in the series of their sensor.

    Copies are counted first and written out within their block, so a flood of
    them is spread. Each block also holds the ``LOOK_BACK`` values before it.
    """
    day = day_of("timestamp").alias("day")
    days = values.groupBy("machine_id", day).agg(*[F.count(s).alias(f"n_{s}") for s in SENSORS])
    earlier = Window.partitionBy("machine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(f"n_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in SENSORS]
    days = materialize(days.select("machine_id", "day", sum(F.col(f"n_{s}") for s in SENSORS).alias("n"), *before))
    tasks = (days.agg(F.sum("n")).first()[0] or 0) // TASK_VALUES

    key = ("timestamp", "msg_id", *SENSORS)
    distinct = _passed_lines(values).groupBy("machine_id", day, *key).agg(F.count(F.lit(1)).alias("copies"))
    in_day = Window.partitionBy("machine_id", "day").orderBy(*key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = {f"last_{s}": F.sum(F.when(F.col(s).isNotNull(), F.col("copies")).otherwise(0)).over(in_day) for s in SENSORS}
    placed = distinct.withColumns(last).join(days, ["machine_id", "day"])
    each = [F.struct(F.lit(s).alias("sensor"), F.col(s).alias("passed"), (F.col(f"before_{s}") + F.col(f"last_{s}")).alias("last")) for s in SENSORS]
    long = placed.select("machine_id", "timestamp", "copies", F.inline(F.array(*each))).where("passed IS NOT NULL")

    first, last = F.col("last") - F.col("copies") + 1, F.col("last")
    blocks = F.sequence(F.floor(first / BLOCK), F.floor((last + LOOK_BACK) / BLOCK))
    dealt = long.select(*SERIES, "timestamp", "passed", "last", "copies", F.explode(blocks).alias("block"))
    n = max(tasks, int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    start = F.col("block") * BLOCK
    numbers = F.sequence(F.greatest(first, start - LOOK_BACK), F.least(last, start + BLOCK - 1))
    return dealt.repartition(n, *SERIES, "block").select(*SERIES, "timestamp", "passed", "block", F.explode(numbers).alias("pos"))


def _completed(numbered: DataFrame) -> DataFrame:
    """One row per value, rule and side that it completes."""
    in_order = Window.partitionBy(*SERIES, "block").orderBy("pos")
    done = []
    for rule, (values, least, sigmas) in RULES.items():
        lines = 1 + sigmas
        recent = in_order.rowsBetween(1 - values, 0)
        for side, beyond in (("HIGH", F.col("passed") >= lines), ("LOW", F.col("passed") <= -lines)):
            hit = beyond & (F.count_if(beyond).over(recent) >= least) if values > 1 else beyond
            done.append(F.when(hit, F.struct(F.lit(rule).alias("rule"), F.lit(side).alias("side"))))
    found = numbered.withColumn("done", F.array_compact(F.array(*done))).where(F.col("pos") >= F.col("block") * BLOCK)
    return found.select(*SERIES, "block", "pos", "timestamp", F.inline("done"))


def spc_run_rules(readings: DataFrame) -> DataFrame:
    """One row per longest series of values that complete the same rule on the same side."""
    values = running_readings(readings).select("machine_id", "timestamp", "msg_id", *[nan_to_null(s).alias(s) for s in SENSORS])
    hits = _completed(_numbered(values))
    in_block = Window.partitionBy(*RUN, "block").orderBy("pos")
    spans = [
        F.min("first_pos").alias("first_pos"),
        F.max("last_pos").alias("last_pos"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    one = [F.col("pos").alias("first_pos"), F.col("pos").alias("last_pos")]
    times = [F.col("timestamp").alias("first_time"), F.col("timestamp").alias("last_time")]
    pieces = materialize(
        hits.select(*RUN, "block", *one, *times, (F.col("pos") - F.row_number().over(in_block)).alias("run"))
        .groupBy(*RUN, "block", "run")
        .agg(*spans)
        .drop("block", "run")
    )
    at_edge = (F.col("first_pos") % BLOCK == 0) | (F.col("last_pos") % BLOCK == BLOCK - 1)
    # At most two pieces per block touch its edges.
    by_place = Window.partitionBy(*RUN).orderBy("first_pos")
    new = F.when(F.lag("last_pos").over(by_place) == F.col("first_pos") - 1, 0).otherwise(1)
    joined = (
        pieces.where(at_edge)
        .withColumn("new", new)
        .withColumn("run", F.sum("new").over(by_place))
        .groupBy(*RUN, "run")
        .agg(*spans)
        .drop("run")
    )
    runs = pieces.where(~at_edge).unionByName(joined)
    return runs.select(*RUN, "first_time", "last_time", (F.col("last_pos") - F.col("first_pos") + 1).alias("points"))


# Reference SQL, over a view named ``readings``.

_VALUES_SQL = " UNION ALL ".join(
    f"SELECT machine_id, '{s}' AS sensor, \"timestamp\" AS ts, msg_id, {s} AS v FROM readings"
    f" WHERE status = 'RUNNING' AND \"timestamp\" IS NOT NULL AND {s} IS NOT NULL AND NOT isnan({s})"
    for s in SENSORS
)

_HITS_SQL = " UNION ALL ".join(
    f"SELECT machine_id, sensor, ts, pos, {rule} AS rule, '{side}' AS side FROM"
    f" (SELECT *, {sign} * (v - mean) > {k} * sigma + {MARGIN} AS b, COUNT(*) FILTER ({sign} * (v - mean) > {k} * sigma + {MARGIN})"
    f" OVER (PARTITION BY machine_id, sensor ORDER BY pos ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS c FROM p)"
    f" WHERE b AND c >= {least}"
    for rule, (n, least, k) in RULES.items()
    for side, sign in (("HIGH", 1), ("LOW", -1))
)

SPC_RUN_RULES_SQL = f"""
WITH v AS ({_VALUES_SQL}),
m AS (SELECT machine_id, sensor, CASE WHEN MIN(v) = MAX(v) THEN MIN(v) ELSE AVG(v) END AS mean,
             CASE WHEN MIN(v) = MAX(v) THEN 0 ELSE STDDEV_POP(v) END AS sigma FROM v GROUP BY ALL),
p AS (SELECT v.*, mean, sigma, ROW_NUMBER() OVER (PARTITION BY v.machine_id, v.sensor ORDER BY ts, msg_id) AS pos
      FROM v JOIN m ON v.machine_id = m.machine_id AND v.sensor = m.sensor),
h AS ({_HITS_SQL}),
g AS (SELECT *, pos - ROW_NUMBER() OVER (PARTITION BY machine_id, sensor, rule, side ORDER BY pos) AS run FROM h)
SELECT machine_id, sensor, rule, side, MIN(ts) AS first_time, MAX(ts) AS last_time, COUNT(*) AS points
FROM g GROUP BY machine_id, sensor, rule, side, run
"""
