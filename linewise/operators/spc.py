"""Statistical process control: three-sigma bands per machine.

The baseline of a machine is every ``RUNNING`` reading of the whole input,
outliers and repeated rows included; NULL and NaN values are skipped. The
band is mean +/- 3 population standard deviations. Points are flagged
against the unrounded band; the limits shown are rounded to 3 decimals.

Statistics are partial aggregates (one row per machine), joined back to the
readings: they are stored and measured first, and broadcast when they are
small. Otherwise the join shuffles, and adaptive execution splits a skewed
machine's partition. Counting queries first collapse
equal (machine, value) pairs with a weight, so the join sees distinct values
rather than rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions import nan_to_null, rnd
from linewise.functions.rounding import rnd_sql
from linewise.operators.joins import bounded_broadcast, small_side
from linewise.operators.sequence import explode_range, positions
from linewise.schema import CHART_STEP, RUNNING, SENSORS, SIGMA_WIDTH
from linewise.session import materialize
from linewise.sources import timed_readings


def running_readings(readings: DataFrame) -> DataFrame:
    """Rows with status exactly RUNNING and a timestamp."""
    return timed_readings(readings).where(F.col("status") == RUNNING)


def moments(v: Column) -> list[Column]:
    """Count, mean and population sigma of ``v``.

    A sensor whose values are all equal has exactly that mean and sigma 0;
    the sum of many equal doubles would be off in its last digits and put
    every value outside its own band.
    """
    steady = F.min(v) == F.max(v)
    return [
        F.count(v).alias("n"),
        F.when(steady, F.min(v)).otherwise(F.avg(v)).alias("mean"),
        F.when(steady, F.lit(0.0)).otherwise(F.stddev_pop(v)).alias("sigma"),
    ]


def _with_band(stats: DataFrame, width: float = SIGMA_WIDTH) -> DataFrame:
    return stats.withColumn("_ucl", F.col("mean") + F.lit(width) * F.col("sigma")).withColumn(
        "_lcl", F.col("mean") - F.lit(width) * F.col("sigma")
    )


def band(values: DataFrame, keys: Sequence[str], value: str = "value", width: float = SIGMA_WIDTH) -> DataFrame:
    """Per ``keys``: n, mean, population sigma and the unrounded band of ``value``."""
    return _with_band(values.groupBy(*keys).agg(*moments(nan_to_null(value))), width)


def _outside(value: str = "value"):
    v = F.col(value)
    return (v > F.col("_ucl")) | (v < F.col("_lcl"))


def spc_limits(readings: DataFrame) -> DataFrame:
    """Temperature control limits per machine with a running reading."""
    stats = band(running_readings(readings), ["machine_id"], "temperature")
    return stats.select(
        "machine_id",
        "n",
        rnd("mean", 3).alias("center_line"),
        "sigma",
        rnd("_ucl", 3).alias("ucl"),
        rnd("_lcl", 3).alias("lcl"),
    )


def _flagged_series(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    running = running_readings(readings).select(
        "machine_id", "timestamp", nan_to_null("temperature").alias("temperature"), *extra
    )
    stats = small_side(band(running, ["machine_id"], "temperature"))
    joined = running.join(stats, "machine_id", "inner")
    flag = F.when(_outside("temperature"), 1).otherwise(0)
    return joined.select(
        "machine_id",
        "timestamp",
        "temperature",
        rnd("mean", 3).alias("center_line"),
        rnd("_ucl", 3).alias("ucl"),
        rnd("_lcl", 3).alias("lcl"),
        flag.alias("out_of_control"),
        *extra,
    )


def spc_temperature(readings: DataFrame) -> DataFrame:
    """Every running reading's temperature with its machine's limits and a 0/1 flag."""
    return _flagged_series(readings)


def spc_alerts(readings: DataFrame) -> DataFrame:
    """One MEDIUM alert per running temperature outside its machine's band."""
    s = _flagged_series(readings).where(F.col("out_of_control") == 1)
    return s.select(
        "timestamp",
        "machine_id",
        F.lit("SPC_OUT_OF_CONTROL").alias("type"),
        F.lit("temperature").alias("sensor"),
        F.col("temperature").alias("value"),
        F.col("lcl").alias("limit_low"),
        F.col("ucl").alias("limit_high"),
        F.lit("MEDIUM").alias("severity"),
    )


def _weighted_values(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct non-NULL values per ``keys`` with their multiplicity ``w``."""
    v = nan_to_null(value)
    return values.where(v.isNotNull()).groupBy(*keys, v.alias("value")).agg(F.count(F.lit(1)).alias("w"))


def spc_violation_count(readings: DataFrame) -> DataFrame:
    """Number of running temperatures outside their machine's band, as one row."""
    running = running_readings(readings)
    stats = small_side(band(running, ["machine_id"], "temperature").select("machine_id", "_ucl", "_lcl"))
    weighted = _weighted_values(running, ["machine_id"], "temperature")
    hits = weighted.join(stats, "machine_id", "inner").where(_outside("value"))
    # A global aggregate returns one row even over no input.
    return hits.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("violations"))


def sensor_values(readings: DataFrame, sensors: Sequence[str] = SENSORS, keep: Sequence[str] = ()) -> DataFrame:
    """Long format: one row per reading and sensor with ``sensor`` and ``value``.

    NULL values are kept; NaN becomes NULL.
    """
    pairs = F.array(*[F.struct(F.lit(s).alias("sensor"), nan_to_null(s).alias("value")) for s in sensors])
    return readings.select(*keep, F.inline(pairs))


def unpivoted(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` and sensor from a table with one struct column per sensor."""
    rows = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("of")) for s in SENSORS])
    return wide.select(*keys, F.inline(rows)).select(*keys, "sensor", "of.*")


def spc_limits_all_sensors(readings: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Three-sigma limits and out-of-control counts for every machine and spec sensor.

    The sensors are aggregated side by side and become rows only afterwards,
    so neither pass multiplies the readings.
    """
    values = running_readings(readings).select("machine_id", *[nan_to_null(s).alias(f"_{s}") for s in SENSORS])
    measured = small_side(values.groupBy("machine_id").agg(*[F.struct(*moments(F.col(f"_{s}"))).alias(s) for s in SENSORS]))

    def hits(s: str) -> Column:
        v, mean, reach = F.col(f"_{s}"), F.col(f"{s}.mean"), F.lit(SIGMA_WIDTH) * F.col(f"{s}.sigma")
        return F.struct(F.count_if((v > mean + reach) | (v < mean - reach)).alias("_hits")).alias(s)

    counts = unpivoted(values.join(measured, "machine_id", "inner").groupBy("machine_id").agg(*map(hits, SENSORS)), ["machine_id"])
    stats = _with_band(unpivoted(measured, ["machine_id"]))
    # spec_limits holds each sensor once and only readings columns match: at most len(SENSORS) rows.
    named = F.broadcast(spec_limits.where(F.col("sensor").isin(*SENSORS)).select("sensor").distinct())
    return stats.join(named, "sensor", "left_semi").join(counts, ["machine_id", "sensor"], "left").select(
        "machine_id",
        "sensor",
        "n",
        rnd("mean", 3).alias("center_line"),
        "sigma",
        rnd("_ucl", 3).alias("ucl"),
        rnd("_lcl", 3).alias("lcl"),
        F.coalesce("_hits", F.lit(0)).cast("long").alias("out_of_control"),
    )


def spc_limits_iterative(readings: DataFrame) -> DataFrame:
    """Limits from healthy readings: drop points outside the band and recompute until stable.

    Each machine's temperatures are collapsed to distinct values with a
    weight and stored once. As a dropped value never comes back, the values left
    are those inside every band so far: a round only carries one row per
    machine, and aggregates the values where they lie. A machine is done when a
    round finds as many values as the round before, and leaves the next ones.
    """
    values = materialize(_weighted_values(running_readings(readings), ["machine_id"], "temperature"))
    columns = ("machine_id", "_round", "n", "_all", "mean", "sigma", "_ucl", "_lcl")
    bands, done, round_no = None, [], 0
    while True:
        round_no += 1
        left = values
        if bands is not None:
            left = values.join(bands.select("machine_id", "_low", "_high"), "machine_id").where(F.col("value").between(F.col("_low"), F.col("_high")))
        first = left.groupBy("machine_id").agg(
            F.sum("w").alias("n"),
            F.when(F.min("value") == F.max("value"), F.min("value"))
            .otherwise(F.sum(F.col("w") * F.col("value")) / F.sum("w"))
            .alias("mean"),
        )
        if bands is not None:
            known = bands.select("machine_id", "_all", "_low", "_high", *[F.col(c).alias(f"_last_{c}") for c in columns[1:] if c != "_all"])
            first = materialize(first.join(known, "machine_id"))
            stable = F.col("n") == F.col("_last_n")
            done.append(first.where(stable).select("machine_id", "_all", *[F.col(f"_last_{c}").alias(c) for c in columns[1:] if c != "_all"]))
            first = first.where(~stable).select("machine_id", "n", "mean", "_all", "_low", "_high")
            if first.isEmpty():
                break
        else:
            open_ends = F.lit(float("-inf")).alias("_low"), F.lit(float("inf")).alias("_high")
            first = materialize(first.select("*", F.col("n").alias("_all"), *open_ends))
        first = bounded_broadcast(first)
        inside = F.col("value").between(F.col("_low"), F.col("_high"))
        spread = F.sum(F.col("w") * (F.col("value") - F.col("mean")) ** 2)
        stats = values.join(first, "machine_id").where(inside).groupBy(*first.columns).agg(F.sqrt(spread / F.col("n")).alias("sigma"))
        stats = _with_band(stats).withColumn("_round", F.lit(round_no))
        bands = small_side(stats.withColumns({"_low": F.greatest("_low", "_lcl"), "_high": F.least("_high", "_ucl")}))
    final = reduce(DataFrame.unionByName, done)
    return final.select(
        "machine_id",
        F.col("_round").cast("int").alias("rounds"),
        F.col("n").cast("long").alias("n"),
        (F.col("_all") - F.col("n")).cast("long").alias("removed"),
        rnd("mean", 3).alias("center_line"),
        "sigma",
        rnd("_ucl", 3).alias("ucl"),
        rnd("_lcl", 3).alias("lcl"),
    )


def spc_chart_series(readings: DataFrame, step: int = CHART_STEP) -> DataFrame:
    """Every ``step``-th running point, from the first, of the smallest machine_id.

    The chart machine's rows are ordered by timestamp then msg_id; copies of a
    message hold consecutive positions. Positions come from per-day chunks
    plus day offsets, so no task holds the machine's whole history, and only
    the kept positions are expanded.
    """
    running = running_readings(readings)
    # One row: the chart machine, materialized once and broadcast (bound: 1 row).
    first_machine = small_side(running.agg(F.min("machine_id").alias("machine_id")), max_rows=1)
    mine = running.join(first_machine, "machine_id", "left_semi")
    collapse = mine.withColumn("day", F.to_date("timestamp")).groupBy(
        "machine_id", "day", "timestamp", "msg_id"
    ).agg(F.count(F.lit(1)).alias("copies"), F.first(nan_to_null("temperature")).alias("temperature"))
    placed = positions(collapse, ["timestamp", "msg_id"])
    last = F.col("first_pos") + F.col("copies") - 1
    # Smallest kept position (1 mod step) at or after first_pos.
    first_kept = F.col("first_pos") + F.pmod(F.lit(1) - F.col("first_pos"), F.lit(step))
    kept = explode_range(placed.where(first_kept <= last), first_kept, last, step, "position", ["timestamp", "msg_id"])
    stats = band(mine, ["machine_id"], "temperature")
    out = kept.join(stats, "machine_id", "inner")
    return out.select(
        F.col("position").cast("long").alias("position"),
        "machine_id",
        "timestamp",
        "temperature",
        rnd("mean", 3).alias("center_line"),
        rnd("_ucl", 3).alias("ucl"),
        rnd("_lcl", 3).alias("lcl"),
        F.when(_outside("temperature"), 1).otherwise(0).alias("out_of_control"),
    )


# Reference SQL, over a view named ``readings``.

_RUNNING_SQL = """
SELECT machine_id, "timestamp", msg_id, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature
FROM readings WHERE status = 'RUNNING' AND "timestamp" IS NOT NULL
"""

_STATS_SQL = f"""
SELECT *, mean + 3 * sigma AS ucl_raw, mean - 3 * sigma AS lcl_raw
FROM (SELECT machine_id, COUNT(temperature) AS n,
             CASE WHEN MIN(temperature) = MAX(temperature) THEN MIN(temperature) ELSE AVG(temperature) END AS mean,
             CASE WHEN MIN(temperature) = MAX(temperature) THEN 0 ELSE STDDEV_POP(temperature) END AS sigma
      FROM ({_RUNNING_SQL}) AS r GROUP BY machine_id) AS m
"""

SPC_LIMITS_SQL = f"""
SELECT machine_id, n, {rnd_sql("mean", 3)} AS center_line, sigma, {rnd_sql("ucl_raw", 3)} AS ucl, {rnd_sql("lcl_raw", 3)} AS lcl
FROM ({_STATS_SQL}) AS s
"""

SPC_TEMPERATURE_SQL = f"""
SELECT r.machine_id, r."timestamp", r.temperature, {rnd_sql("s.mean", 3)} AS center_line,
       {rnd_sql("s.ucl_raw", 3)} AS ucl, {rnd_sql("s.lcl_raw", 3)} AS lcl,
       CAST(CASE WHEN r.temperature > s.ucl_raw OR r.temperature < s.lcl_raw THEN 1 ELSE 0 END AS INTEGER) AS out_of_control
FROM ({_RUNNING_SQL}) AS r JOIN ({_STATS_SQL}) AS s ON r.machine_id = s.machine_id
"""

SPC_ALERTS_SQL = f"""
SELECT "timestamp", machine_id, 'SPC_OUT_OF_CONTROL' AS type, 'temperature' AS sensor, temperature AS value,
       lcl AS limit_low, ucl AS limit_high, 'MEDIUM' AS severity
FROM ({SPC_TEMPERATURE_SQL}) AS t WHERE out_of_control = 1
"""

SPC_VIOLATION_COUNT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS violations FROM ({SPC_TEMPERATURE_SQL}) AS t WHERE out_of_control = 1
"""

_LONG_SQL = " UNION ALL ".join(
    f"SELECT machine_id, '{s}' AS sensor, CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS value "
    f"FROM readings WHERE status = 'RUNNING' AND \"timestamp\" IS NOT NULL"
    for s in SENSORS
)

SPC_LIMITS_ALL_SENSORS_SQL = f"""
WITH long AS (SELECT * FROM ({_LONG_SQL}) AS l WHERE sensor IN (SELECT sensor FROM spec_limits)),
stats AS (SELECT *, mean + 3 * sigma AS ucl_raw, mean - 3 * sigma AS lcl_raw
          FROM (SELECT machine_id, sensor, COUNT(value) AS n,
                       CASE WHEN MIN(value) = MAX(value) THEN MIN(value) ELSE AVG(value) END AS mean,
                       CASE WHEN MIN(value) = MAX(value) THEN 0 ELSE STDDEV_POP(value) END AS sigma
                FROM long GROUP BY machine_id, sensor) AS m)
SELECT s.machine_id, s.sensor, s.n, {rnd_sql("s.mean", 3)} AS center_line, s.sigma,
       {rnd_sql("s.ucl_raw", 3)} AS ucl, {rnd_sql("s.lcl_raw", 3)} AS lcl,
       CAST((SELECT COUNT(*) FROM long l WHERE l.machine_id = s.machine_id AND l.sensor = s.sensor
                AND (l.value > s.ucl_raw OR l.value < s.lcl_raw)) AS BIGINT) AS out_of_control
FROM stats s
"""

SPC_CHART_SERIES_SQL = f"""
WITH first_machine AS (SELECT MIN(machine_id) AS machine_id FROM ({_RUNNING_SQL}) AS r),
ordered AS (SELECT r.*, ROW_NUMBER() OVER (ORDER BY r."timestamp", r.msg_id) AS position
            FROM ({_RUNNING_SQL}) AS r JOIN first_machine f ON r.machine_id = f.machine_id)
SELECT CAST(o.position AS BIGINT) AS position, o.machine_id, o."timestamp", o.temperature,
       {rnd_sql("s.mean", 3)} AS center_line, {rnd_sql("s.ucl_raw", 3)} AS ucl, {rnd_sql("s.lcl_raw", 3)} AS lcl,
       CAST(CASE WHEN o.temperature > s.ucl_raw OR o.temperature < s.lcl_raw THEN 1 ELSE 0 END AS INTEGER) AS out_of_control
FROM ordered o JOIN ({_STATS_SQL}) AS s ON o.machine_id = s.machine_id
WHERE (o.position - 1) % 15 = 0
"""

__all__ = [
    "band",
    "running_readings",
    "sensor_values",
    "spc_alerts",
    "spc_chart_series",
    "spc_limits",
    "spc_limits_all_sensors",
    "spc_limits_iterative",
    "spc_temperature",
    "spc_violation_count",
    "unpivoted",
]
