"""Spec-breach and control alerts, the alert feed and its counts.

A spec breach is a running reading whose sensor value lies strictly outside
the sensor's spec limits (a value on a limit, NULL or NaN is no breach);
every breach is one ``HIGH`` alert, so a reading can raise up to five. The
feed appends the ``MEDIUM`` control alerts; nothing is merged or debounced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import nan_to_null, rnd
from linewise.operators.joins import small_side
from linewise.operators.sequence import runs_of
from linewise.operators.spc import SPC_ALERTS_SQL, band, running_readings, sensor_values
from linewise.schema import ALERT_SCHEMA, RUNNING, SENSORS
from linewise.sources import timed_readings

ALERT_COLUMNS = tuple(f.name for f in ALERT_SCHEMA.fields)
FEED_ORDER = ("timestamp", "machine_id", "type", "sensor")


def known_limits(spec_limits: DataFrame) -> DataFrame:
    """Spec limits of sensors that are readings columns.

    The table holds each sensor once, so this has at most ``len(SENSORS)``
    rows: a bound that makes it safe to broadcast.
    """
    return spec_limits.where(F.col("sensor").isin(*SENSORS)).select("sensor", "limit_low", "limit_high")


def spec_alerts(readings: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """One HIGH alert per running reading and sensor strictly outside its limits."""
    long = sensor_values(running_readings(readings), keep=["timestamp", "machine_id"])
    hits = long.join(F.broadcast(known_limits(spec_limits)), "sensor", "inner").where(
        (F.col("value") < F.col("limit_low")) | (F.col("value") > F.col("limit_high"))
    )
    return hits.select(
        "timestamp",
        "machine_id",
        F.lit("SPEC_BREACH").alias("type"),
        "sensor",
        "value",
        "limit_low",
        "limit_high",
        F.lit("HIGH").alias("severity"),
    )


def _alert(kind: str, sensor: str, limits: tuple[Column, Column], shown: tuple[Column, Column], severity: str) -> Column:
    """The alert of a reading whose ``sensor`` lies strictly outside ``limits``, else NULL."""
    value = F.col(sensor)
    alert = F.struct(
        F.lit(kind).alias("type"),
        F.lit(sensor).alias("sensor"),
        value.alias("value"),
        shown[0].alias("limit_low"),
        shown[1].alias("limit_high"),
        F.lit(severity).alias("severity"),
    )
    return F.when((value < limits[0]) | (value > limits[1]), alert)


def alert_feed(readings: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Spec and control alerts as one bag, always with the eight alert columns.

    Once the control bands are known, one pass over the readings raises both
    kinds of alert.
    """
    running = running_readings(readings).select("timestamp", "machine_id", *[nan_to_null(s).alias(s) for s in SENSORS])
    bands = band(running, ["machine_id"], "temperature")
    bands = small_side(bands.select("machine_id", "_lcl", "_ucl", rnd("_lcl", 3).alias("lcl"), rnd("_ucl", 3).alias("ucl")))
    found = []
    for sensor, bounds in spec_bounds(spec_limits).items():
        limits = tuple(F.lit(b).cast("double") for b in bounds)
        found.append(_alert("SPEC_BREACH", sensor, limits, limits, "HIGH"))
    control = (F.col("_lcl"), F.col("_ucl")), (F.col("lcl"), F.col("ucl"))
    found.append(_alert("SPC_OUT_OF_CONTROL", "temperature", *control, "MEDIUM"))
    alarming = running.join(bands, "machine_id", "left").where(F.coalesce(*found).isNotNull())
    return alarming.select("timestamp", "machine_id", F.inline(F.array_compact(F.array(*found)))).select(*ALERT_COLUMNS)


def ordered_feed(alerts: DataFrame) -> DataFrame:
    """The feed in delivery order: time, machine, type, sensor."""
    return alerts.orderBy(*FEED_ORDER)


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    """Alerts per machine, day, type and sensor."""
    return alerts.groupBy("machine_id", F.to_date("timestamp").alias("day"), "type", "sensor").agg(
        F.count(F.lit(1)).alias("alerts")
    )


def alert_counts_by_type(alerts: DataFrame) -> DataFrame:
    """Alerts per type, sensor and severity."""
    return alerts.groupBy("type", "sensor", "severity").agg(F.count(F.lit(1)).alias("alerts"))


def debounced(alerts: DataFrame, minutes: int = 10) -> DataFrame:
    """Alerts of one machine, type and sensor as episodes, for one line per lasting problem.

    An alert less than ``minutes`` after the one before it belongs to the same
    episode. Alerts of one moment are merged first, so a window holds at most
    one row per moment however often readings were delivered.
    """
    key = ("machine_id", "type", "sensor")
    moments = alerts.groupBy(*key, "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.max("severity").alias("severity")
    )
    order = Window.partitionBy(*key).orderBy("timestamp")
    gap = F.lag("timestamp").over(order) <= F.col("timestamp") - F.expr(f"INTERVAL {minutes} MINUTES")
    marked = moments.withColumn("opens", F.coalesce(gap, F.lit(True)).cast("int"))
    episodes = marked.withColumn("episode", F.sum("opens").over(order)).groupBy(*key, "episode")
    return episodes.agg(
        F.min("timestamp").alias("first_alert"),
        F.max("timestamp").alias("last_alert"),
        F.sum("n").alias("alerts"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        F.max("severity").alias("severity"),
    ).drop("episode")


def _hour(time):
    """The clock hour of a zone-less timestamp as text, free of the session's time zone."""
    return F.substring(F.col(time).cast("string") if isinstance(time, str) else time.cast("string"), 1, 13)


def stoppage_warnings(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per stoppage: alerts of its machine in the hour before it, and the minutes from the earliest.

    Both sides are joined by machine and clock hour, so each stoppage meets
    the alerts of two hours only. Equal stoppages are counted and expanded again.
    """
    event = ("machine_id", "start_time", "end_time", "duration_min")
    hour = F.expr("INTERVAL 1 HOUR")
    moments = alerts.groupBy("machine_id", "timestamp", "type").agg(F.count(F.lit(1)).alias("n"))
    moments = moments.withColumn("hour", _hour("timestamp"))
    distinct = events.groupBy(*event).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    near = distinct.withColumn("hour", F.explode(F.array(_hour(F.col("start_time") - hour), _hour("start_time")))).join(moments, ["machine_id", "hour"], "left")
    warns = (F.col("timestamp") >= F.col("start_time") - hour) & (F.col("timestamp") < F.col("start_time"))

    def count(kind: str):
        return F.coalesce(F.sum(F.when(warns & (F.col("type") == kind), F.col("n"))), F.lit(0))

    lead = F.col("start_time") - F.min(F.when(warns, F.col("timestamp")))
    counted = near.groupBy(*event, "copies").agg(
        count("SPEC_BREACH").alias("spec_alerts"),
        count("SPC_OUT_OF_CONTROL").alias("spc_alerts"),
        F.floor(lead.cast("interval second").cast("decimal(20,6)") / 60).cast("long").alias("lead_min"),
    )
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")


def drift_episodes(readings: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Episodes of a sensor out of spec: runs of consecutive readings of a machine,
    in (timestamp, msg_id) order, that are RUNNING with that sensor strictly
    outside its limits. Any other reading of the machine ends the episode.
    One row per machine, sensor and episode with its first and last minute
    and its number of readings.
    """
    bounds = spec_bounds(spec_limits)
    outside = {}
    for sensor in SENSORS:
        value, (low, high) = nan_to_null(sensor), (F.lit(b).cast("double") for b in bounds.get(sensor, (None, None)))
        outside[sensor] = (F.col("status") == RUNNING) & ((value < low) | (value > high))
    runs = runs_of(timed_readings(readings), outside, label="sensor")
    return runs.select("machine_id", "sensor", "start_time", "end_time", F.col("rows").alias("readings"))


def spec_bounds(spec_limits: DataFrame) -> dict[str, tuple[float, float]]:
    """The spec limits as a small mapping sensor -> (low, high).

    ``known_limits`` has at most ``len(SENSORS)`` rows, which is checked
    before the rows are fetched; the values become literals of a projection.
    """
    limits = known_limits(spec_limits)
    rows = limits.limit(len(SENSORS) + 1).collect()
    if len(rows) > len(SENSORS):
        raise ValueError("spec_limits names a sensor more than once")
    return {r["sensor"]: (r["limit_low"], r["limit_high"]) for r in rows}


def out_of_spec_flag(readings: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Per reading: whether a running machine had any sensor outside spec, and how many.

    The limits are a handful of constants, so the test is one codegen
    projection over the scan; no join or shuffle is needed.
    """
    bounds = spec_bounds(spec_limits)
    tests = [F.lit(0)]
    for s, (lo, hi) in bounds.items():
        v = F.nanvl(F.col(s), F.lit(None).cast("double"))
        outside = (v < F.lit(lo).cast("double")) | (v > F.lit(hi).cast("double"))
        tests.append(F.when(outside, 1).otherwise(0))
    count = sum(tests[1:], tests[0])
    running = F.coalesce(F.col("status") == RUNNING, F.lit(False))
    sensors_out = F.when(running, count).otherwise(0).cast("int")
    return timed_readings(readings).select(
        "msg_id",
        "machine_id",
        "timestamp",
        (sensors_out > 0).alias("out_of_spec"),
        sensors_out.alias("sensors_out"),
    )


# Reference SQL, over views named ``readings`` and ``spec_limits``.

_LONG_SQL = " UNION ALL ".join(
    f"SELECT \"timestamp\", machine_id, '{s}' AS sensor, CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS value "
    f"FROM readings WHERE status = 'RUNNING' AND \"timestamp\" IS NOT NULL"
    for s in SENSORS
)

SPEC_ALERTS_SQL = f"""
SELECT l."timestamp", l.machine_id, 'SPEC_BREACH' AS type, l.sensor, l.value, s.limit_low, s.limit_high, 'HIGH' AS severity
FROM ({_LONG_SQL}) AS l JOIN spec_limits s ON l.sensor = s.sensor
WHERE l.value < s.limit_low OR l.value > s.limit_high
"""

ALERTS_SQL = f"""
SELECT "timestamp", machine_id, type, sensor, value, limit_low, limit_high, severity FROM ({SPEC_ALERTS_SQL}) AS a
UNION ALL
SELECT "timestamp", machine_id, type, sensor, value, limit_low, limit_high, severity FROM ({SPC_ALERTS_SQL}) AS b
"""

ALERT_COUNTS_DAILY_SQL = f"""
SELECT machine_id, CAST("timestamp" AS DATE) AS day, type, sensor, COUNT(*) AS alerts
FROM ({ALERTS_SQL}) AS a GROUP BY 1, 2, 3, 4
"""

ALERT_COUNTS_BY_TYPE_SQL = f"""
SELECT type, sensor, severity, COUNT(*) AS alerts FROM ({ALERTS_SQL}) AS a GROUP BY 1, 2, 3
"""

_OUT_TESTS = " + ".join(
    f"(CASE WHEN r.{s} < (SELECT limit_low FROM spec_limits WHERE sensor = '{s}')"
    f" OR r.{s} > (SELECT limit_high FROM spec_limits WHERE sensor = '{s}') THEN 1 ELSE 0 END)"
    for s in SENSORS
)

OUT_OF_SPEC_FLAG_SQL = f"""
SELECT msg_id, machine_id, "timestamp", sensors_out > 0 AS out_of_spec, sensors_out
FROM (SELECT r.msg_id, r.machine_id, r."timestamp",
             CAST(CASE WHEN r.status = 'RUNNING' THEN {_OUT_TESTS} ELSE 0 END AS INTEGER) AS sensors_out
      FROM (SELECT msg_id, machine_id, "timestamp", status,
                   {", ".join(f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}" for s in SENSORS)}
            FROM readings WHERE "timestamp" IS NOT NULL) AS r) AS f
"""

_FLAGGED_SQL = " UNION ALL ".join(
    f"""SELECT r.machine_id, '{s}' AS sensor, r."timestamp", r.msg_id,
       COALESCE(r.status = 'RUNNING' AND (r.{s} < l.limit_low OR r.{s} > l.limit_high)
                AND NOT isnan(r.{s}), FALSE) AS out
FROM readings r JOIN spec_limits l ON l.sensor = '{s}' WHERE r."timestamp" IS NOT NULL"""
    for s in SENSORS
)

DRIFT_EPISODES_SQL = f"""
SELECT machine_id, sensor, MIN("timestamp") AS start_time, MAX("timestamp") AS end_time, COUNT(*) AS readings
FROM (SELECT *, SUM(CASE WHEN out THEN 0 ELSE 1 END)
                    OVER (PARTITION BY machine_id, sensor ORDER BY "timestamp", msg_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM ({_FLAGGED_SQL}) AS f) AS g
WHERE out
GROUP BY machine_id, sensor, grp
"""
