"""Process capability: can a machine hold the spec limits of its sensors?

Cp compares the width of the spec with six standard deviations, Cpk also
asks how well the mean is centred. Both need only moments, which are
aggregated for all sensors side by side, so readings are neither multiplied
nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import nan_to_null, ratio
from linewise.operators.spc import moments, running_readings, unpivoted
from linewise.schema import SENSORS


def process_capability(readings: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Cp, Cpk and the number of breaches per machine and spec sensor with a value.

    The indices are NULL when all values are equal. ``spec_limits`` names each
    sensor once.
    """
    # At most one row per sensor column.
    limits = {r["sensor"]: r for r in spec_limits.where(F.col("sensor").isin(*SENSORS)).collect()}

    def figures(sensor: str):
        value, spec = nan_to_null(sensor), limits.get(sensor)
        low, high = (F.lit(spec and spec[c]).cast("double") for c in ("limit_low", "limit_high"))
        breaches = F.count_if((value < low) | (value > high)).alias("breaches")
        return F.struct(*moments(value), breaches, F.max(low).alias("low"), F.max(high).alias("high")).alias(sensor)

    stats = unpivoted(running_readings(readings).groupBy("machine_id").agg(*map(figures, SENSORS)), ["machine_id"])
    room = F.least(F.col("high") - F.col("mean"), F.col("mean") - F.col("low"))
    return stats.where((F.col("n") > 0) & F.col("sensor").isin(*limits)).select(
        "machine_id",
        "sensor",
        "n",
        "mean",
        "sigma",
        ratio(F.col("high") - F.col("low"), F.col("sigma") * 6).alias("cp"),
        ratio(room, F.col("sigma") * 3).alias("cpk"),
        "breaches",
    )


# Reference SQL, over views named ``readings`` and ``spec_limits``.

_LONG_SQL = " UNION ALL ".join(
    f"SELECT machine_id, '{s}' AS sensor, {s} AS v FROM readings"
    f" WHERE status = 'RUNNING' AND \"timestamp\" IS NOT NULL AND {s} IS NOT NULL AND NOT isnan({s})"
    for s in SENSORS
)

PROCESS_CAPABILITY_SQL = f"""
WITH s AS (SELECT machine_id, sensor, COUNT(*) AS n, any_value(limit_low) AS low, any_value(limit_high) AS high,
                  CASE WHEN MIN(v) = MAX(v) THEN MIN(v) ELSE AVG(v) END AS mean,
                  CASE WHEN MIN(v) = MAX(v) THEN 0 ELSE STDDEV_POP(v) END AS sigma,
                  COUNT(*) FILTER (v < limit_low OR v > limit_high) AS breaches
           FROM ({_LONG_SQL}) AS r JOIN spec_limits USING (sensor) GROUP BY machine_id, sensor)
SELECT machine_id, sensor, n, mean, sigma, (high - low) / NULLIF(6 * sigma, 0) AS cp,
       LEAST(high - mean, mean - low) / NULLIF(3 * sigma, 0) AS cpk, breaches FROM s
"""
