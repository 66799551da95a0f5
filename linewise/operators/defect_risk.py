"""Expected share of defective units, learned from sensor values.

A reading's sensors are described by where each value lies in its spec
range. The defect share of readings that look alike is estimated step by
step, from coarse to fine: all readings, those in or out of spec, those with
the same marks on every sensor, and those of one machine with these marks.
Every estimate is drawn towards the coarser one before it by a weight in
units, so groups with few units keep a sensible risk. At the end the odds of
all risks are scaled alike, so that together they give the defects seen.

Only counts per machine and marks are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions import nan_to_null
from linewise.operators.joins import bounded_broadcast
from linewise.operators.spc import running_readings
from linewise.schema import SENSORS
from linewise.session import materialize

#: Part of the spec range, at either end, that is marked as close to the limit.
EDGE = 0.1
#: Units that the coarser estimate counts for: in or out of spec, same marks, same machine and marks.
WEIGHTS = (0.01, 1.0, 100.0)


def _marks(spec_limits: DataFrame) -> tuple[Column, Column]:
    """One letter per sensor for the place of its value, and whether any value is out of spec."""
    # At most one row per sensor column.
    limits = {r["sensor"]: r for r in spec_limits.where(F.col("sensor").isin(*SENSORS)).collect()}
    letters = [F.lit("")]
    for sensor, spec in sorted(limits.items()):
        value, low, high = nan_to_null(sensor), spec["limit_low"], spec["limit_high"]
        edge = EDGE * (high - low)
        letters.append(
            F.when(value.isNull(), "-").when(value < low, "L").when(value > high, "H")
            .when(value < low + edge, "l").when(value > high - edge, "h").otherwise("m")
        )
    marks = F.concat(*letters)
    return marks, marks.rlike("[LH]")


def _drawn(groups: DataFrame, keys: list[str], coarser: DataFrame, on: list[str], weight: float) -> DataFrame:
    """Defect share per ``keys``, drawn towards the ``coarser`` estimate."""
    counts = groups.groupBy(*keys).agg(F.sum("units").alias("units"), F.sum("defects").alias("defects"))
    share = (F.col("defects") + F.lit(weight) * F.col("risk")) / (F.col("units") + F.lit(weight))
    return counts.join(coarser.select(*on, "risk"), on).select(*keys, "units", "defects", share.alias("risk"))


def defect_risk(readings: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Every running reading with the share of defective units to expect, between 0 and 1.

    Readings with units and between none and all of them defective are
    learned from. Without any defect among them every risk is NULL.
    """
    marks, outside = _marks(spec_limits)
    running = running_readings(readings).select("msg_id", "machine_id", "timestamp", "units_produced", "defective_units", marks.alias("marks"), outside.alias("outside"))
    usable = (F.col("units_produced") > 0) & F.col("defective_units").between(0, F.col("units_produced"))
    sums = [F.coalesce(F.sum(F.when(usable, F.col(c))), F.lit(0)).alias(n) for c, n in (("units_produced", "units"), ("defective_units", "defects"))]
    groups = materialize(running.groupBy("machine_id", "marks", "outside").agg(*sums))
    units, defects = groups.agg(F.sum("units"), F.sum("defects")).first()
    if not defects:
        return running.select("msg_id", "machine_id", "timestamp", F.lit(None).cast("double").alias("defect_risk"))
    everything = groups.select("outside").distinct().withColumn("risk", F.lit((defects + 0.5) / (units + 1)))
    by_spec = _drawn(groups, ["outside"], everything, ["outside"], WEIGHTS[0])
    by_marks = _drawn(groups, ["outside", "marks"], F.broadcast(by_spec), ["outside"], WEIGHTS[1]).drop("outside")
    # At most six letters for each of the sensors, so the marks stay few however many machines there are.
    by_machine = materialize(_drawn(groups, ["machine_id", "marks"], by_marks, ["marks"], WEIGHTS[2]))
    scale = F.lit(defects / by_machine.agg(F.sum(F.col("units") * F.col("risk"))).first()[0])
    risk = scale * F.col("risk") / (scale * F.col("risk") + 1 - F.col("risk"))
    risks = bounded_broadcast(by_machine.select("machine_id", "marks", risk.alias("defect_risk")))
    return running.join(risks, ["machine_id", "marks"], "left").select("msg_id", "machine_id", "timestamp", "defect_risk")
