"""Incremental upsert of arriving readings: one row per machine and minute.

Arrivals are applied in batches (one per calendar day of ``received_at``).
A valid row replaces the stored row of its key (machine_id, timestamp) when
its (received_at, msg_id) is greater; exact copies are identical, so the
result does not depend on how arrivals are batched, and re-applying a batch
changes nothing.

The table is stored by the day of ``timestamp``. A batch writes only the
rows that it inserts or replaces, as a new version; everything else stays as
written, and no stored file is replaced. Readers take the latest row of every
key. A row keeps the figures of the row it replaced, so sums over the table
can be brought up to date from the new rows alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions import hour_number
from linewise.operators import oee
from linewise.operators.joins import small_side
from linewise.schema import READINGS_COLUMNS, READINGS_SCHEMA, RUNNING
from linewise.session import commit_version, new_version, read_if_present
from linewise.sources import conform

KEY = ("machine_id", "timestamp")
MERGED_COLUMNS = ("machine_id", "timestamp", *[c for c in READINGS_COLUMNS if c not in KEY])
_RANKED = ("received_at", "msg_id")
#: What OEE counts of a row, kept as ``replaced`` in the row that takes its place.
COUNTED = ("status", "planned", "units_produced", "good_units", "ideal_cycle_time_sec")
STORED_SCHEMA = T.StructType(
    [READINGS_SCHEMA[c] for c in MERGED_COLUMNS] + [T.StructField("replaced", T.StructType([READINGS_SCHEMA[c] for c in COUNTED]))]
)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The row with the greatest (received_at, msg_id) of every key.

    ``max`` over a struct led by the ranking columns is a partial aggregate:
    a key with millions of copies is reduced map-side.
    """
    rest = [c for c in rows.columns if c not in (*KEY, *_RANKED)]
    best = rows.groupBy(*KEY).agg(F.max(F.struct(*_RANKED, *rest)).alias("_best"))
    return best.select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in (*_RANKED, *rest)])


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("timestamp"))


def _stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The rows of every complete version, or None when there is none.

    A version counts once it is logged as complete, so what an interrupted
    write left behind is never read.
    """
    complete = read_if_present(spark, f"{table_path}/_commits")
    if complete is None:
        return None
    return spark.read.schema(STORED_SCHEMA).parquet(table_path).join(F.broadcast(complete), "version", "left_semi")


def _of_touched(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The ``stored`` rows that share all columns of ``touched``, a small table with a ``day``."""
    days = [r["day"] for r in touched.select("day").distinct().collect()]
    return stored.where(F.col("day").isin(days)).join(touched, touched.columns, "left_semi")


def apply_batch(spark: SparkSession, batch: DataFrame, table_path: str, label: str) -> dict[str, int]:
    """Upsert one batch of arrivals into the table at ``table_path``.

    The rows that the batch inserts or replaces are written as a new version
    (``version=<n>/day=<d>``), which is logged once it is complete. Nothing stored
    is deleted or rewritten, and a batch whose write was interrupted can be
    applied again. A batch that changes no row, such as one applied before, logs
    no version. Rejected rows go to ``<table_path>_quarantine/batch=<label>``.
    Returns counts of valid, rejected, inserted and replaced rows.

    Only stored keys of the machine-hours that the batch touches are compared
    with it, so a batch costs what it brings, not what is stored.
    """
    version, folder = new_version(table_path)
    # Counts are gathered while the rows are written, not by extra scans.
    seen_rejected, seen_valid, seen_changed = (Observation(f"{n}_{version}") for n in ("rejected", "valid", "changed"))
    quarantine = f"{table_path}_quarantine/batch={label}/version={version}"
    conform.quarantine_readings(batch).observe(seen_rejected, F.count(F.lit(1)).alias("n")).write.mode(
        "errorifexists"
    ).parquet(quarantine)
    counts = {"valid": 0, "rejected": int(seen_rejected.get["n"]), "inserted": 0, "replaced": 0}
    valid = conform.loaded_readings(batch).select(*MERGED_COLUMNS)
    hour = hour_number("timestamp").alias("hour")
    touched = small_side(_with_day(valid).select("machine_id", "day", hour).distinct())
    if touched.isEmpty():
        return counts

    incoming = latest_per_key(valid.observe(seen_valid, F.count(F.lit(1)).alias("n")))
    stored = _stored(spark, table_path)
    if stored is None:
        changed = incoming.withColumn("replaced", F.lit(None).cast(STORED_SCHEMA["replaced"].dataType))
    else:
        old = _of_touched(stored.select(*KEY, *_RANKED, *COUNTED, "day", hour), touched)
        old = old.groupBy(*KEY).agg(F.max(F.struct(*_RANKED, F.struct(*COUNTED).alias("replaced"))).alias("_old"))
        later = F.struct(*_RANKED) > F.struct(*[F.col(f"_old.{c}") for c in _RANKED])
        changed = incoming.join(old, list(KEY), "left").where(F.col("_old").isNull() | later).select(*MERGED_COLUMNS, "_old.replaced")
    new = F.col("replaced").isNull()
    changed = changed.observe(seen_changed, F.count_if(new).alias("inserted"), F.count_if(~new).alias("replaced"))
    _with_day(changed).write.mode("errorifexists").partitionBy("day").parquet(folder)
    counts |= {"valid": int(seen_valid.get["n"]), **{k: int(n) for k, n in seen_changed.get.items()}}
    if counts["inserted"] + counts["replaced"]:
        commit_version(spark, table_path, version)
    return counts


def arrival_days(readings: DataFrame) -> list[dt.date]:
    """Calendar days of ``received_at``, in order: one batch each (a short list)."""
    rows = readings.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def arrivals_of(readings: DataFrame, day: dt.date) -> DataFrame:
    """The readings that arrived on ``day``."""
    lo = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return readings.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))


def merge_by_arrival_day(spark: SparkSession, readings: DataFrame, table_path: str) -> list[dict]:
    """Apply every arrival day of ``readings`` in order; returns per-batch counts.

    The counts are also appended to ``<table_path>_batches``.
    """
    log = []
    for d in arrival_days(readings):
        batch = arrivals_of(readings, d)
        stats = apply_batch(spark, batch, table_path, label=d.isoformat())
        log.append({"batch": d, **stats})
    if log:
        counts = spark.createDataFrame(log, "batch date, valid long, rejected long, inserted long, replaced long")
        counts.coalesce(1).write.mode("append").parquet(f"{table_path}_batches")
    return log


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table, one row per key, in readings column order."""
    stored = _stored(spark, table_path)
    if stored is None:
        return spark.createDataFrame([], READINGS_SCHEMA).select(*MERGED_COLUMNS)
    return latest_per_key(stored.select(*MERGED_COLUMNS)).select(*MERGED_COLUMNS)


#: Published OEE figures whose changes are logged.
FIGURES = ("running_min", "total_units", "oee")
FIGURES_SCHEMA = (
    "arrived_on date, machine_id string, day date, running_min_before long, running_min_after long, "
    "total_units_before long, total_units_after long, oee_before double, oee_after double"
)


def _changes(rows: DataFrame) -> DataFrame:
    """What stored ``rows`` add to the sums of every machine-day, less what the rows they replaced had added.

    The sums are kept by ideal cycle: the largest one counts, and it falls when
    the last row that has it is replaced.
    """

    def counted(sign: int, of: str) -> Column:
        return F.struct(F.lit(sign).alias("sign"), *[F.col(f"{of}{c}").alias(c) for c in COUNTED])

    both = F.array(counted(1, ""), F.when(F.col("replaced").isNotNull(), counted(-1, "replaced.")))
    sums = [F.sum("sign").alias("n"), F.sum(F.when(F.col("status") == RUNNING, F.col("sign")).otherwise(0)).alias("running")]
    for c in ("planned", "units_produced", "good_units"):
        sums.append(F.coalesce(F.sum(F.col("sign") * F.col(c)), F.lit(0)).alias(c))
        sums.append(F.sum(F.when(F.col(c).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{c}_n"))
    signed = rows.select("machine_id", "day", F.inline(F.array_compact(both)))
    return signed.groupBy("machine_id", "day", F.col("ideal_cycle_time_sec").alias("ideal")).agg(*sums)


def _machine_days(changes: DataFrame, *keys: str) -> DataFrame:
    """The sums of ``oee.machine_days`` from all changes of a machine-day; a sum without a value is NULL."""
    by_ideal = changes.groupBy(*keys, "ideal").agg(*[F.sum(c).alias(c) for c in changes.columns if c not in (*keys, "ideal")])

    def total(c: str) -> Column:
        return F.when(F.sum(f"{c}_n") > 0, F.sum(c))

    return by_ideal.groupBy(*keys).agg(
        F.when(F.sum("running") > 0, F.sum("running")).alias("running_min"),
        total("planned").alias("planned_min"),
        total("units_produced").alias("total_units"),
        total("good_units").alias("good_units"),
        F.max(F.when(F.col("n") > 0, F.col("ideal"))).alias("ideal"),
    )


def publish_oee(spark: SparkSession, table_path: str, arrived_on: dt.date) -> None:
    """Bring the stored OEE figures up to date with the rows merged into the table since they were last published.

    The new rows change the sums of their machine-days, which are kept below
    ``<table_path>_oee_sums``; no older row is read again. The figures of these
    machine-days are written as a new version below ``<table_path>_oee``. Every
    row keeps the figures it replaces and says whether it ``restated``
    published ones. What an interrupted run merged is published by the next one.
    """
    figures, sums = f"{table_path}_oee", f"{table_path}_oee_sums"
    merged, complete = _stored(spark, table_path), read_if_present(spark, f"{figures}/_commits")
    earlier = [] if complete is None else [r["version"] for r in complete.collect()]
    merged = merged if merged is None else merged.where(F.col("version") > max(earlier, default=0))
    if merged is None or merged.isEmpty():
        return
    version, folder = new_version(figures)
    _changes(merged).write.mode("errorifexists").partitionBy("day").parquet(f"{sums}/version={version}")
    stored = spark.read.parquet(sums).where(F.col("version").isin(*earlier, version))
    latest = stored.where(F.col("version") == version)
    days = [r["day"] for r in latest.select("day").distinct().collect()]
    touched = latest.select("machine_id", "day").distinct()
    sides = F.when(F.col("version") == version, F.array(F.lit("after"))).otherwise(F.array(F.lit("before"), F.lit("after")))
    changes = stored.where(F.col("day").isin(days)).join(touched, ["machine_id", "day"], "left_semi").withColumn("side", F.explode(sides))
    ratios = oee.with_ratios(_machine_days(changes.drop("version"), "machine_id", "day", "side"))
    of = {side: F.max(F.when(F.col("side") == side, F.struct(*FIGURES))) for side in ("before", "after")}
    both = ratios.groupBy("machine_id", "day").agg(*[of[side].alias(side) for side in of])
    current = both.select(
        F.lit(arrived_on).alias("arrived_on"),
        "machine_id",
        "day",
        *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in FIGURES for side in of],
        (F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("after"))).alias("restated"),
    )
    current.write.mode("errorifexists").partitionBy("day").parquet(folder)
    commit_version(spark, figures, version)


def oee_restatements(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Merge ``readings`` by arrival day and return every published OEE figure an arrival changed."""
    for d in arrival_days(readings):
        apply_batch(spark, arrivals_of(readings, d), table_path, label=d.isoformat())
        publish_oee(spark, table_path, d)
    columns = [c.split()[0] for c in FIGURES_SCHEMA.split(", ")]
    complete = read_if_present(spark, f"{table_path}_oee/_commits")
    if complete is None:
        return spark.createDataFrame([], FIGURES_SCHEMA)
    published = spark.read.parquet(f"{table_path}_oee").join(F.broadcast(complete), "version", "left_semi")
    return published.where("restated").select(*columns)


# Reference SQL, over a view named ``readings``: the latest arrival per key over all input.

MERGE_LATE_READINGS_SQL = """
SELECT machine_id, "timestamp", msg_id, plant_id, status,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
       CASE WHEN isnan(motor_current) THEN NULL ELSE motor_current END AS motor_current,
       CASE WHEN isnan(flow_rate) THEN NULL ELSE flow_rate END AS flow_rate,
       CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
       units_produced, good_units, defective_units, planned, ideal_cycle_time_sec, received_at
FROM readings
WHERE "timestamp" IS NOT NULL AND machine_id IS NOT NULL AND status IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY machine_id, "timestamp" ORDER BY received_at DESC, msg_id DESC) = 1
"""
