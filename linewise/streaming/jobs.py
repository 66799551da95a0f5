"""Streaming ingest, alerts, OEE, cycle time and stoppages.

Exactly-once comes from Spark's own checkpoints:

* append-only outputs use the file sink, whose commit log makes a replayed
  micro-batch a no-op;
* sums (OEE per machine-day, cycle time per machine-hour) are kept in the
  state store, without a watermark, so a late row of any age still counts.
  Each micro-batch stores the rows that it changed, and readers take the
  newest of every key;
* stoppages and the machine board depend on the order of readings. Arrived
  rows are stored by hour, the machine-hours that a micro-batch touches are
  worked out anew, and hours are joined when the result is read.

For many machines, let the session keep state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.functions import hour_number, rnd
from linewise.operators import alerts as al
from linewise.operators import board, oee, spc
from linewise.operators.joins import bounded_broadcast, small_side
from linewise.operators.sequence import chunk_runs, stitch_runs
from linewise.schema import DOWN, READINGS_SCHEMA
from linewise.session import commit_version, new_version
from linewise.sources import conform, timed_readings


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def readings_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Reading files landing in ``landing_dir``, as a stream in arrival order."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_ingest(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> list[StreamingQuery]:
    """Store conformed readings by day and quarantine incomplete rows; two file sinks."""
    facts = (
        conform.conform_readings(stream)
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("path", paths.out("facts"))
        .option("checkpointLocation", paths.checkpoint("facts"))
        .outputMode("append")
    )
    rejected = (
        conform.quarantine_readings(stream)
        .writeStream.format("parquet")
        .option("path", paths.out("quarantine"))
        .option("checkpointLocation", paths.checkpoint("quarantine"))
        .outputMode("append")
    )
    return [_trigger(facts, available_now).start(), _trigger(rejected, available_now).start()]


def start_spec_alerts(
    stream: DataFrame, spec_limits: DataFrame, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Append a HIGH alert for every running reading outside spec, as it arrives."""
    alerts = al.spec_alerts(stream, spec_limits)
    w = (
        alerts.writeStream.format("parquet")
        .option("path", paths.out("spec_alerts"))
        .option("checkpointLocation", paths.checkpoint("spec_alerts"))
        .outputMode("append")
    )
    return _trigger(w, available_now).start()


def start_spc_alerts(
    stream: DataFrame, baseline: DataFrame, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Append a MEDIUM alert for every running temperature outside its machine's band.

    ``baseline`` holds the readings the bands are computed from (the stored
    history). They are computed once, when the job starts, and stored as
    ``spc_bands``, one row per machine; a restart refreshes them.
    """
    spark = stream.sparkSession
    version, folder = new_version(paths.out("spc_bands"))
    spc.band(spc.running_readings(baseline), ["machine_id"], "temperature").write.parquet(folder)
    commit_version(spark, paths.out("spc_bands"), version)
    bands = bounded_broadcast(spark.read.parquet(folder).select("machine_id", "_ucl", "_lcl"))
    running = spc.running_readings(stream).select(
        "timestamp", "machine_id", F.nanvl("temperature", F.lit(None).cast("double")).alias("value")
    )
    hits = running.join(bands, "machine_id", "inner").where((F.col("value") > F.col("_ucl")) | (F.col("value") < F.col("_lcl")))
    alerts = hits.select(
        "timestamp",
        "machine_id",
        F.lit("SPC_OUT_OF_CONTROL").alias("type"),
        F.lit("temperature").alias("sensor"),
        "value",
        rnd("_lcl", 3).alias("limit_low"),
        rnd("_ucl", 3).alias("limit_high"),
        F.lit("MEDIUM").alias("severity"),
    )
    w = (
        alerts.writeStream.format("parquet")
        .option("path", paths.out("spc_alerts"))
        .option("checkpointLocation", paths.checkpoint("spc_alerts"))
        .outputMode("append")
    )
    return _trigger(w, available_now).start()


def _append_changes(folder: str):
    """Store the rows that a micro-batch changed, labelled with its number.

    Spark runs a failed micro-batch again on the same input and state, so a
    second attempt stores the same rows again. Readers take each key's newest
    batch and equal rows once.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(folder)

    return write


def _newest(rows: DataFrame, *keys: str) -> DataFrame:
    """For every key, the rows that its latest batch stored, each once."""
    latest = rows.groupBy(*keys).agg(F.max("batch_id").alias("_latest"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys]
    joined = rows.alias("r").join(latest.alias("l"), [*same, F.col("r.batch_id") == F.col("l._latest")], "left_semi")
    return joined.drop("batch_id").distinct()


def _start_sums(sums: DataFrame, paths: StreamPaths, name: str, available_now: bool) -> StreamingQuery:
    """Keep aggregates in Spark's state store, without a watermark, and store what each micro-batch changed."""
    w = sums.writeStream.outputMode("update").foreachBatch(_append_changes(paths.out(name)))
    return _trigger(w.option("checkpointLocation", paths.checkpoint(name)), available_now).start()


def start_oee_daily(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Maintain the sums of every machine-day; ``read_oee_daily`` gives the ratios."""
    return _start_sums(oee.machine_days(stream), paths, "oee_daily", available_now)


def read_oee_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current daily OEE."""
    return oee.daily_ratios(_newest(spark.read.parquet(paths.out("oee_daily")), "machine_id", "day"))


def start_cycle_time_hourly(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Maintain the sums of one-hour tumbling buckets per machine."""
    return _start_sums(oee.hourly_sums(stream), paths, "cycle_time_hourly", available_now)


def read_cycle_time_hourly(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current hourly cycle times."""
    sums = _newest(spark.read.parquet(paths.out("cycle_time_hourly")), "machine_id", "day", "hour_of_day")
    return oee.cycle_times(oee.hourly_groups(sums))


def _counted(stored: DataFrame) -> DataFrame:
    """Equal stored rows as one, with their number of ``copies``.

    A failed attempt at a batch may have left some of its rows beside those
    of the attempt that completed; both hold a row with the same number of
    copies, so the larger number per batch is the true one. Dealing the rows by
    machine-hour first serves these sums and all that follows from them.
    """
    row = [c for c in stored.columns if c not in ("batch_id", "copies")]
    dealt = stored.repartition("machine_id", "hour")
    return dealt.groupBy(*row, "batch_id").agg(F.max("copies").alias("copies")).groupBy(*row).agg(F.sum("copies").alias("copies"))


#: Partitions of the machine-hours that a micro-batch touches: a small table.
TOUCHED_PARTS = 8


def _start_hours(rows: DataFrame, paths: StreamPaths, name: str, build, available_now: bool, count: bool = False) -> StreamingQuery:
    """Store arriving ``rows`` by ``hour``, and ``build`` the result of every machine-hour they touch anew.

    What a late row changes depends on the order of all rows around it, so no
    running sum can stand for them. A machine-hour is small, and only those
    that a micro-batch touches leave the scan of the stored hours: late rows
    reach back to many hours, but to few machines in each. ``count`` stores
    equal rows once, with their number of ``copies``.
    """
    spark, arrived_dir = rows.sparkSession, paths.out(f"{name}_rows")
    append_results = _append_changes(paths.out(name))

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = small_side(batch.select("machine_id", "hour").distinct().coalesce(TOUCHED_PARTS))
        hours = [r["hour"] for r in touched.select("hour").distinct().collect()]
        arrived = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("copies")) if count else batch
        again = arrived = arrived.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if hours:
            arrived.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(arrived_dir)
            stored = spark.read.schema(arrived.schema).option("basePath", arrived_dir).parquet(*[f"{arrived_dir}/hour={h}" for h in hours])
            again = stored.join(touched, ["machine_id", "hour"], "left_semi")
        append_results(build(_counted(again) if count else again), batch_id)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint(name))
    return _trigger(w, available_now).start()


def start_machine_board(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Maintain every machine-hour's last status; ``read_machine_board`` shows the current one."""
    return _start_hours(board.states(stream), paths, "machine_board", board.hour_states, available_now)


def read_machine_board(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each machine's status, since when it has it, and its latest sensor values."""
    return board.machine_board(_newest(spark.read.parquet(paths.out("machine_board")), "machine_id", "hour"))


def start_downtime_events(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Maintain the runs of DOWN rows of every machine-hour as readings arrive, late ones included."""
    down = F.coalesce(F.col("status") == DOWN, F.lit(False)).alias("is_down")
    rows = timed_readings(stream).select("machine_id", hour_number("timestamp").alias("hour"), "timestamp", "msg_id", down)
    return _start_hours(rows, paths, "downtime_events", lambda r: chunk_runs(r, "is_down", chunk="hour"), available_now, count=True)


def read_downtime_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current stoppages: the newest runs of every machine-hour, stitched across hours."""
    runs = stitch_runs(_newest(spark.read.parquet(paths.out("downtime_events")), "machine_id", "hour"), chunk="hour")
    return runs.select("machine_id", "start_time", "end_time", F.col("rows").alias("duration_min"))
