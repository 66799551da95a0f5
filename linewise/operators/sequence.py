"""Order-dependent operators that stay parallel when one series is huge.

A machine's readings form a series ordered by (timestamp, msg_id). Runs,
gaps and positions depend on that order, and the naive plan (one window over
each machine's whole history) puts a whole series in one task. Here every
series is cut into chunks, one per machine and calendar day:

1. Exact copies of a message are collapsed first with a weight, through a
   partial (map-side) aggregate, so a flood of re-delivered files never
   reaches a single sort.
2. Windows run per chunk, so a task holds at most one machine-day.
3. What crosses chunk edges is settled on a table with one row per chunk
   (or two runs per chunk), whose size is set by the time span, not by the
   number of readings.

Global ranks (dense ids, Pareto positions) use a distributed prefix sum:
range-partition, total each partition, and add the partition offsets, which
are broadcast with a bound equal to the partition count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import day_of
from linewise.session import materialize

SERIES = "machine_id"
CHUNK = "day"


def _with_chunk(rows: DataFrame) -> DataFrame:
    if CHUNK in rows.columns:
        return rows
    return rows.withColumn(CHUNK, day_of("timestamp"))


def runs_of(rows: DataFrame, flag: Column | str | Mapping[str, Column], label: str = "kind") -> DataFrame:
    """Maximal runs of consecutive rows whose ``flag`` is true, per machine.

    ``rows`` needs machine_id, timestamp and msg_id; a row whose flag is
    false or NULL ends a run. Missing minutes do not split a run, and runs
    cross chunk (day) edges. Returns machine_id, start_time, end_time and
    rows (the run length, repeated rows counted). Several named flags give
    the runs of each, with the flag's name in column ``label``.

    The per-chunk runs (a few rows per chunk) are materialized once, so the
    interior runs and the stitched edge runs read them without running the
    chunk windows twice.
    """
    series = (SERIES, label) if isinstance(flag, Mapping) else (SERIES,)
    return stitch_runs(materialize(chunk_runs(rows, flag, label=label)), series)


def chunk_runs(rows: DataFrame, flag: Column | str | Mapping[str, Column], chunk: str = CHUNK, label: str = "kind") -> DataFrame:
    """Runs inside each chunk of a series, plus one marker per chunk.

    Chunks are calendar days, unless ``chunk`` names another column of
    ``rows`` that never falls as time goes on. A column ``copies`` says how
    many equal rows a row stands for, one when it is missing. Several named
    flags are followed side by side, so the rows are shuffled and sorted once.

    One row per run with its chunk, its break count ``_cut``, its length
    ``rows`` and whether it touches the chunk's first row (``_leading``) or
    last row (``_trailing``). The group holding each chunk's first row is
    kept too (``_first``), with ``rows`` 0 when it holds no run, so every
    non-empty chunk is represented. Keyed by chunk: a chunk can be
    recomputed alone when late rows arrive.
    """
    named = flag if isinstance(flag, Mapping) else {label: F.col(flag) if isinstance(flag, str) else flag}
    series = (SERIES, label) if isinstance(flag, Mapping) else (SERIES,)
    day = day_of("timestamp") if chunk == CHUNK else F.col(chunk)
    copies = F.col("copies") if "copies" in rows.columns else F.lit(1)
    flags = {name: f"_in_{k}" for k, name in enumerate(named)}
    marks = [F.coalesce(of, F.lit(False)).alias(flags[name]) for name, of in named.items()]
    collapsed = (
        rows.select(SERIES, "timestamp", "msg_id", *marks, day.alias(chunk), copies.alias("copies"))
        .groupBy(SERIES, chunk, "timestamp", "msg_id")
        .agg(F.sum("copies").alias("copies"), *[F.max(c).alias(c) for c in flags.values()])
    )

    in_order = Window.partitionBy(SERIES, chunk).orderBy("timestamp", "msg_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_chunk = Window.partitionBy(SERIES, chunk)
    # _cut counts the breaking rows so far: rows of one run share it.
    seq = collapsed.withColumn("_pos", F.row_number().over(in_order))
    seq = seq.withColumns({f"_cut{c}": F.sum(F.when(F.col(c), 0).otherwise(1)).over(so_far) for c in flags.values()})
    seq = seq.withColumns({f"_cuts{c}": F.sum(F.when(F.col(c), 0).otherwise(1)).over(whole_chunk) for c in flags.values()})
    each = [
        F.struct(F.lit(name).alias(label), F.col(c).alias("_in"), F.col(f"_cut{c}").alias("_cut"), F.col(f"_cuts{c}").alias("_cuts"))
        for name, c in flags.items()
    ]
    kept = seq.where(F.greatest(F.col("_pos") == 1, *flags.values()))
    kept = kept.select(SERIES, chunk, "timestamp", "copies", "_pos", F.inline(F.array(*each)))
    in_run = F.col("_in")
    return (
        kept.where(in_run | (F.col("_pos") == 1))
        .groupBy(*series, chunk, "_cut")
        .agg(
            F.min(F.when(in_run, F.col("timestamp"))).alias("start_time"),
            F.max(F.when(in_run, F.col("timestamp"))).alias("end_time"),
            F.coalesce(F.sum(F.when(in_run, F.col("copies"))), F.lit(0)).alias("rows"),
            F.first("_cuts").alias("_cuts"),
            F.max(F.col("_pos") == 1).alias("_first"),
        )
        .withColumn("_leading", F.col("_cut") == 0)
        .withColumn("_trailing", (F.col("_cut") == F.col("_cuts")) & (F.col("rows") > 0))
        .drop("_cuts")
    )


def stitch_runs(pieces: DataFrame, series: Sequence[str] = (SERIES,), chunk: str = CHUNK) -> DataFrame:
    """Join runs that continue across chunk edges; interior runs pass through.

    Only the pieces at chunk edges (at most three per chunk) go through a
    window per machine: a leading run joins the run before it when the
    previous non-empty chunk ended inside a run.
    """
    edge = F.col("_leading") | F.col("_trailing") | F.col("_first")
    inner = pieces.where((F.col("rows") > 0) & ~edge).select(*series, "start_time", "end_time", "rows")

    by_edge = Window.partitionBy(*series).orderBy(chunk, "_cut")
    edges = pieces.where(edge).withColumn("_prev_trailing", F.lag("_trailing", 1, False).over(by_edge))
    joins_prev = F.col("_leading") & F.col("_prev_trailing")
    stitched = (
        edges.withColumn(
            "_island",
            F.sum(F.when(joins_prev, 0).otherwise(1)).over(by_edge.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .groupBy(*series, "_island")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("rows").alias("rows"),
        )
        .where(F.col("rows") > 0)
        .drop("_island")
    )
    return inner.unionByName(stitched)


def _seconds(later: Column, earlier: Column) -> Column:
    return (later - earlier).cast("interval second").cast("decimal(20,6)")


def gaps_of(rows: DataFrame, min_gap_seconds: int = 60) -> DataFrame:
    """Consecutive distinct timestamps of a machine further apart than ``min_gap_seconds``.

    One window pass per (machine, day) chunk finds the gaps inside chunks
    and marks each chunk's first and last timestamp; only those rows are
    materialized, and gaps across chunk edges come from a window per
    machine over two rows per chunk. Returns machine_id, after_ts,
    before_ts and the gap in whole seconds.
    """
    stamps = _with_chunk(rows.select(SERIES, "timestamp")).select(SERIES, CHUNK, "timestamp").distinct()
    in_chunk = Window.partitionBy(SERIES, CHUNK).orderBy("timestamp")
    whole_chunk = Window.partitionBy(SERIES, CHUNK)
    seq = (
        stamps.withColumn("_prev", F.lag("timestamp").over(in_chunk))
        .withColumn("_pos", F.row_number().over(in_chunk))
        .withColumn("_n", F.count(F.lit(1)).over(whole_chunk))
    )
    inside_gap = F.col("_prev").isNotNull() & (_seconds(F.col("timestamp"), F.col("_prev")) > min_gap_seconds)
    pieces = materialize(
        seq.where(inside_gap | (F.col("_pos") == 1) | (F.col("_pos") == F.col("_n"))).select(
            SERIES,
            CHUNK,
            "timestamp",
            F.when(inside_gap, F.col("_prev")).alias("_prev"),
            (F.col("_pos") == 1).alias("_first"),
            (F.col("_pos") == F.col("_n")).alias("_last"),
        )
    )
    inside = pieces.where(F.col("_prev").isNotNull()).select(SERIES, F.col("_prev").alias("after_ts"), F.col("timestamp").alias("before_ts"))
    # Edge rows of each chunk in time order: a chunk's first row follows the previous chunk's last.
    by_edge = Window.partitionBy(SERIES).orderBy("timestamp")
    across = (
        pieces.where(F.col("_first") | F.col("_last"))
        .withColumn("after_ts", F.lag("timestamp").over(by_edge))
        .where(F.col("_first") & F.col("after_ts").isNotNull())
        .select(SERIES, "after_ts", F.col("timestamp").alias("before_ts"))
    )
    pairs = inside.unionByName(across)
    return pairs.withColumn("gap_seconds", _seconds(F.col("before_ts"), F.col("after_ts"))).where(
        F.col("gap_seconds") > min_gap_seconds
    )


# A row expanding to more than this many rows expands in blocks spread over tasks.
HOT_RANGE = 1_000_000


def explode_range(
    df: DataFrame,
    start: Column,
    stop: Column,
    step: int,
    out: str,
    keys: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """One row per value start, start + step, ..., up to stop (inclusive), in column ``out``.

    Rows with at most ``HOT_RANGE`` values expand where they are. A larger
    range (a flood of copies of one message) is cut into blocks of
    ``HOT_RANGE`` values; blocks are spread over tasks by ``keys`` and the
    block number, so no task writes the whole range.
    """
    size = F.floor((stop - start) / F.lit(step)).cast("long") + 1
    hot_size = F.lit(HOT_RANGE).cast("long")
    stride = F.lit(HOT_RANGE * step).cast("long")
    cold = df.where(size <= hot_size).withColumn(out, F.explode(F.sequence(start, stop, F.lit(step).cast("long"))))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = start + F.col("_block") * stride
    last = F.least(stop, first + stride - F.lit(step).cast("long"))
    hot = (
        df.where(size > hot_size)
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((size - 1) / hot_size).cast("long"))))
        .repartition(n, *keys, "_block")
        .withColumn(out, F.explode(F.sequence(first, last, F.lit(step).cast("long"))))
        .drop("_block")
    )
    return cold.unionByName(hot)


# Tables up to this many rows get their running totals from one ordered window.
SMALL_TABLE_ROWS = 1_000_000


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<value>_before`` (sum over all earlier rows) and ``<value>_total``.

    ``order`` must be a total order of the rows. The input is checkpointed
    once and counted. A table of at most ``SMALL_TABLE_ROWS`` rows is
    ordered in one window (a bounded single task). A larger one is range
    partitioned and checkpointed again, which fixes each row's partition;
    partition totals become offsets on a table of one row per partition,
    broadcast back with that bound.
    """
    spark = df.sparkSession
    stored = materialize(df)
    if stored.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS:
        earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        everything = Window.partitionBy(F.lit(0))
        out = stored
        for v in values:
            out = out.withColumn(f"{v}_before", F.coalesce(F.sum(v).over(earlier), F.lit(0)))
            out = out.withColumn(f"{v}_total", F.sum(v).over(everything))
        return out.select(*df.columns, *[c for v in values for c in (f"{v}_before", f"{v}_total")])

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(stored.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))

    totals = ranged.groupBy("_part").agg(*[F.sum(v).alias(f"_pt_{v}") for v in values])
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    all_parts = Window.partitionBy(F.lit(0))
    offsets = totals
    for v in values:
        offsets = offsets.withColumn(f"_po_{v}", F.coalesce(F.sum(f"_pt_{v}").over(earlier_parts), F.lit(0)))
        offsets = offsets.withColumn(f"{v}_total", F.sum(f"_pt_{v}").over(all_parts))
    offsets = offsets.select("_part", *[f"_po_{v}" for v in values], *[f"{v}_total" for v in values])

    earlier_rows = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged
    for v in values:
        out = out.withColumn(f"_wo_{v}", F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)))
    # At most one row per partition: the bound of this broadcast is ``n``.
    out = out.join(F.broadcast(offsets), "_part")
    for v in values:
        out = out.withColumn(f"{v}_before", F.col(f"_po_{v}") + F.col(f"_wo_{v}"))
    return out.select(*df.columns, *[c for v in values for c in (f"{v}_before", f"{v}_total")])


def positions(
    rows: DataFrame,
    keys: Sequence[str],
    series: Sequence[str] = (SERIES,),
    chunk_keys: Sequence[str] = (SERIES, CHUNK),
) -> DataFrame:
    """1-based position range of each distinct key within its series.

    ``rows`` holds one row per distinct key with a ``copies`` weight.
    Positions follow ``chunk_keys`` (chunks in that order), then ``keys``
    inside a chunk. Adds ``first_pos``: the key's copies hold positions
    first_pos .. first_pos + copies - 1. With ``series=()`` positions run
    over the whole table.
    """
    chunk_keys = list(chunk_keys)
    in_chunk = Window.partitionBy(*chunk_keys).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_in_chunk", F.coalesce(F.sum("copies").over(in_chunk), F.lit(0)))
    chunks = rows.groupBy(*chunk_keys).agg(F.sum("copies").alias("_chunk_rows"))
    if series:
        rest = [c for c in chunk_keys if c not in series]
        by_chunk = Window.partitionBy(*series).orderBy(*rest).rowsBetween(Window.unboundedPreceding, -1)
        chunks = chunks.withColumn("_chunk_rows_before", F.coalesce(F.sum("_chunk_rows").over(by_chunk), F.lit(0)))
    else:
        chunks = running_totals(chunks, [F.col(c) for c in chunk_keys], ["_chunk_rows"]).drop("_chunk_rows_total")
    offsets = chunks.select(*chunk_keys, "_chunk_rows_before")
    return (
        within.join(offsets, chunk_keys, "inner")
        .withColumn("first_pos", F.col("_chunk_rows_before") + F.col("_in_chunk") + 1)
        .drop("_chunk_rows_before", "_in_chunk")
    )
