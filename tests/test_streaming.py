"""Streaming jobs on landed files: results equal the batch operators, across a restart."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from builders import BASE, reading

from linewise.operators import board, downtime, oee
from linewise.session import shared_dir
from linewise.streaming import jobs as sj


def _rows():
    rows = []
    for i in range(0, 1500, 3):
        status = "DOWN" if (i // 60) % 4 == 0 else "RUNNING"
        rows.append(reading(i, status=status, received_delay_s=5))
    # Late rows, arriving a day later, fill gaps inside and between runs.
    for i in range(1, 1500, 97):
        rows.append(reading(i, status="DOWN", msg_id=500000 + i, received_delay_s=86400))
    rows.append(reading(7, null_time=True, msg_id=999))
    return rows


@pytest.fixture()
def landed(spark, make_readings):
    root = f"{shared_dir(spark)}/linewise-tests/{uuid.uuid4().hex}"
    readings = make_readings(_rows())
    cut = BASE + dt.timedelta(hours=20)
    early = readings.where(readings.received_at < cut)
    late = readings.where(readings.received_at >= cut)
    return root, early, late, readings


def _run(spark, root, batches, start):
    paths = sj.StreamPaths(root)
    landing = f"{root}/landing"
    for batch in batches:
        if batch is not None:
            batch.write.mode("append").parquet(landing)
        q = start(sj.readings_stream(spark, landing, files_per_batch=1), paths)
        for one in q if isinstance(q, list) else [q]:
            one.awaitTermination()
    return paths


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_oee_and_cycle_time_include_late_rows(spark, landed):
    root, early, late, readings = landed

    def start(stream, paths):
        return [sj.start_oee_daily(stream, paths), sj.start_cycle_time_hourly(stream, paths)]

    cut = BASE + dt.timedelta(hours=10)
    first, second = early.where(early.received_at < cut), early.where(early.received_at >= cut)
    paths = _run(spark, root, [first, second, late], start)
    assert _bag(sj.read_oee_daily(spark, paths)) == _bag(oee.oee_daily(readings))
    assert _bag(sj.read_cycle_time_hourly(spark, paths)) == _bag(oee.cycle_time_hourly(readings))


def test_stoppages_are_corrected_by_late_rows(spark, landed):
    root, early, late, readings = landed
    paths = _run(spark, root, [early, late], sj.start_downtime_events)
    assert _bag(sj.read_downtime_events(spark, paths)) == _bag(downtime.downtime_events(readings))


def test_ingest_restart_writes_each_row_once(spark, landed):
    root, early, late, readings = landed
    paths = _run(spark, root, [early, late], lambda s, p: sj.start_ingest(s, p))
    # A third start with nothing new must not write anything again.
    paths = _run(spark, root, [None], lambda s, p: sj.start_ingest(s, p))
    stored = spark.read.parquet(paths.out("facts"))
    assert stored.count() == readings.where("timestamp IS NOT NULL").count()
    assert spark.read.parquet(paths.out("quarantine")).count() == 1


def test_board_is_the_same_whatever_the_batches(spark, landed):
    root, early, late, readings = landed
    paths = _run(spark, root, [early, late], sj.start_machine_board)
    assert _bag(sj.read_machine_board(spark, paths)) == _bag(board.machine_board(board.hour_states(board.states(readings))))


def test_control_alerts_use_the_stored_bands(spark, make_readings):
    root = f"{shared_dir(spark)}/linewise-tests/{uuid.uuid4().hex}"
    history = make_readings([reading(i, temperature=60.0 + i % 2) for i in range(100)])
    arriving = make_readings([reading(200, temperature=60.5), reading(201, temperature=70.0)])
    paths = _run(spark, root, [arriving], lambda s, p: sj.start_spc_alerts(s, history, p))
    alert = spark.read.parquet(paths.out("spc_alerts")).collect()
    assert [(a["value"], a["limit_low"], a["limit_high"]) for a in alert] == [(70.0, 59.0, 62.0)]


def test_a_repeated_micro_batch_changes_nothing(spark, landed):
    root, early, late, readings = landed

    def start(stream, paths):
        return [sj.start_oee_daily(stream, paths), sj.start_downtime_events(stream, paths)]

    paths = _run(spark, root, [early, late], start)
    # Rows that a failed attempt at the same batch left beside those of the next one.
    for name in ("oee_daily", "downtime_events"):
        stored = spark.read.parquet(paths.out(name))
        again = spark.createDataFrame(stored.collect()[::2], stored.schema)
        again.write.mode("append").parquet(paths.out(name))
    assert _bag(sj.read_oee_daily(spark, paths)) == _bag(oee.oee_daily(readings))
    assert _bag(sj.read_downtime_events(spark, paths)) == _bag(downtime.downtime_events(readings))


def test_stoppages_survive_an_unfinished_attempt(spark, landed):
    root, early, late, readings = landed
    paths = _run(spark, root, [early], sj.start_downtime_events)
    rows_dir = paths.out("downtime_events_rows")
    first = spark.read.parquet(rows_dir)
    next_batch = first.agg({"batch_id": "max"}).first()[0] + 1
    # Half of the rows that the next batch will bring, from an attempt that never completed.
    lost = late.where("msg_id % 2 = 0").selectExpr(
        "machine_id", "timestamp", "msg_id", "status = 'DOWN' AS is_down", "1L AS copies", f"{next_batch}L AS batch_id",
        "date_diff(to_date(timestamp), DATE'1970-01-01') * 24 + hour(timestamp) AS hour",
    )
    lost.write.mode("append").partitionBy("hour").parquet(rows_dir)
    paths = _run(spark, root, [late.coalesce(1)], sj.start_downtime_events)
    late_rows = spark.read.parquet(rows_dir).where(f"batch_id >= {next_batch}")
    assert late_rows.agg({"batch_id": "max"}).first()[0] == next_batch
    assert _bag(sj.read_downtime_events(spark, paths)) == _bag(downtime.downtime_events(readings))


def test_touched_hours_are_shuffled_once(spark, make_readings):
    rows = make_readings([reading(0)]).selectExpr("machine_id", "msg_id AS hour", "timestamp", "msg_id", "status = 'DOWN' AS is_down", "units_produced AS copies", "good_units AS batch_id")
    runs = sj.chunk_runs(sj._counted(rows), "is_down", chunk="hour")
    assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
