"""Composed jobs on a small hand-made table folder: load, feeds, upserts, end-to-end run."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from builders import BASE, reading

from linewise import jobs
from linewise.plans import merge
from linewise.schema import MACHINES_SCHEMA
from linewise.session import latest_version, new_version, shared_dir


def _rows():
    rows = [reading(i, status="DOWN" if 10 <= i < 14 else "RUNNING", temperature=60.0 + (i % 5)) for i in range(40)]
    rows += [reading(5, msg_id=100005)]  # an exact copy of minute 5
    rows += [reading(41, status=None, msg_id=9001), reading(42, machine=None, msg_id=9002), reading(43, null_time=True, msg_id=9003)]
    rows += [reading(i, machine="m1 ", msg_id=7000 + i, temperature=float("nan")) for i in range(3)]
    return rows


@pytest.fixture()
def folder(spark, make_readings, spec_limits):
    root = f"{shared_dir(spark)}/linewise-tests/{uuid.uuid4().hex}"
    make_readings(_rows()).write.parquet(f"{root}/readings.parquet")
    spec_limits.write.parquet(f"{root}/spec_limits.parquet")
    machines = [("M1", "P1", "CNC", "X", 4.0, dt.date(2026, 1, 1), None, "a note, with a comma")]
    spark.createDataFrame(machines, MACHINES_SCHEMA).write.parquet(f"{root}/machines.parquet")
    return root


def test_upsert_keeps_latest_arrival_whatever_the_batches(spark, make_readings, folder):
    late = BASE + dt.timedelta(days=2)
    rows = [
        reading(0, status="RUNNING", msg_id=1),
        reading(0, status="DOWN", msg_id=2, received_delay_s=3600 * 30),
        reading(1, status="IDLE", msg_id=3),
        reading(1, status="IDLE", msg_id=3),
        reading(2, status=None, msg_id=4),
        reading(0, at=late, msg_id=5),
    ]
    readings = make_readings(rows)
    path = f"{folder}/merged"
    log = merge.merge_by_arrival_day(spark, readings, path)
    final = sorted((r["timestamp"], r["msg_id"], r["status"]) for r in merge.read_merged(spark, path).collect())
    assert final == [(BASE, 2, "DOWN"), (BASE + dt.timedelta(minutes=1), 3, "IDLE"), (late, 5, "RUNNING")]
    assert [(x["inserted"], x["replaced"], x["rejected"]) for x in log] == [(2, 0, 1), (0, 1, 0), (1, 0, 0)]
    # Applying the last batch again changes nothing.
    again = merge.apply_batch(spark, readings.where("msg_id = 2"), path, label="again")
    assert (again["inserted"], again["replaced"]) == (0, 0)
    assert sorted((r["timestamp"], r["msg_id"]) for r in merge.read_merged(spark, path).collect()) == [(t, m) for t, m, _ in final]


def test_upsert_of_rejected_and_repeated_batches(spark, make_readings, folder):
    path = f"{folder}/merged-again"
    rejected, valid = reading(0, status=None, msg_id=1), reading(0, msg_id=2, received_delay_s=86400)
    assert merge.merge_by_arrival_day(spark, make_readings([rejected]), path)[0]["rejected"] == 1
    assert merge.read_merged(spark, path).count() == 0
    for inserted in (1, 0, 0):
        log = merge.merge_by_arrival_day(spark, make_readings([rejected, valid]), path)
        assert [x["inserted"] for x in log] == [0, inserted]
    assert spark.read.parquet(path).select("version").distinct().count() == 1
    assert spark.read.parquet(f"{path}_batches").count() == 7


def test_an_interrupted_upsert_loses_nothing(spark, make_readings, folder):
    path = f"{folder}/interrupted"
    first = make_readings([reading(i, msg_id=i) for i in range(100)])
    second = make_readings([reading(i, msg_id=i, received_delay_s=86400) for i in range(90, 110)])
    merge.apply_batch(spark, first, path, "first")
    # Part of what the second batch writes, as left behind by a session that died before the end.
    merged = first.union(second).where("msg_id % 4 = 0").selectExpr("*", "to_date(timestamp) AS day")
    merged.select(*merge.MERGED_COLUMNS, "day").write.partitionBy("day").parquet(new_version(path)[1])
    assert merge.read_merged(spark, path).count() == 100
    assert merge.apply_batch(spark, second, path, "second")["inserted"] == 10
    assert sorted(r["msg_id"] for r in merge.read_merged(spark, path).collect()) == list(range(110))


def test_a_late_reading_is_stored_without_its_day(spark, make_readings, folder):
    path = f"{folder}/late"
    rows = [reading(i, msg_id=i) for i in range(50)]
    merge.merge_by_arrival_day(spark, make_readings([*rows, reading(60, msg_id=60, received_delay_s=86400)]), path)
    assert spark.read.parquet(path).count() == merge.read_merged(spark, path).count() == 51


def test_late_readings_show_in_the_refreshed_feeds(spark, make_readings, spec_limits):
    root = f"{shared_dir(spark)}/linewise-tests/{uuid.uuid4().hex}"
    rows = [reading(i) for i in range(5)] + [reading(1), reading(9, status="DOWN", received_delay_s=2 * 86400)]
    make_readings(rows).write.parquet(f"{root}/readings.parquet")
    spec_limits.write.parquet(f"{root}/spec_limits.parquet")
    changed = {r["feed"]: tuple(r)[1:] for r in jobs.refresh_feeds(spark, root).collect()}
    assert changed["sensor_data"] == (6, 7, 0, 1) and changed["downtime_events"] == (0, 1, 0, 1)
    assert all(before - removed + added == after for before, after, removed, added in changed.values())


def test_unknown_machines_are_stored_beside_the_enriched_readings(spark, folder):
    enriched = jobs.machine_enrich(spark, folder)
    assert {r["machine_id"] for r in enriched.select("machine_id").distinct().collect()} == {"M1"}
    report = spark.read.parquet(latest_version(spark, jobs._output_root(spark, "machine_enrich", folder)) + "/unknown_machines")
    assert sum(r[1] for r in report.where("machine_id = 'm1 '").collect()) == 3


def test_report_figures_add_up_to_the_feeds(spark, folder):
    days = jobs.report_machine_days(spark, folder).collect()
    assert {(r["machine_id"], r["weekday"], r["readings"], r["stoppages"], r["downtime_min"]) for r in days if r["machine_id"]} == {
        ("M1", "Mon", 41, 1, 4),
        ("m1 ", "Mon", 3, 0, 0),
    }
    assert spark.table("report_date").count() == 1
