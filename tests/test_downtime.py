"""Stoppages as runs of DOWN rows: hand cases and a brute-force comparison."""

from __future__ import annotations

import datetime as dt
import random

from builders import BASE, reading

from linewise.operators import downtime


def _events(make_readings, rows):
    got = downtime.downtime_events(make_readings(rows)).collect()
    return sorted((r["machine_id"], r["start_time"], r["end_time"], r["duration_min"]) for r in got)


def _at(minute):
    return BASE + dt.timedelta(minutes=minute)


def test_runs_are_split_by_any_other_status(make_readings):
    statuses = ["RUNNING", "DOWN", "DOWN", "RUNNING", "DOWN", "IDLE", "DOWN", "DOWN"]
    rows = [reading(i, status=s) for i, s in enumerate(statuses)]
    got = _events(make_readings, rows)
    assert [g[3] for g in got] == [2, 1, 2]
    s = downtime.downtime_summary(downtime.downtime_events(make_readings(rows))).first()
    assert (s["stoppages"], s["total_downtime_min"], s["avg_stoppage_min"], s["longest_stoppage_min"]) == (3, 5, 1.7, 2)


def test_missing_minutes_do_not_split(make_readings):
    rows = [reading(240, status="DOWN"), reading(241, status="DOWN"), reading(270, status="DOWN")]
    assert _events(make_readings, rows) == [("M1", _at(240), _at(270), 3)]


def test_runs_cross_midnight_and_empty_days(make_readings):
    start = dt.datetime(2026, 6, 1, 23, 58)
    rows = [reading(0, status="DOWN", at=start + dt.timedelta(minutes=i), msg_id=i) for i in range(4)]
    # A whole day of DOWN, then a run that starts right after midnight two days on.
    rows += [reading(0, status="DOWN", at=dt.datetime(2026, 6, 3, 0, 0) + dt.timedelta(minutes=i), msg_id=100 + i) for i in range(3)]
    got = _events(make_readings, rows)
    assert got == [("M1", start, dt.datetime(2026, 6, 3, 0, 2), 7)]


def test_odd_spellings_and_null_status_break_runs(make_readings):
    rows = [reading(0, status="DOWN"), reading(1, status="down"), reading(2, status="DOWN"), reading(3, status=None), reading(4, status="DOWN ")]
    assert [g[3] for g in _events(make_readings, rows)] == [1, 1]


def test_copies_count_towards_length(make_readings):
    rows = [reading(0, status="DOWN", msg_id=1), reading(0, status="DOWN", msg_id=1), reading(1, status="DOWN", msg_id=2)]
    assert _events(make_readings, rows) == [("M1", _at(0), _at(1), 3)]


def test_never_down_has_no_rows(make_readings):
    rows = [reading(0), reading(1)]
    assert _events(make_readings, rows) == []


def test_pareto_ties_get_distinct_ranks(spark):
    summary = spark.createDataFrame([("B", 30), ("A", 40), ("C", 30)], "machine_id string, total_downtime_min long")
    got = sorted((r["rank"], r["machine_id"], r["cumulative_pct"]) for r in downtime.downtime_pareto(summary).collect())
    assert got == [(1, "A", 40.0), (2, "B", 70.0), (3, "C", 100.0)]


def _brute_force(rows):
    """Runs by scanning each machine's rows in (timestamp, msg_id) order."""
    out = []
    by_machine = {}
    for r in rows:
        if r[1] is not None:
            by_machine.setdefault(r[2], []).append(r)
    for m, rs in by_machine.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        run = None
        for r in rs:
            if r[4] == "DOWN":
                run = [r[1], r[1], 0] if run is None else run
                run[1] = r[1]
                run[2] += 1
            elif run is not None:
                out.append((m, *run))
                run = None
        if run is not None:
            out.append((m, *run))
    return sorted(tuple(x) for x in out)


def test_matches_brute_force_on_random_series(make_readings):
    rng = random.Random(11)
    rows = []
    msg = 0
    for machine in ("M1", "M2", "m1"):
        minute = 0
        for _ in range(900):
            minute += rng.choice([1, 1, 1, 1, 7, 300])
            status = rng.choice(["DOWN", "DOWN", "DOWN", "RUNNING", "IDLE", None, "SETUP"])
            msg += 1
            copies = rng.choice([1, 1, 1, 2, 3])
            for _ in range(copies):
                rows.append(reading(minute, status=status, machine=machine, msg_id=msg))
            if rng.random() < 0.05:
                # A resend of the same minute with another status and a new message id.
                msg += 1
                rows.append(reading(minute, status=rng.choice(["DOWN", "RUNNING"]), machine=machine, msg_id=msg))
    assert _events(make_readings, rows) == _brute_force(rows)


def test_running_totals_distributed_path_matches_small_path(spark, monkeypatch):
    from pyspark.sql import functions as F

    from linewise.operators import sequence

    rng = random.Random(2)
    rows = [(f"k{i:05d}", rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v long")
    order = [F.col("v").desc(), F.col("k").asc()]
    small = sorted(tuple(r) for r in sequence.running_totals(df, order, ["v"]).collect())
    monkeypatch.setattr(sequence, "SMALL_TABLE_ROWS", 10)
    large = sorted(tuple(r) for r in sequence.running_totals(df, order, ["v"], partitions=7).collect())
    assert small == large
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    before, want = 0, {}
    for k, v in ranked:
        want[k] = before
        before += v
    assert {r[0]: r[2] for r in small} == want


def test_results_do_not_depend_on_row_order_or_partitioning(spark, make_readings):
    from pyspark.sql import functions as F

    from linewise.operators import oee

    rng = random.Random(9)
    rows = []
    for m in ("M1", "M2", "M3"):
        for i in range(600):
            status = rng.choice(["DOWN", "DOWN", "RUNNING", "IDLE", None])
            rows.append(reading(i * 3 + rng.choice([0, 1]), status=status, machine=m, msg_id=len(rows) + 1))
            if rng.random() < 0.05:
                rows.append(rows[-1])
    base = make_readings(rows)
    shuffled = base.orderBy(F.rand(4)).repartition(5)

    def snapshot(df):
        events = sorted(map(tuple, downtime.downtime_events(df).collect()))
        daily = sorted(map(tuple, oee.oee_daily(df).collect()))
        return events, daily

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        first = snapshot(base)
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = snapshot(shuffled)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second
    assert sum(e[3] for e in first[0]) == sum(1 for r in rows if r[4] == "DOWN")
