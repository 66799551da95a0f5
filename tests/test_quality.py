"""Data-quality reports, quantile bounds, dimensions, and a hot-key workload."""

from __future__ import annotations

import datetime as dt
import random

from builders import BASE, reading

from linewise.operators import dims, downtime, quality
from linewise.schema import MACHINES_SCHEMA


def test_gaps_match_brute_force(make_readings):
    rng = random.Random(5)
    rows, seen = [], {}
    msg = 0
    for machine in ("M1", "M2"):
        t = BASE
        for _ in range(700):
            t += dt.timedelta(seconds=rng.choice([60, 60, 60, 120, 13, 5400, 86400]))
            msg += 1
            rows.append(reading(0, machine=machine, at=t, msg_id=msg))
            if rng.random() < 0.1:
                rows.append(reading(0, machine=machine, at=t, msg_id=msg))
            seen.setdefault(machine, set()).add(t)
    want = []
    for m, stamps in seen.items():
        s = sorted(stamps)
        for a, b in zip(s, s[1:]):
            secs = (b - a).total_seconds()
            if secs > 60:
                want.append((m, a, b, int(secs // 60) - 1))
    got = sorted(tuple(r) for r in quality.reading_gaps(make_readings(rows)).collect())
    assert got == sorted(want)


def test_duplicates_count_copies_messages_and_versions(make_readings):
    nan = float("nan")
    rows = [
        reading(0, msg_id=1, temperature=nan),
        reading(0, msg_id=1, temperature=nan),  # an exact re-delivery
        reading(0, msg_id=2, temperature=nan, received_delay_s=50),  # a resend: same content
        reading(0, msg_id=3, status="DOWN", received_delay_s=90),  # a correction
        reading(1, msg_id=4),
    ]
    got = quality.duplicate_readings(make_readings(rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["copies"], r["messages"], r["versions"]) == (4, 3, 2)
    assert r["last_received"] - r["first_received"] == dt.timedelta(seconds=85)


def test_late_readings_and_unknown_machines(spark, make_readings):
    rows = [
        reading(0, received_delay_s=10),
        reading(1, received_delay_s=3601),
        reading(2, received_delay_s=-30),
        reading(3, machine="m1", received_delay_s=7200.5),
        reading(4, machine="M1 ", msg_id=77),
    ]
    r = make_readings(rows)
    late = quality.late_readings(r).first()
    assert (late["rows"], late["late_rows"], late["max_lag_sec"]) == (5, 2, 7200)
    machines = spark.createDataFrame([("M1", "P1", "CNC", "X", 4.0, dt.date(2026, 1, 1), None, None)], MACHINES_SCHEMA)
    unknown = sorted((x["machine_id"], x["rows"]) for x in quality.unknown_machines(r, machines).collect())
    assert unknown == [("M1 ", 1), ("m1", 1)]
    dim = {x["machine_id"]: x["registered"] for x in dims.machine_dim(r, machines).collect()}
    assert dim == {"M1": True, "m1": False, "M1 ": False}


def test_quantiles_are_values_within_rank_error(make_readings):
    rng = random.Random(3)
    temps = [round(rng.gauss(60, 4), 2) for _ in range(5000)]
    r = make_readings([reading(i % 1400, temperature=t, msg_id=i) for i, t in enumerate(temps)])
    got = {x["sensor"]: x for x in quality.sensor_quantiles(r).collect()}
    t = got["temperature"]
    n = len(temps)
    assert t["n"] == n
    for q, v in ((0.5, t["p50"]), (0.95, t["p95"])):
        assert v in temps
        assert sum(x < v for x in temps) <= (q + 0.01) * n
        assert sum(x <= v for x in temps) >= (q - 0.01) * n


def test_date_dimension_has_no_gaps(make_readings):
    rows = [reading(0), reading(0, at=BASE + dt.timedelta(days=3), msg_id=9)]
    got = [(x["date"], x["weekday"]) for x in dims.date_dim(make_readings(rows)).orderBy("date").collect()]
    assert got == [(dt.date(2026, 6, d), w) for d, w in zip(range(1, 5), ["Mon", "Tue", "Wed", "Thu"])]


def test_hot_machine_and_flood_of_copies(make_readings):
    # One machine sends most rows, and one of its messages is delivered hundreds of times.
    rows = [reading(i % 3000, status="DOWN" if (i // 50) % 3 == 0 else "RUNNING", machine="HOT", msg_id=i) for i in range(3000)]
    rows += [reading(10, status="DOWN", machine="HOT", msg_id=10)] * 800
    rows += [reading(i, machine="COLD", msg_id=90000 + i) for i in range(20)]
    events = downtime.downtime_events(make_readings(rows))
    got = {(r["machine_id"], r["start_time"]): r["duration_min"] for r in events.collect()}
    assert got[("HOT", BASE)] == 50 + 800
    assert got[("HOT", BASE + dt.timedelta(minutes=150))] == 50
    assert sum(v for (m, _), v in got.items() if m == "HOT") == 1000 + 800
    dup = quality.duplicate_readings(make_readings(rows)).collect()
    assert [(d["copies"], d["messages"], d["versions"]) for d in dup] == [(801, 1, 1)]
