"""Losses, capability, concurrent stoppages, run rules, defect risk and the clean table, on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from builders import BASE, reading

from linewise.operators import capability, concurrency, defect_risk, losses, run_rules
from linewise.plans import clean
from linewise.schema import MACHINES_SCHEMA
from linewise.session import shared_dir


def _at(minute, second=0):
    return BASE + dt.timedelta(minutes=minute, seconds=second)


@pytest.fixture()
def make_machines(spark):
    def build(*rows):
        full = [(m, plant, "CNC", "model", ideal, dt.date(2020, 1, 1), None, None) for m, plant, ideal in rows]
        return spark.createDataFrame(full, MACHINES_SCHEMA)

    return build


def test_losses_add_up_to_planned_minutes(make_readings):
    rows = [
        reading(0, units=12, good=11),
        reading(1, units=9, good=9),
        reading(2, status="DOWN", units=0, good=0),
        reading(3, status="Idle", units=None, good=None),
        reading(4, status=None, units=0, good=0),
        reading(5, status="IDLE", planned=0),
        reading(6, machine="M2", ideal=None),
    ]
    m1, m2 = sorted(losses.oee_losses(make_readings(rows)).collect())
    # 21 units at 4 seconds take 1.4 of the 2 running minutes; one of them was defective.
    assert (m1["planned_min"], m1["down_min"], m1["idle_min"], m1["other_min"]) == (5, 1, 0, 2)
    assert [m1[c] for c in ("speed_loss_min", "quality_loss_min", "productive_min")] == pytest.approx([0.6, 4 / 60, 80 / 60])
    assert (m2["planned_min"], m2["speed_loss_min"], m2["productive_min"]) == (1, None, None)


def test_energy_skips_missing_values(make_readings):
    rows = [
        reading(0, energy=8.0, good=4),
        reading(1, energy=float("nan"), good=None),
        reading(2, status="running", energy=1.0, good=0),
        reading(3, machine="M2", energy=None, good=0),
    ]
    m1, m2 = sorted(losses.energy_daily(make_readings(rows)).collect())
    assert tuple(m1[2:]) == (9.0, 1.0, 4, 2.25)
    assert tuple(m2[2:]) == (None, None, 0, None)


def test_capability_of_steady_and_off_centre_sensors(make_readings, spec_limits):
    rows = [reading(i, temperature=t, pressure=6.0, flow_rate=None) for i, t in enumerate((75.0, 79.0, float("nan")))]
    found = {r["sensor"]: r for r in capability.process_capability(make_readings(rows), spec_limits).collect()}
    assert set(found) == {"temperature", "pressure", "motor_current", "energy"}
    hot = found["temperature"]
    assert (hot["n"], hot["mean"], hot["sigma"], hot["breaches"]) == (2, 77.0, 2.0, 1)
    assert (hot["cp"], hot["cpk"]) == pytest.approx((33 / 12, 1 / 6))
    assert (found["pressure"]["sigma"], found["pressure"]["cp"], found["pressure"]["cpk"]) == (0.0, None, None)


def test_machines_down_at_the_same_time(spark, make_machines):
    events = [
        ("M1", _at(0), _at(9)),
        ("M2", _at(5), _at(6)),
        # Stops at the moment M1 recovers, and stays down past midnight.
        ("M3", _at(10), _at(1100)),
        # Overlaps itself through the seconds of its clock.
        ("M2", _at(2000, 30), _at(2001, 30)),
        ("M2", _at(2002), _at(2002)),
        ("unknown", _at(0), _at(50)),
        ("M4", _at(0), _at(0)),
    ]
    down = spark.createDataFrame(events, "machine_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    machines = make_machines(("M1", "P1", None), ("M2", "P1", None), ("M3", "P1", None), ("M4", "P2", None))
    found = sorted(tuple(r) for r in concurrency.concurrent_stoppages(down, machines).collect())
    assert found == [
        ("P1", _at(0), _at(5), 1),
        ("P1", _at(5), _at(7), 2),
        ("P1", _at(7), _at(1101), 1),
        ("P1", _at(2000, 30), _at(2003), 1),
        ("P2", _at(0), _at(1), 1),
    ]


@pytest.mark.parametrize("block", [100_000, 8, 13])
def test_run_rules_do_not_depend_on_blocks(make_readings, monkeypatch, block):
    monkeypatch.setattr(run_rules, "BLOCK", block)
    # 90 values around 0 with a deviation near 1, one spike, then nine in a row above the centre.
    values = [(-1.0) ** i for i in range(90)] + [9.0, -9.0] + [0.5] * 9 + [-1.0, -0.5, -0.5]
    rows = [reading(i, temperature=v, pressure=5.0, energy=None, flow_rate=None, motor_current=None) for i, v in enumerate(values)]
    # A copy of a reading counts as a value of its own.
    rows.append(rows[95])
    found = sorted(tuple(r)[1:] for r in run_rules.spc_run_rules(make_readings(rows)).collect())
    assert found == [
        ("temperature", 1, "HIGH", _at(90), _at(90), 1),
        ("temperature", 1, "LOW", _at(91), _at(91), 1),
        ("temperature", 4, "HIGH", _at(98), _at(100), 3),
    ]


def test_defect_risk_follows_the_sensors(make_readings, spec_limits):
    good = [reading(i, units=100, good=99) for i in range(60)]
    hot = [reading(100 + i, temperature=90.0, units=100, good=80) for i in range(20)]
    odd = [reading(200, units=0, good=0), reading(201, units=5, good=9), reading(202, units=None, temperature=None)]
    risks = {r["msg_id"]: r["defect_risk"] for r in defect_risk.defect_risk(make_readings(good + hot + odd), spec_limits).collect()}
    assert len(risks) == 83 and all(0 < r < 1 for r in risks.values())
    assert risks[100000] == pytest.approx(0.01, rel=0.05) and risks[100100] == pytest.approx(0.2, rel=0.05)
    assert risks[100200] == risks[100201] == risks[100000]
    assert 100 * sum(r for m, r in risks.items() if m < 100200) == pytest.approx(60 + 400, rel=0.02)
    flawless = defect_risk.defect_risk(make_readings([reading(0, units=5, good=5)]), spec_limits)
    assert [r["defect_risk"] for r in flawless.collect()] == [None]
    assert defect_risk.defect_risk(make_readings([]), spec_limits).count() == 0


def test_clean_table_with_quarantine_and_counts(spark, make_readings, make_machines):
    rows = [
        reading(0, machine=" m1", status="running ", temperature=float("nan"), at=_at(0, 41)),
        reading(0, machine="M1", status="DOWN", msg_id=7, received_delay_s=90),
        reading(960, machine="M1", ideal=5.0),
        reading(1, machine="M9"),
        reading(1, machine="twin"),
        reading(1, status="BROKEN"),
        reading(1, null_time=True),
    ]
    machines = make_machines(("M1", "P7", None), ("Twin", "P1", 3.0), ("TWIN", "P1", 3.0))
    root = f"{shared_dir(spark)}/linewise-tests/{uuid.uuid4().hex}"
    for _ in range(2):
        table = sorted(clean.store_clean_readings(spark, make_readings(rows), machines, root).collect(), key=lambda r: r["timestamp"])
    assert [(r["machine_id"], r["timestamp"], r["msg_id"], r["status"], r["planned"]) for r in table] == [
        ("M1", _at(0), 7, "DOWN", 1),
        ("M1", _at(960), 100960, "RUNNING", 0),
    ]
    assert {(r["plant_id"], r["ideal_cycle_time_sec"]) for r in table} == {("P7", 4.0), ("P7", 5.0)}
    assert tuple(clean.read_clean(spark, root, "counts").first()) == (2, 1, 4)
    reasons = sorted(r["reason"] for r in clean.read_clean(spark, root, "quarantine").collect())
    assert reasons == ["ambiguous_machine", "null_timestamp", "unknown_machine", "unknown_status"]
