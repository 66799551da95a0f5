"""Reports over one small morning whose figures are worked out by hand."""

from __future__ import annotations

import uuid

import pytest
from builders import BASE, reading

from linewise.operators import alerts as al
from linewise.operators import downtime, oee, quality, spc

DAY = BASE.date()


@pytest.fixture(scope="module")
def morning(make_readings):
    """M1 runs four minutes at its ideal speed and stops for one; M2 runs two at half speed with too much current."""
    rows = [reading(i, units=10, good=9, ideal=6.0) for i in range(4)]
    rows.append(reading(4, status="DOWN", units=0, good=0, ideal=6.0))
    for i, temperature in enumerate((50.0, 70.0)):
        rows.append(reading(i, machine="M2", units=5, good=5, ideal=6.0, temperature=temperature, motor_current=30.0))
    return make_readings(rows)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_oee_reports(morning):
    daily = oee.oee_daily(morning)
    assert _rows(daily, "machine_id", "availability", "performance", "quality", "oee") == [
        ("M1", 0.8, 1.0, 0.9, 0.72),
        ("M2", 1.0, 0.5, 1.0, 0.5),
    ]
    assert _rows(oee.oee_trend(daily), "machine_id", "oee_pct", "target_pct") == [("M1", 72.0, 85.0), ("M2", 50.0, 85.0)]
    assert _rows(oee.oee_components(daily), "machine_id", "availability_pct", "performance_pct", "quality_pct") == [
        ("M1", 80.0, 100.0, 90.0),
        ("M2", 100.0, 50.0, 100.0),
    ]
    assert _rows(oee.worst_oee_days(daily), "rank", "machine_id", "day", "oee") == [(1, "M2", DAY, 0.5), (2, "M1", DAY, 0.72)]
    assert _rows(oee.cycle_loss_by_machine(morning), "machine_id", "hours", "units", "slow_hours", "lost_sec") == [
        ("M1", 1, 40, 0, 0.0),
        ("M2", 1, 10, 1, 60.0),
    ]


def test_stoppage_reports(morning):
    events = downtime.downtime_events(morning)
    assert _rows(downtime.downtime_daily(events), "machine_id", "day", "stoppages", "downtime_min", "longest_min") == [("M1", DAY, 1, 1, 1)]
    assert _rows(downtime.longest_stoppages(events), "rank", "machine_id", "duration_min") == [(1, "M1", 1)]
    assert _rows(downtime.mtbf_mttr(morning, events), "machine_id", "running_min", "stoppages", "mtbf_min", "mttr_min") == [
        ("M1", 4, 1, 4.0, 1.0),
        ("M2", 2, 0, None, None),
    ]


def test_alert_reports(morning, spec_limits):
    feed = al.alert_feed(morning, spec_limits)
    assert _rows(al.alert_counts_daily(feed), "machine_id", "day", "type", "sensor", "alerts") == [("M2", DAY, "SPEC_BREACH", "motor_current", 2)]
    assert _rows(al.alert_counts_by_type(feed), "type", "sensor", "severity", "alerts") == [("SPEC_BREACH", "motor_current", "HIGH", 2)]
    assert _rows(al.drift_episodes(morning, spec_limits), "machine_id", "sensor", "readings") == [("M2", "motor_current", 2)]


def test_sensor_reports(morning):
    assert quality.sensor_trend(morning).count() == 7 * 5
    trend = quality.sensor_daily_trend(morning).where("machine_id = 'M2' AND sensor = 'temperature'")
    assert _rows(trend, "day", "n", "mean", "min_value", "max_value") == [(DAY, 2, 60.0, 50.0, 70.0)]
    assert _rows(quality.status_minutes_daily(morning), "machine_id", "status", "minutes", "planned_minutes") == [
        ("M1", "DOWN", 1, 1),
        ("M1", "RUNNING", 4, 4),
        ("M2", "RUNNING", 2, 2),
    ]


def test_limits_of_every_sensor(make_readings, spec_limits):
    readings = make_readings([reading(i, pressure=6.0 if i else 9.0) for i in range(21)])
    limits = spc.spc_limits_all_sensors(readings, spec_limits.where("sensor IN ('pressure', 'energy')"))
    # One value of 9 among twenty of 6: the mean is 6 + 3/21 and sigma 3 * sqrt(20) / 21.
    assert _rows(limits, "sensor", "n", "center_line", "ucl", "lcl", "out_of_control") == [
        ("energy", 21, 8.0, 8.0, 8.0, 0),
        ("pressure", 21, 6.143, 8.059, 4.226, 1),
    ]
