"""Control limits, spec and control alerts, and the thinned chart series."""

from __future__ import annotations

import statistics

from builders import reading

from linewise.operators import alerts as al
from linewise.operators import spc


def test_both_alert_kinds_on_one_reading(make_readings, spec_limits):
    rows = [reading(i, temperature=60.0) for i in range(10)] + [reading(10, temperature=93.0)]
    r = make_readings(rows)
    lim = spc.spc_limits(r).first()
    assert (lim["n"], lim["center_line"], lim["ucl"], lim["lcl"]) == (11, 63.0, 91.46, 34.54)
    feed = al.alert_feed(r, spec_limits).collect()
    kinds = sorted((a["type"], a["severity"], a["value"]) for a in feed)
    assert kinds == [("SPC_OUT_OF_CONTROL", "MEDIUM", 93.0), ("SPEC_BREACH", "HIGH", 93.0)]
    spc_alert = [a for a in feed if a["type"] == "SPC_OUT_OF_CONTROL"][0]
    assert (spc_alert["limit_low"], spc_alert["limit_high"]) == (34.54, 91.46)
    assert spc.spc_violation_count(r).first()["violations"] == 1


def test_flat_sensor_has_no_flag_and_alert_feed_keeps_columns(make_readings, spec_limits):
    r = make_readings([reading(i, temperature=60.0) for i in range(5)])
    lim = spc.spc_limits(r).first()
    assert (lim["sigma"], lim["ucl"], lim["lcl"]) == (0.0, 60.0, 60.0)
    feed = al.alert_feed(r, spec_limits)
    assert feed.count() == 0
    assert feed.columns == ["timestamp", "machine_id", "type", "sensor", "value", "limit_low", "limit_high", "severity"]
    assert spc.spc_violation_count(r).first()["violations"] == 0


def test_many_equal_values_are_inside_their_band(make_readings, spec_limits):
    # The sum of a thousand times 61.37 is not a thousand times 61.37.
    r = make_readings([reading(i, temperature=61.37, pressure=6.173) for i in range(1000)])
    lim = spc.spc_limits(r).first()
    assert (lim["sigma"], lim["center_line"], lim["ucl"], lim["lcl"]) == (0.0, 61.37, 61.37, 61.37)
    assert spc.spc_temperature(r).where("out_of_control = 1").count() == 0
    sensors = {x["sensor"]: x for x in spc.spc_limits_all_sensors(r, spec_limits).collect()}
    assert (sensors["pressure"]["sigma"], sensors["pressure"]["out_of_control"]) == (0.0, 0)
    assert spc.spc_limits_iterative(r).first()["removed"] == 0


def test_alerts_less_than_ten_minutes_apart_are_one_episode(make_readings, spec_limits):
    hot = [0, 5, 5, 14, 24, 40]
    rows = [reading(m, temperature=80.0 + m, msg_id=i) for i, m in enumerate(hot)] + [reading(7, temperature=60.0)]
    got = al.debounced(al.spec_alerts(make_readings(rows), spec_limits)).orderBy("first_alert").collect()
    assert [(x["first_alert"].minute, x["last_alert"].minute, x["alerts"], x["min_value"], x["max_value"]) for x in got] == [
        (0, 14, 4, 80.0, 94.0),
        (24, 24, 1, 104.0, 104.0),
        (40, 40, 1, 120.0, 120.0),
    ]


def test_warnings_come_from_the_hour_before_a_stoppage(make_readings, spec_limits):
    from linewise.operators.downtime import downtime_events

    rows = [reading(m, status="DOWN" if m in (70, 200) else "RUNNING", temperature=90.0 if m in (9, 10, 30, 70, 71) else 60.0) for m in range(0, 201)]
    readings = make_readings(rows)
    got = al.stoppage_warnings(downtime_events(readings), al.spec_alerts(readings, spec_limits)).orderBy("start_time").collect()
    assert [(x["spec_alerts"], x["spc_alerts"], x["lead_min"]) for x in got] == [(2, 0, 60), (0, 0, None)]


def test_null_and_nan_temperatures_keep_rows_unflagged(make_readings):
    r = make_readings([reading(0, temperature=60.0), reading(1, temperature=62.0), reading(2, temperature=None), reading(3, temperature=float("nan"))])
    rows = spc.spc_temperature(r).collect()
    assert len(rows) == 4
    assert {x["center_line"] for x in rows} == {61.0}
    assert {(x["ucl"], x["lcl"]) for x in rows} == {(64.0, 58.0)}
    assert sum(x["out_of_control"] for x in rows) == 0
    assert sorted(x["temperature"] is None for x in rows) == [False, False, True, True]


def test_spec_boundaries(make_readings, spec_limits):
    rows = [
        reading(0, temperature=45.0),
        reading(1, temperature=78.0),
        reading(2, temperature=44.99),
        reading(3, temperature=78.01),
        reading(4, temperature=None),
        reading(5, temperature=float("nan")),
        reading(6, temperature=99.0, status="DOWN"),
    ]
    got = sorted(a["value"] for a in al.spec_alerts(make_readings(rows), spec_limits).collect())
    assert got == [44.99, 78.01]


def test_out_of_spec_flag_counts_sensors(make_readings, spec_limits):
    rows = [
        reading(0, temperature=90.0, pressure=1.0),
        reading(1, temperature=90.0, status="IDLE"),
        reading(2),
        reading(3, temperature=float("nan"), flow_rate=None),
    ]
    got = sorted((x["timestamp"].minute, x["out_of_spec"], x["sensors_out"]) for x in al.out_of_spec_flag(make_readings(rows), spec_limits).collect())
    assert got == [(0, True, 2), (1, False, 0), (2, False, 0), (3, False, 0)]


def test_chart_series_keeps_every_fifteenth_point_of_first_machine(make_readings):
    rows = [reading(i, machine="B") for i in range(31)] + [reading(i, machine="C", msg_id=5000 + i) for i in range(5)]
    got = spc.spc_chart_series(make_readings(rows)).collect()
    assert sorted(x["position"] for x in got) == [1, 16, 31]
    assert {x["machine_id"] for x in got} == {"B"}


def test_chart_positions_count_copies(make_readings):
    rows = []
    for i in range(20):
        rows += [reading(i, msg_id=i)] * (3 if i == 2 else 1)
    got = sorted((x["position"], x["timestamp"].minute) for x in spc.spc_chart_series(make_readings(rows)).collect())
    # Positions 1..22: minute 2 holds 3..5, so position 16 is minute 13.
    assert got == [(1, 0), (16, 13)]


def test_chart_positions_of_a_flood_expand_in_blocks(make_readings, monkeypatch):
    from linewise.operators import sequence

    rows = [reading(i, msg_id=i) for i in range(10)] + [reading(3, msg_id=3)] * 120
    r = make_readings(rows)
    whole = sorted(x["position"] for x in spc.spc_chart_series(r).collect())
    monkeypatch.setattr(sequence, "HOT_RANGE", 2)
    blocks = sorted(x["position"] for x in spc.spc_chart_series(r).collect())
    assert blocks == whole == list(range(1, 131, 15))


def test_iterative_limits_drop_outliers_until_stable(make_readings):
    temps = [60.0 + (i % 7) * 0.5 for i in range(60)] + [95.0, 20.0]
    r = make_readings([reading(i, temperature=t) for i, t in enumerate(temps)])
    got = spc.spc_limits_iterative(r).first()
    kept = list(temps)
    rounds = 0
    while True:
        rounds += 1
        mean, sd = statistics.fmean(kept), statistics.pstdev(kept)
        nxt = [t for t in kept if mean - 3 * sd <= t <= mean + 3 * sd]
        if len(nxt) == len(kept):
            break
        kept = nxt
    assert (got["rounds"], got["n"], got["removed"]) == (rounds, len(kept), len(temps) - len(kept))
    assert abs(got["sigma"] - statistics.pstdev(kept)) < 1e-9
