"""Daily OEE and hourly cycle time on hand-worked cases."""

from __future__ import annotations

import datetime as dt

from builders import BASE, reading

from linewise.operators import oee


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_plain_oee_and_cycle(make_readings):
    r = make_readings([reading(0), reading(1), reading(2), reading(3, status="DOWN", units=0, good=0)])
    d = _one(oee.oee_daily(r))
    assert (d["running_min"], d["planned_min"], d["total_units"], d["good_units"]) == (3, 4, 36, 33)
    assert (d["availability"], d["performance"], d["quality"], d["oee"]) == (0.75, 0.8, 0.9167, 0.55)
    c = _one(oee.cycle_time_hourly(r))
    assert (c["hour"], c["units"], c["actual_cycle_sec"], c["cycle_loss_sec"]) == ("2026-06-01 06:00", 36, 5.0, 1.0)


def test_lost_day_has_null_running_minutes_and_ratios(make_readings):
    r = make_readings([reading(i, status="DOWN", units=0, good=0) for i in range(3)])
    d = _one(oee.oee_daily(r))
    assert d["running_min"] is None
    assert (d["availability"], d["performance"], d["quality"], d["oee"]) == (None, None, None, None)
    assert oee.cycle_time_hourly(r).count() == 0


def test_no_output_and_unplanned_running(make_readings):
    d = _one(oee.oee_daily(make_readings([reading(0, units=0, good=0), reading(1, units=0, good=0)])))
    assert (d["availability"], d["performance"], d["quality"], d["oee"]) == (1.0, 0.0, None, None)
    d = _one(oee.oee_daily(make_readings([reading(0, planned=0, units=12, good=12)])))
    assert (d["availability"], d["performance"], d["oee"]) == (None, 0.8, None)


def test_over_speed_is_not_capped(make_readings):
    r = make_readings([reading(0, units=20, good=20)])
    assert _one(oee.oee_daily(r))["performance"] == 1.3333
    c = _one(oee.cycle_time_hourly(r))
    assert (c["actual_cycle_sec"], c["cycle_loss_sec"]) == (3.0, -1.0)


def test_rounding_of_906_of_960(make_readings):
    rows = [reading(i, units=1, good=1) for i in range(906)] + [reading(906 + i, status="DOWN", units=0, good=0) for i in range(54)]
    assert _one(oee.oee_daily(make_readings(rows)))["availability"] == 0.9437


def test_hour_with_units_but_no_running_row_stays(make_readings):
    r = make_readings([reading(0, status="IDLE", units=5, good=5)])
    c = _one(oee.cycle_time_hourly(r))
    assert (c["units"], c["actual_cycle_sec"], c["cycle_loss_sec"]) == (5, None, None)


def test_odd_statuses_and_null_time_are_handled_as_stored(make_readings):
    rows = [reading(0, status="running"), reading(1), reading(2, status=None), reading(0, null_time=True, msg_id=7)]
    d = _one(oee.oee_daily(make_readings(rows)))
    assert (d["running_min"], d["planned_min"]) == (1, 3)


def test_hourly_units_sum_to_daily_units(make_readings):
    rows = [reading(i * 7, units=i % 5, good=i % 4) for i in range(300)]
    r = make_readings(rows)
    daily = {(x["machine_id"], x["day"]): x["total_units"] for x in oee.oee_daily(r).collect()}
    hourly = {}
    for x in oee.hourly_groups(oee.hourly_sums(r)).collect():
        key = (x["machine_id"], dt.date.fromisoformat(x["hour"][:10]))
        hourly[key] = hourly.get(key, 0) + x["units"]
    assert hourly == {k: v for k, v in daily.items() if v}


def test_means_are_of_rounded_daily_values(make_readings):
    days = []
    for day in range(3):
        start = BASE + dt.timedelta(days=day)
        days += [reading(0, at=start + dt.timedelta(minutes=i), msg_id=day * 100 + i, units=12, good=12 - day) for i in range(10)]
        days += [reading(0, at=start + dt.timedelta(minutes=10 + i), msg_id=day * 100 + 50 + i, status="DOWN", units=0, good=0) for i in range(day + 1)]
    s = _one(oee.machine_oee_summary(oee.oee_daily(make_readings(days))))
    # Daily availability 10/11, 10/12, 10/13 -> 0.9091, 0.8333, 0.7692; mean 0.8372.
    assert s["availability"] == 0.837


def test_target_streaks_need_calendar_consecutive_days(spark):
    rows = [
        ("M1", dt.date(2026, 6, 1), 0.80),
        ("M1", dt.date(2026, 6, 2), 0.70),
        ("M1", dt.date(2026, 6, 3), 0.85),
        ("M1", dt.date(2026, 6, 4), 0.50),
        ("M1", dt.date(2026, 6, 6), 0.40),
        ("M1", dt.date(2026, 6, 7), None),
    ]
    daily = spark.createDataFrame(rows, "machine_id string, day date, oee double")
    got = sorted(tuple(r) for r in oee.oee_target_streaks(daily).collect())
    assert got == [
        ("M1", dt.date(2026, 6, 1), dt.date(2026, 6, 2), 2, 0.70),
        ("M1", dt.date(2026, 6, 4), dt.date(2026, 6, 4), 1, 0.50),
        ("M1", dt.date(2026, 6, 6), dt.date(2026, 6, 6), 1, 0.40),
    ]
    below = oee.oee_below_target(daily).first()
    assert (below["days"], below["days_rated"], below["days_below"]) == (6, 5, 4)


def test_results_do_not_depend_on_session_time_zone(spark, make_readings):
    # Rows around midnight, including a daylight-saving change in one of the zones.
    start = dt.datetime(2026, 3, 8, 1, 30)
    rows = [reading(0, at=start + dt.timedelta(minutes=7 * i), msg_id=i, status="DOWN" if i % 5 == 0 else "RUNNING") for i in range(60)]
    r = make_readings(rows)
    seen = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append((sorted(map(tuple, oee.oee_daily(r).collect())), sorted(map(tuple, oee.cycle_time_hourly(r).collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]


def test_shifts_split_the_day_at_six_fourteen_and_twenty_two(make_readings):
    from linewise.operators.oee import oee_daily_by_shift

    # Minutes after 06:00: both ends of each shift, and overtime on either side.
    rows = [reading(m, msg_id=i) for i, m in enumerate([-1, 0, 479, 480, 959, 960])] + [reading(481, status="DOWN", units=0, good=0)]
    got = oee_daily_by_shift(make_readings(rows)).orderBy("shift").collect()
    assert [(r["shift"], r["running_min"], r["planned_min"], r["availability"]) for r in got] == [
        ("06:00-14:00", 2, 2, 1.0),
        ("14:00-22:00", 2, 3, 0.6667),
    ]
