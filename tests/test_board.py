"""The machine board: current status, since when, and latest values."""

from __future__ import annotations

import datetime as dt

from builders import BASE, reading

from linewise.operators.board import hour_states, machine_board, states


def _at(minute):
    return BASE + dt.timedelta(minutes=minute)


def _board(readings):
    return {r["machine_id"]: r for r in machine_board(hour_states(states(readings))).collect()}


def test_status_since_the_last_other_status(make_readings):
    rows = [
        reading(0, status="RUNNING"),
        reading(1, status="DOWN"),
        reading(3, status="RUNNING", temperature=50.0),
        reading(9, status="RUNNING", temperature=float("nan")),
        reading(9, status="RUNNING", temperature=float("nan")),
        reading(5, machine="M2", status=None),
        reading(6, machine="M2", status=None),
        reading(4, machine="M3", status="DOWN "),
        reading(5, machine="M3", status="DOWN"),
        reading(0, machine="M4", null_time=True),
    ]
    board = _board(make_readings(rows))
    assert set(board) == {"M1", "M2", "M3"}
    assert (board["M1"]["status"], board["M1"]["status_since"], board["M1"]["last_seen"]) == ("RUNNING", _at(3), _at(9))
    assert board["M1"]["temperature"] is None
    assert (board["M2"]["status"], board["M2"]["status_since"]) == (None, _at(5))
    assert (board["M3"]["status"], board["M3"]["status_since"]) == ("DOWN", _at(5))


def test_status_lasts_across_hours(make_readings):
    rows = [
        # Down in the first hour, running since its middle, all of the second hour and the third.
        *[reading(i, status="DOWN" if i < 30 else "RUNNING") for i in range(0, 180, 10)],
        # The last hour begins with the status of the hour before but one.
        *[reading(i, machine="M2", status="DOWN" if 60 <= i < 120 else "RUNNING") for i in range(0, 180, 10)],
        # An hour that ends in another status ends the time before it.
        *[reading(i, machine="M3", status="DOWN" if i == 110 else "RUNNING") for i in range(0, 180, 10)],
        *[reading(i, machine="M4", status="IDLE") for i in range(0, 180, 70)],
    ]
    since = {m: r["status_since"] for m, r in _board(make_readings(rows)).items()}
    assert since == {"M1": _at(30), "M2": _at(120), "M3": _at(120), "M4": _at(0)}


def test_readings_that_share_a_message_id_keep_their_machine(make_readings):
    board = _board(make_readings([reading(1, status="DOWN", msg_id=7), reading(1, status="RUNNING", msg_id=7)]))
    assert board["M1"]["last_seen"] == _at(1)


def test_readings_are_shuffled_once(make_readings):
    plan = hour_states(states(make_readings([reading(0)])))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
