"""Builders for small readings rows; every machine, value and time in them is made up for the tests."""

from __future__ import annotations

import datetime as dt

BASE = dt.datetime(2026, 6, 1, 6, 0)


def reading(
    minute: int,
    status: str | None = "RUNNING",
    machine: str | None = "M1",
    units: int | None = 12,
    good: int | None = 11,
    planned: int | None = 1,
    ideal: float | None = 4.0,
    temperature: float | None = 60.0,
    msg_id: int | None = None,
    pressure: float | None = 6.0,
    motor_current: float | None = 15.0,
    flow_rate: float | None = 50.0,
    energy: float | None = 8.0,
    plant: str = "P1",
    at: dt.datetime | None = None,
    received_delay_s: float = 5.0,
    null_time: bool = False,
):
    """One readings row ``minute`` minutes after 2026-06-01 06:00."""
    ts = at if at is not None else BASE + dt.timedelta(minutes=minute)
    received = ts + dt.timedelta(seconds=received_delay_s)
    if null_time:
        ts = None
    return (
        msg_id if msg_id is not None else 100000 + minute,
        ts,
        machine,
        plant,
        status,
        temperature,
        pressure,
        motor_current,
        flow_rate,
        energy,
        units,
        good,
        None if units is None or good is None else units - good,
        planned,
        ideal,
        received,
    )
