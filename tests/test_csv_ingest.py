"""CSV readings bound by header name, with text kept byte for byte."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from pathlib import Path

from linewise.schema import READINGS_COLUMNS
from linewise.sources.csv_ingest import ingest_readings_csv, read_readings_csv


def test_columns_bind_by_name_and_bad_keys_are_quarantined(spark):
    header = ",".join(reversed(READINGS_COLUMNS))
    # Made-up gateway rows; columns arrive in reverse order.
    values = [
        dict(msg_id="1", timestamp="2026-06-01 10:41:13", machine_id=" cnc-00017", status="running",
             temperature="NaN", received_at="2026-06-01 10:41:20.250000", units_produced="5"),
        dict(msg_id="2", timestamp="2026-06-01 10:42:00", machine_id="MÅCHINE-Ü", status="DOWN ",
             temperature="61.25", received_at="2026-06-01 10:42:05", units_produced=""),
        dict(msg_id="3", timestamp="not a time", machine_id="CNC-00001", status="IDLE", received_at="2026-06-01 10:43:05"),
        dict(msg_id="4", timestamp="2026-06-01 10:44:00", machine_id="", status="IDLE", received_at="2026-06-01 10:44:05"),
        dict(msg_id="5", timestamp="2026-06-01 10:45:00", machine_id="CNC-00001", status="", received_at="2026-06-01 10:45:05"),
        dict(msg_id="6", timestamp="2026-06-01 10:46:00", machine_id='""', status="IDLE", received_at="2026-06-01 10:46:05"),
    ]
    lines = [header] + [",".join(v.get(c, "") for c in reversed(READINGS_COLUMNS)) for v in values]
    folder = Path(tempfile.mkdtemp(prefix="linewise-csv-"))
    (folder / "part-1.csv").write_text("\n".join(lines[:3]) + "\n", encoding="utf-8")
    (folder / "part-2.csv").write_text("\n".join([lines[0]] + lines[3:]) + "\n", encoding="utf-8")

    loaded, rejected = ingest_readings_csv(spark, str(folder))
    got = {r["msg_id"]: r for r in loaded.collect()}
    assert set(got) == {1, 2, 6}
    assert got[1]["machine_id"] == " cnc-00017" and got[1]["status"] == "running"
    assert got[1]["timestamp"] == dt.datetime(2026, 6, 1, 10, 41, 13)
    assert got[1]["received_at"] == dt.datetime(2026, 6, 1, 10, 41, 20, 250000)
    assert got[1]["temperature"] is None and got[1]["units_produced"] == 5
    assert got[2]["machine_id"] == "MÅCHINE-Ü" and got[2]["status"] == "DOWN "
    assert math.isclose(got[2]["temperature"], 61.25) and got[2]["units_produced"] is None
    # An empty field is NULL; a quoted empty machine code is text.
    assert got[6]["machine_id"] == ""
    reasons = sorted((r["msg_id"], r["reason"]) for r in rejected.collect())
    assert reasons == [(3, "null_timestamp"), (4, "null_machine_id"), (5, "null_status")]


def test_headers_take_one_job_however_many_files(spark):
    def jobs_for(n):
        folder = Path(tempfile.mkdtemp(prefix="linewise csv-"))
        for i in range(n):
            columns = READINGS_COLUMNS if i % 2 else tuple(reversed(READINGS_COLUMNS))
            (folder / f"part {i}%.csv").write_text(",".join(columns) + "\n" + ",".join({"msg_id": str(i)}.get(c, "") for c in columns) + "\n")
        (folder / "empty.csv").write_text("")
        group = folder.name
        spark.sparkContext.setJobGroup(group, "headers")
        try:
            typed = read_readings_csv(spark, str(folder))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        count = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        assert sorted(r["msg_id"] for r in typed.collect()) == list(range(n))
        return count

    assert jobs_for(4) == jobs_for(24)


def test_each_file_is_read_by_its_own_header(spark):
    # Made-up gateway rows: the same reading values under two column orders, with a quoted quote.
    row = dict(msg_id="1", timestamp="2026-06-01 10:41:13", machine_id='"M ""1"""', plant_id="P1", status="IDLE", temperature="60.5", pressure="6.1")
    folder = Path(tempfile.mkdtemp(prefix="linewise-csv-"))
    for i, columns in enumerate((READINGS_COLUMNS, tuple(reversed(READINGS_COLUMNS)))):
        (folder / f"part-{i}.csv").write_text(",".join(columns) + "\n" + ",".join(row.get(c, "") for c in columns) + "\n")
    loaded, _ = ingest_readings_csv(spark, str(folder))
    got = {(r["machine_id"], r["plant_id"], r["temperature"], r["pressure"]) for r in loaded.collect()}
    assert loaded.count() == 2 and got == {('M "1"', "P1", 60.5, 6.1)}
