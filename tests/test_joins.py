"""Broadcasts are bounded in rows and in bytes."""

from __future__ import annotations

from linewise.operators.joins import bounded_broadcast


def _is_broadcast(df) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_only_tables_within_both_bounds_are_broadcast(spark):
    notes = spark.createDataFrame([("m1", "x" * 500), ("m2", None)], "machine_id string, notes string")
    assert _is_broadcast(bounded_broadcast(notes))
    assert not _is_broadcast(bounded_broadcast(notes, max_rows=1))
    assert not _is_broadcast(bounded_broadcast(notes, max_bytes=400))
    assert _is_broadcast(bounded_broadcast(notes.limit(0), max_rows=0, max_bytes=0))
