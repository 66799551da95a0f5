"""Broadcasts behind a size check.

A side is broadcast to every task only when its rows and bytes are known to
be under a bound; above it the join shuffles both sides, and adaptive
execution splits partitions of skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import materialize

# Largest table broadcast to every task, in rows and in bytes; above either, joins shuffle.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 << 20


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows and ``max_bytes`` bytes, else unchanged.

    For tables that are cheap to read again (a stored dimension). Bytes are
    those of the rows written as JSON, which is more than the values take.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = dim.select(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(dim) if rows <= max_rows and size <= max_bytes else dim


def small_side(derived: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A derived table (such as per-machine statistics) materialized once, then size-checked.

    The table is checkpointed to the shared folder, so measuring it and
    joining it read the same stored rows; it is broadcast when it is small
    enough for ``bounded_broadcast``.
    """
    return bounded_broadcast(materialize(derived), max_rows)
