"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("readings", "machines", "spec_limits")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _bag(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def sql_rows(data_dir: Path, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return _bag([tuple(_norm(dict(zip(names, r))[c]) for c in columns) for r in rel.fetchall()])


def spark_rows(df) -> list[tuple]:
    return _bag([tuple(_norm(v) for v in r) for r in df.collect()])


def assert_same_rows(df, data_dir: Path, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(data_dir, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
