"""Helpers to compare Spark results with SQL statements run in DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["commit_log", "raw_records", "api_calls", "session_store", "session_changes", "session_export"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return ("map", json.dumps(sorted(v.items())))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        if all(isinstance(x, tuple) and len(x) == 2 for x in v) and v and not isinstance(v, tuple):
            return ("map", json.dumps(sorted((k, val) for k, val in v)))
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(dict(x) if hasattr(x, "items") else x for x in r))
    return out


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, max_show: int = 5):
    got = multiset(spark_rows(spark_df))
    want = multiset(duck(folder, sql))
    if got != want:
        extra = list((got - want).items())[:max_show]
        missing = list((want - got).items())[:max_show]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
    return sum(got.values())
