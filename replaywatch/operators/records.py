"""Cleaning of the stored log: one row per log position, keyed, with a record time.

A log may deliver a record twice; copies share their position
``(topic, partition, offset)`` and are identical rows. Every job counts a
position once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaywatch.functions import millis
from replaywatch.operators._plan import spread
from replaywatch.schema import REQUEST, RESPONSE

POSITION = ["topic", "partition", "offset"]


def _has_map(df: DataFrame) -> bool:
    return any(isinstance(f.dataType, T.MapType) for f in df.schema.fields)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per position.

    Copies are identical, so for columns without a map a plain ``distinct``
    (hash aggregate, combined map-side) removes them; rows with a map column
    fall back to ``dropDuplicates`` on the position.
    """
    if _has_map(df):
        return df.dropDuplicates(POSITION)
    return df.distinct()


def records(log: DataFrame, columns: list[str] | None = None, keep_null_keys: bool = False,
            action: str | None = None, dedupe: bool = True, with_time: bool = True) -> DataFrame:
    """Distinct log records with ``t``, the record time in whole milliseconds.

    ``columns`` picks the log columns to keep (position columns are always
    kept), so that the parquet scan reads only those. Null keys are dropped
    unless ``keep_null_keys``; ``action`` keeps one action only. With
    ``dedupe=False`` copies are kept, for operators that remove them inside
    their own partitioning. ``with_time=False`` leaves out ``ts`` and ``t``
    (unless asked for in ``columns``) for jobs that only count records.
    """
    cols = list(columns) if columns is not None else list(log.columns)
    for c in (["ts"] if with_time else []) + POSITION:
        if c not in cols:
            cols.append(c)
    df = log
    if not keep_null_keys:
        df = df.where(F.col("key").isNotNull())
    if action is not None:
        df = df.where(F.col("action") == action)
    df = df.select(*cols)
    if dedupe:
        df = distinct_positions(df)
    return df.withColumn("t", millis("ts")) if with_time else df


def requests(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct records with action exactly REQUEST and a key."""
    return records(log, columns, action=REQUEST)


def responses(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct records with action exactly RESPONSE and a key."""
    return records(log, columns, action=RESPONSE)


def requests_by_bucket(log: DataFrame, columns: list[str], bucket_ms: int) -> DataFrame:
    """Distinct keyed requests with ``t`` and ``_jb = floor(t / bucket_ms)``,
    hash-partitioned by (key, _jb).

    Copies of a record share key and time, so removing them inside the
    (key, _jb) partitioning is exact; a band join on (key, _jb) then reuses
    that partitioning, and the wide request rows are shuffled once.
    """
    cols = list(dict.fromkeys([*columns, "key", "ts", *POSITION]))
    df = (log.where(F.col("key").isNotNull() & (F.col("action") == REQUEST)).select(*cols)
             .withColumn("t", millis("ts"))
             .withColumn("_jb", F.floor(F.col("t") / F.lit(bucket_ms))))
    df = spread(df, ["key", "_jb"])
    if _has_map(df):
        return df.dropDuplicates(["key", "_jb", *POSITION])
    return df.distinct()
