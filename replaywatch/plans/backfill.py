"""Backfill jobs: rewrite the stored log and the replay table by date.

Both write date-partitioned tables with dynamic partition overwrite, so a
rerun replaces exactly the dates it writes and leaves the others in place.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaywatch.functions import utc_date
from replaywatch.operators import records as R
from replaywatch.operators import replay as RP
from replaywatch.operators.sessions import DEFAULT_GAP_MS
from replaywatch.schema import LOG_COLUMNS, LOG_SCHEMA
from replaywatch.session import job_folder
from replaywatch.sources.files import exists, list_names
from replaywatch.sources.tables import read_log


def _dated_schema(date_col: str) -> T.StructType:
    return T.StructType([T.StructField(date_col, T.DateType()), *LOG_SCHEMA.fields])


def read_by_date(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    """Read a table written by :func:`write_by_date` (possibly still empty)."""
    return spark.read.schema(_dated_schema(date_col)).parquet(path).select(date_col, *LOG_COLUMNS)


def write_by_date(df: DataFrame, path: str, date_col: str) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing only the dates present.

    Rows are gathered by date first, so that a date has few files; a large date is
    still split over several tasks.
    """
    (df.hint("rebalance", date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col).parquet(path))


def replace_dates(df: DataFrame, path: str, date_col: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> None:
    """Write ``df`` so that the table holds exactly its rows for all dates in [start, end].

    Dates of the range that the table has and ``df`` lacks become empty.
    """
    spark, low, high = df.sparkSession, start or dt.date.min, end or dt.date.max

    def files() -> dict[str, list[str]]:
        days = {name: name.removeprefix(f"{date_col}=") for name in list_names(spark, path)
                if name.startswith(f"{date_col}=") and not name.endswith("__HIVE_DEFAULT_PARTITION__")}
        return {name: sorted(list_names(spark, f"{path}/{name}")) for name, day in days.items()
                if low <= dt.date.fromisoformat(day) <= high}

    before = files()
    write_by_date(df, path, date_col)
    after = files()
    empty = spark.createDataFrame([], df.drop(date_col).schema)
    for name in (name for name, stored in before.items() if after.get(name) == stored):
        empty.write.mode("overwrite").parquet(f"{path}/{name}")


def _fingerprints(rows: DataFrame, date_col: str, name: str) -> DataFrame:
    """A checksum of each date's rows, whatever their order."""
    row = F.xxhash64(*sorted(rows.columns))
    return rows.groupBy(date_col).agg(
        F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20, 0)")), F.bit_xor(row)).alias(name))


def update_dates(rows: DataFrame, path: str, date_col: str) -> None:
    """Make the table at ``path`` hold exactly ``rows``, writing only dates whose rows changed.

    ``rows`` are read more than once, so they should be stored; they must hold no map column.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        write_by_date(rows, path, date_col)
        return
    stored = _fingerprints(spark.read.schema(rows.schema).parquet(path), date_col, "before")
    both = _fingerprints(rows, date_col, "now").join(stored, date_col, "full_outer")
    changed = both.where(~F.col("now").eqNullSafe(F.col("before"))).select(date_col, F.col("now").isNull()).collect()
    for day in (day for day, gone in changed if gone):
        replace_dates(rows.limit(0), path, date_col, day, day)
    days = [day for day, gone in changed if not gone]
    if days:
        write_by_date(rows.where(F.col(date_col).isin(days)), path, date_col)


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per log position with ``log_date``, the UTC date of ``ts``."""
    return R.distinct_positions(log).select(utc_date("ts").alias("log_date"), *LOG_COLUMNS)


def log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove redelivered records and store the log partitioned by date."""
    path = os.path.join(job_folder(spark, "log_dedup"), "commit_log")
    write_by_date(dedup_log(read_log(spark, folder)), path, "log_date")
    return read_by_date(spark, path, "log_date")


def replay_for_dates(log: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                     gap_ms: int = DEFAULT_GAP_MS, window_ms: int = RP.DEFAULT_WINDOW_MS) -> DataFrame:
    """Replay rows whose request date lies in [start, end], with ``replay_date``.

    Whether a record is a marker depends only on records within the gap of
    it, and a pair spans at most the join window, so reading the range plus
    ``window_ms + gap_ms`` at each end gives exactly the rows a run over the
    whole log would give. With a date-partitioned log the filter on
    ``log_date`` prunes partitions; the filter on ``ts`` reaches the scan.
    """
    if start is not None or end is not None:
        margin = dt.timedelta(milliseconds=window_ms + gap_ms)
        lo = dt.datetime.combine(start, dt.time(), dt.timezone.utc) - margin if start else None
        hi = (dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc) + margin
              if end else None)
        if "log_date" in log.columns:
            if start:
                log = log.where(F.col("log_date") >= F.lit(start - dt.timedelta(days=1)))
            if end:
                log = log.where(F.col("log_date") <= F.lit(end + dt.timedelta(days=1)))
        if lo is not None:
            log = log.where(F.col("ts") >= F.lit(lo))
        if hi is not None:
            log = log.where(F.col("ts") < F.lit(hi))
    rows = RP.replay_requests(log.select(*LOG_COLUMNS), gap_ms, window_ms).withColumn(
        "replay_date", utc_date("ts"))
    if start is not None:
        rows = rows.where(F.col("replay_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("replay_date") <= F.lit(end))
    return rows.select("replay_date", *LOG_COLUMNS)


def replay_backfill(spark: SparkSession, folder: str, start: dt.date | None = None,
                    end: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Recompute replay rows for a date range (default: every date) and write
    them to a replay table partitioned by request date; returns the dates
    written, read back from the table."""
    path = target or os.path.join(job_folder(spark, "replay_backfill"), "replay")
    replace_dates(replay_for_dates(read_log(spark, folder), start, end), path, "replay_date", start, end)
    out = read_by_date(spark, path, "replay_date")
    if start is not None:
        out = out.where(F.col("replay_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("replay_date") <= F.lit(end))
    return out
