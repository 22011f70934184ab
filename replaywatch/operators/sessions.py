"""Session windows per key: counts, markers (one-record sessions) and merges.

A key's records, in time order, form sessions that split wherever consecutive
times differ by more than the gap (a gap of exactly ``gap_ms`` joins). Records
with equal times share a session. Times are whole milliseconds (column ``t``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaywatch.functions import from_millis
from replaywatch.operators._plan import with_join_keys_set
from replaywatch.operators.neighbours import (
    bucket_width, closes_session, neighbours_for_gap, opens_session, with_session_start,
)

DEFAULT_GAP_MS = 250


def session_counts(recs: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                   bucket_ms: int | None = None, dedupe: bool = False) -> DataFrame:
    """One row per session: key, session_start, session_end (times of its first
    and last record) and n, its number of records, whatever their action.

    ``recs`` holds distinct keyed records with ``key`` and ``t``. The final
    grouping on (key, session_start) is combined map-side, so a long session
    of a busy key costs one row per task before the shuffle. With ``dedupe``,
    ``recs`` may still hold redelivered copies (with their position columns);
    they are removed inside the bucketing.
    """
    cols = ["key", "t", "topic", "partition", "offset"] if dedupe else ["key", "t"]
    s = with_session_start(recs.select(*cols), gap_ms, bucket_ms, dedupe=dedupe)
    return (s.groupBy("key", "session_start")
             .agg(F.max("t").alias("_end"), F.count(F.lit(1)).alias("n"))
             .select("key", from_millis("session_start").alias("session_start"),
                     from_millis("_end").alias("session_end"), "n"))


def lone_records(recs: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                 bucket_ms: int | None = None, dedupe: bool = False) -> DataFrame:
    """Records alone in their session: no other record of the key within the gap.

    Such a record is a marker: the call it belongs to logged one record where
    two were expected. All columns of ``recs`` are kept. With ``dedupe``,
    redelivered copies in ``recs`` are removed inside the bucketing.
    """
    n = neighbours_for_gap(recs, gap_ms, bucket_ms, dedupe=dedupe)
    return n.where(opens_session(gap_ms) & closes_session(gap_ms)).drop("prev_t", "next_t")


def missing_responses(recs: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                      bucket_ms: int | None = None) -> DataFrame:
    """The marker stream: key, marker_ts (the lone record's time) and n = 1."""
    narrow = recs.select("key", "t", "topic", "partition", "offset")
    return lone_records(narrow, gap_ms, bucket_ms, dedupe=True).select(
        "key", from_millis("t").alias("marker_ts"), F.lit(1).cast("long").alias("n"))


def merge_intervals(df: DataFrame, gap_ms: int, start: str = "s", end: str = "e",
                    key: str = "key", bucket_ms: int | None = None) -> DataFrame:
    """Label connected intervals of each key with ``group_start``.

    Intervals [start, end] connect when the gap between them is at most
    ``gap_ms`` or they overlap; connection is transitive. Rows are taken in
    order of (start, end); a row opens a group when its start lies more than
    the gap after the largest end of all earlier rows of the key. The running
    maximum and the latest opening are computed per (key, start bucket) and
    carried across buckets, so no task holds a whole key.
    """
    width = bucket_width(gap_ms, bucket_ms)
    df = with_join_keys_set(df.withColumn("_b", F.floor(F.col(start) / F.lit(width))), [key, "_b"])
    order = Window.partitionBy(key, "_b").orderBy(start, end)
    by_bucket = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_reach_in", F.max(end).over(
        order.rowsBetween(Window.unboundedPreceding, -1)))
    reach = (df.groupBy(key, "_b").agg(F.max(end).alias("_bend"))
               .select(key, "_b", F.max("_bend").over(by_bucket).alias("_reach_before")))
    df = df.join(reach, [key, "_b"])
    df = df.withColumn("_reach", F.greatest("_reach_in", "_reach_before"))
    df = df.withColumn("_open_s", F.when(
        F.col("_reach").isNull() | (F.col(start) - F.col("_reach") > F.lit(gap_ms)), F.col(start)))
    df = df.withColumn("_start_in_b", F.max("_open_s").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    opens = (df.groupBy(key, "_b").agg(F.max("_open_s").alias("_last_open"))
               .select(key, "_b", F.max("_last_open").over(by_bucket).alias("_open_before")))
    df = df.join(opens, [key, "_b"])
    return (df.withColumn("group_start", F.coalesce("_start_in_b", "_open_before"))
              .drop("_b", "_reach_in", "_reach_before", "_reach", "_open_s", "_start_in_b",
                    "_open_before"))
