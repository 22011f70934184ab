"""Previous and next record time of the same key, without one task per key.

Sessions, markers, bursts and retries all depend on the time gap between a
record and its neighbours in its key's time order. A window partitioned by key
alone would send every record of a key to one task; a single hot key (a probe,
a reused key) can hold a large share of the log and would then stall the job.

Instead records are spread over ``(key, time bucket)`` partitions, and
within a bucket ``lag``/``lead`` give the neighbours. Two ways reach across
bucket edges, both exact for any bucket width (the width only sets how much of
a key one task sees):

* carried edges (:func:`with_neighbours`): the first and last record of a
  bucket take their neighbours from the nearest non-empty bucket of the key,
  found in a small table with one row per ``(key, bucket)``;
* edge copies (:func:`with_near_neighbours`): when only neighbours within a
  short reach matter, records that close to a bucket edge are also placed in
  the adjacent bucket, and one window pass sees everything that matters.

:func:`neighbours_for_gap` picks between them, and :func:`with_session_start`
carries the latest session opening across buckets in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaywatch.operators._plan import spread, with_join_keys_set

DEFAULT_BUCKET_MS = 10_000


def bucket_width(gap_ms: int, bucket_ms: int | None = None) -> int:
    """Bucket width: the given one, else a fixed span of time.

    The width bounds how much of one key a task sees, so it does not grow with
    the gap; large gaps use carried neighbours instead of edge copies.
    """
    return int(bucket_ms) if bucket_ms else DEFAULT_BUCKET_MS


def neighbours_for_gap(df: DataFrame, gap_ms: int, bucket_ms: int | None = None,
                       key: str = "key", t: str = "t", tiebreak: list[str] | None = None,
                       dedupe: bool = False, keep_bucket: bool = False) -> DataFrame:
    """``prev_t`` / ``next_t`` good for tests against ``gap_ms``.

    A gap small against the bucket uses edge copies
    (:func:`with_near_neighbours`, one window pass, a few percent of rows
    copied); a larger one uses exact neighbours carried between buckets
    (:func:`with_neighbours`), so buckets stay small whatever the gap.
    """
    width = bucket_width(gap_ms, bucket_ms)
    if 4 * gap_ms <= width:
        return with_near_neighbours(df, gap_ms, width, key, t, tiebreak, dedupe, keep_bucket)
    return with_neighbours(df, width, key, t, tiebreak, dedupe, keep_bucket)


def with_neighbours(df: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS, key: str = "key",
                    t: str = "t", tiebreak: list[str] | None = None, dedupe: bool = False,
                    keep_bucket: bool = False) -> DataFrame:
    """Add ``prev_t`` and ``next_t``: the time of the previous and next record
    of the same key in time order (null at the ends).

    Records with equal times are each other's neighbours, so their gap is 0;
    ``tiebreak`` columns fix which of them comes first. ``dedupe`` and
    ``keep_bucket`` are as in :func:`with_near_neighbours`.
    """
    b = F.floor(F.col(t) / F.lit(bucket_ms))
    in_bucket = Window.partitionBy(key, "_b").orderBy(t, *(tiebreak or []))
    df = spread(with_join_keys_set(df.withColumn("_b", b), [key, "_b"]), [key, "_b"])
    if dedupe:
        df = df.distinct()
    df = (df.withColumn("prev_t", F.lag(t).over(in_bucket))
            .withColumn("next_t", F.lead(t).over(in_bucket)))
    per_key = Window.partitionBy(key).orderBy("_b")
    edges = (spread(df.groupBy(key, "_b").agg(F.min(t).alias("_bmin"), F.max(t).alias("_bmax")), [key])
               .select(key, "_b",
                       F.lag("_bmax").over(per_key).alias("_prev_bmax"),
                       F.lead("_bmin").over(per_key).alias("_next_bmin")))
    out = df.join(edges, [key, "_b"])
    out = (out.withColumn("prev_t", F.coalesce("prev_t", "_prev_bmax"))
              .withColumn("next_t", F.coalesce("next_t", "_next_bmin"))
              .drop("_prev_bmax", "_next_bmin"))
    return out if keep_bucket else out.drop("_b")


def opens_session(gap_ms, t: str = "t") -> F.Column:
    """True for a record that starts a session: no earlier record within the gap."""
    return F.col("prev_t").isNull() | (F.col(t) - F.col("prev_t") > F.lit(gap_ms))


def closes_session(gap_ms, t: str = "t") -> F.Column:
    """True for a record that ends a session: no later record within the gap."""
    return F.col("next_t").isNull() | (F.col("next_t") - F.col(t) > F.lit(gap_ms))


def isolation(t: str = "t") -> F.Column:
    """Smallest gap to either neighbour (null when the key has one record).

    A record is alone in its session exactly for the gaps below this value.
    """
    return F.least(F.col(t) - F.col("prev_t"), F.col("next_t") - F.col(t))


def with_session_start(df: DataFrame, gap_ms: int, bucket_ms: int | None = None,
                       key: str = "key", t: str = "t", dedupe: bool = False) -> DataFrame:
    """Add ``session_start``: the time of the first record of the record's session.

    Sessions split wherever consecutive times of a key differ by more than
    ``gap_ms``. The start is the latest session-opening time at or before the
    record; within a bucket that is a running maximum, and records before the
    bucket's first opening inherit the last opening of earlier buckets.
    """
    width = bucket_width(gap_ms, bucket_ms)
    df = neighbours_for_gap(df, gap_ms, width, key, t, dedupe=dedupe, keep_bucket=True)
    df = with_join_keys_set(df, [key, "_b"])
    df = df.withColumn("_open_t", F.when(opens_session(gap_ms, t), F.col(t)))
    upto = (Window.partitionBy(key, "_b").orderBy(t)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_start_in_b", F.max("_open_t").over(upto))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (spread(df.groupBy(key, "_b").agg(F.max("_open_t").alias("_last_open")), [key])
               .select(key, "_b", F.max("_last_open").over(before).alias("_carry")))
    out = df.join(carry, [key, "_b"])
    return (out.withColumn("session_start", F.coalesce("_start_in_b", "_carry"))
               .drop("_b", "_open_t", "_start_in_b", "_carry"))


def with_near_neighbours(df: DataFrame, reach_ms: int, bucket_ms: int | None = None,
                         key: str = "key", t: str = "t",
                         tiebreak: list[str] | None = None, dedupe: bool = False,
                         keep_bucket: bool = False) -> DataFrame:
    """Add ``prev_t`` and ``next_t`` where they lie within ``reach_ms`` of the
    record; null when the neighbour is farther away or absent.

    Enough for every gap test up to ``reach_ms`` (session openings, markers,
    sweeps), and cheaper than :func:`with_neighbours`: each record also goes,
    as a ghost, to the adjacent bucket when it lies within ``reach_ms`` of
    that bucket's edge, so one window over (key, bucket) sees every neighbour
    that can matter. Ghosts are a share of about ``2 * reach_ms / bucket_ms``
    of the rows and are dropped after the window.

    With ``dedupe`` identical rows (redelivered copies, which share key and
    time) are removed inside the (key, bucket) partitioning, saving a shuffle;
    the rows must then hold no map column. ``keep_bucket`` keeps the bucket
    as ``_b`` so later steps on (key, _b) reuse the partitioning.
    """
    # A neighbour within reach must lie at most one bucket away.
    width = max(int(bucket_ms or bucket_width(reach_ms)), reach_ms + 1)
    b = F.floor(F.col(t) / F.lit(width))
    start = b * F.lit(width)
    homes = F.array(
        F.struct(b.alias("b"), F.lit(False).alias("ghost")),
        F.when(F.col(t) - start <= reach_ms, F.struct((b - 1).alias("b"), F.lit(True).alias("ghost"))),
        F.when(start + F.lit(width) - F.col(t) <= reach_ms,
               F.struct((b + 1).alias("b"), F.lit(True).alias("ghost"))))
    placed = df.withColumn("_h", F.explode(F.array_compact(homes)))
    placed = placed.withColumn("_b", F.col("_h.b")).withColumn("_ghost", F.col("_h.ghost")).drop("_h")
    placed = spread(with_join_keys_set(placed, [key, "_b"]), [key, "_b"])
    if dedupe:
        placed = placed.distinct()
    w = Window.partitionBy(key, "_b").orderBy(t, *(tiebreak or []))
    prev, nxt = F.lag(t).over(w), F.lead(t).over(w)
    out = (placed.withColumn("prev_t", F.when(F.col(t) - prev <= reach_ms, prev))
                 .withColumn("next_t", F.when(nxt - F.col(t) <= reach_ms, nxt)))
    out = out.where(~F.col("_ghost")).drop("_ghost")
    return out if keep_bucket else out.drop("_b")
