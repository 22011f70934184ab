"""As-of lookups: the nearest event of another kind on the same key.

Pairing a request with the first response at or after it, or a response with
the last request before it, is an as-of join. Written as a band join it would
compare every request of a busy key with every response in the horizon; here
requests and events go through one window instead. As in
:mod:`replaywatch.operators.neighbours`, rows are spread over ``(key, time
bucket)`` partitions: a running minimum (or maximum) inside the bucket, and a
carried value from the nearer buckets of the key, give the exact nearest event
with no task holding a whole key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaywatch.operators._plan import spread, with_join_keys_set

DEFAULT_BUCKET_MS = 10_000


@dataclass
class Lookup:
    """One as-of lookup: ``event`` is null on rows that are not events;
    ``direction`` is ``next`` (at or after) or ``prev`` (at or before)."""

    out: str
    event: Column
    direction: str = "next"


def nearest_events(df: DataFrame, lookups: list[Lookup], key: str = "key", t: str = "t",
                   bucket_ms: int = DEFAULT_BUCKET_MS, dedupe: bool = False) -> DataFrame:
    """Add one column per lookup: the nearest event value at or after (``next``)
    or at or before (``prev``) the row's time, among rows of the same key.

    Values are compared as a whole, so a struct whose first field is the time
    gives the earliest following (latest preceding) event and breaks ties by
    its later fields. Rows at the same time as an event see it. All lookups
    share one shuffle and one sort. With ``dedupe`` identical rows (redelivered
    copies share key and time) are removed inside the (key, bucket)
    partitioning; the rows must then hold no map column.
    """
    df = with_join_keys_set(df.withColumn("_b", F.floor(F.col(t) / F.lit(bucket_ms))), [key, "_b"])
    df = spread(df, [key, "_b"])
    if dedupe:
        df = df.distinct()
    # Both directions use frames that end at the current row, which Spark
    # evaluates incrementally; "next" runs over the rows in descending time.
    # A frame running to the end of the partition would be re-aggregated for
    # every row, quadratic in the size of a busy key's bucket.
    up = Window.partitionBy(key, "_b").orderBy(F.col(t).asc())
    down = Window.partitionBy(key, "_b").orderBy(F.col(t).desc())
    b_up = Window.partitionBy(key).orderBy(F.col("_b").asc())
    b_down = Window.partitionBy(key).orderBy(F.col("_b").desc())
    per_bucket, carried, finals = [], [], []
    for i, lk in enumerate(lookups):
        if lk.direction not in ("next", "prev"):
            raise ValueError("direction must be 'next' or 'prev'")
        agg = F.min if lk.direction == "next" else F.max
        frame = (down if lk.direction == "next" else up).rangeBetween(
            Window.unboundedPreceding, Window.currentRow)
        others = (b_down if lk.direction == "next" else b_up).rowsBetween(
            Window.unboundedPreceding, -1)
        df = df.withColumn(f"_ev{i}", lk.event).withColumn(f"_in{i}", agg(f"_ev{i}").over(frame))
        per_bucket.append(agg(f"_ev{i}").alias(f"_bev{i}"))
        carried.append(agg(f"_bev{i}").over(others).alias(f"_carry{i}"))
        finals.append((lk.out, f"_in{i}", f"_carry{i}", f"_ev{i}"))
    carry = spread(df.groupBy(key, "_b").agg(*per_bucket), [key]).select(key, "_b", *carried)
    out = df.join(carry, [key, "_b"])
    drops = ["_b"]
    for name, inside, c, ev in finals:
        out = out.withColumn(name, F.coalesce(inside, c))
        drops += [inside, c, ev]
    return out.drop(*drops)
