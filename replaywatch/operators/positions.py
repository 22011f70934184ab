"""Position audits: offsets per log partition and arrival order.

A log partition can be very large, so nothing here runs a window over a whole
partition: offset runs are found with an equi-join on the position, and the
running maximum of earlier times uses offset buckets with a carried value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaywatch.operators._plan import with_join_keys_set

PART = ["topic", "partition"]


def offset_audit(log: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, repeats, offset range,
    missing offsets and the number of maximal runs of missing offsets.

    A run of missing offsets ends just before a present offset and starts just
    after one whose successor is absent; so the runs are the present offsets
    (other than the largest) whose successor is absent, found by an anti-join
    on the position instead of ordering a whole partition.
    """
    pos = log.select("topic", "partition", "offset")
    rows = pos.groupBy(*PART).agg(F.count(F.lit(1)).alias("rows"))
    d = pos.distinct()
    succ = d.select("topic", "partition", (F.col("offset") - 1).alias("offset"))
    ends = d.join(succ, ["topic", "partition", "offset"], "left_anti")
    stats = d.groupBy(*PART).agg(F.count(F.lit(1)).alias("distinct_offsets"),
                                 F.min("offset").alias("min_offset"),
                                 F.max("offset").alias("max_offset"))
    runs = ends.groupBy(*PART).agg((F.count(F.lit(1)) - 1).alias("gaps"))
    return (rows.join(stats, PART).join(runs, PART)
                .select("topic", "partition", "rows", "distinct_offsets",
                        (F.col("rows") - F.col("distinct_offsets")).alias("repeated"),
                        "min_offset", "max_offset",
                        (F.col("max_offset") - F.col("min_offset") + 1
                         - F.col("distinct_offsets")).alias("missing"),
                        "gaps"))


def with_lateness(recs: DataFrame, bucket_offsets: int = 100_000) -> DataFrame:
    """Add ``lateness_ms``: the greatest time among records of the same
    (topic, partition) with a smaller offset, minus the record's own time
    (null for a partition's first record).

    Running maximum inside offset buckets, plus the maximum of all earlier
    buckets of the partition carried over from a small per-bucket table.
    """
    df = with_join_keys_set(recs.withColumn("_ob", F.floor(F.col("offset") / F.lit(bucket_offsets))),
                            ["topic", "partition", "_ob"])
    inside = (Window.partitionBy("topic", "partition", "_ob").orderBy("offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = (Window.partitionBy("topic", "partition").orderBy("_ob")
              .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_max_in", F.max("t").over(inside))
    carry = (df.groupBy("topic", "partition", "_ob").agg(F.max("t").alias("_bmax"))
               .select("topic", "partition", "_ob", F.max("_bmax").over(before).alias("_max_before")))
    df = df.join(carry, ["topic", "partition", "_ob"])
    latest = F.greatest("_max_in", "_max_before")
    return (df.withColumn("lateness_ms", latest - F.col("t"))
              .drop("_ob", "_max_in", "_max_before"))
