"""Matching openings with closings, last opened first, without one task per key.

Taken in order, an opening raises a key's level by one and a closing lowers it. A
closing belongs to the latest opening that crossed the same level, which is the
crossing just before it. Levels come from a running total over time buckets, and
crossings meet in buckets too, as pairs lie within a given reach of each other. An
opening whose closing is out of reach stays unmatched, and so does that closing: what
lies between them on the level is nothing, and every later closing is farther away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaywatch.operators.numbering import running_total

BUCKET_MS = 120_000


def match_brackets(df: DataFrame, ident: list[str], reach_ms: int, backwards: bool = False) -> DataFrame:
    """Add ``partner``: the ``ident`` columns of the row's match, null if it has none.

    ``df`` has ``key``, ``t`` (ms), ``opens`` and the ``ident`` columns, which make rows
    distinct. Rows are taken in order of time, openings first, then ``ident``. With
    ``backwards`` they are taken in exactly the reverse order: an opening then belongs
    to a closing before it.
    """
    at = -F.col("t") if backwards else F.col("t")
    order = ["t", F.col("opens").desc(), *ident]
    if backwards:
        order = [F.col("t").desc(), F.col("opens").asc(), *[F.col(c).desc() for c in ident]]
    width = max(BUCKET_MS, reach_ms + 1)
    bucket = F.floor(at / width)
    levels = running_total(df, ["key"], order, bucket, F.when(F.col("opens"), 1).otherwise(-1), "_level")
    levels = levels.withColumn("_level", F.col("_level") + F.when(F.col("opens"), 0).otherwise(1))
    # An opening near the end of its bucket is also seen by the next one, a closing near the start by the one before.
    into = at - bucket * width
    ghost = F.when(F.col("opens") & (width - into <= reach_ms), bucket + 1).when(
        ~F.col("opens") & (into <= reach_ms), bucket - 1)
    homes = F.array_compact(F.array(F.struct(bucket.alias("_b"), F.lit(False).alias("_ghost")),
                                    F.when(ghost.isNotNull(), F.struct(ghost.alias("_b"), F.lit(True).alias("_ghost")))))
    crossings = levels.select("*", F.inline(homes))
    row = F.struct("opens", "t", F.struct(*ident).alias("ident"))
    level = Window.partitionBy("key", "_level", "_b").orderBy(*order)
    other = F.when(F.col("opens"), F.lead(row).over(level)).otherwise(F.lag(row).over(level))
    crossings = crossings.withColumn("_other", other).where(~F.col("_ghost"))
    fits = (F.col("_other.opens") != F.col("opens")) & (F.abs(F.col("_other.t") - F.col("t")) <= reach_ms)
    return crossings.withColumn("partner", F.when(fits, F.col("_other.ident"))).drop("_level", "_b", "_ghost", "_other")
