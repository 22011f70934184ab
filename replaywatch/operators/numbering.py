"""Numbering and running totals within large groups.

Giving rows of a topic partition consecutive offsets is a row number over the
whole partition. Done as one window it puts the partition in one task; here
totals run inside (group, bucket) windows and each bucket adds the total of all
earlier buckets of its group, taken from a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaywatch.operators._plan import spread, with_join_keys_set


def _running(df: DataFrame, group: list[str], order: list, bucket: Column, value: Column, out: str,
             gather: Callable[..., Column], join: Callable[[Column, Column], Column]) -> DataFrame:
    df = with_join_keys_set(df.withColumn("_nb", bucket).withColumn("_v", value), [*group, "_nb"])
    df = spread(df, [*group, "_nb"])
    inside = (Window.partitionBy(*group, "_nb").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy(*group).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in", gather("_v").over(inside))
    buckets = (df.groupBy(*group, "_nb").agg(gather("_v").alias("_c"))
                 .select(*group, "_nb", gather("_c").over(before).alias("_base")))
    return (df.join(buckets, [*group, "_nb"]).withColumn(out, join(F.col("_base"), F.col("_in")))
              .drop("_nb", "_v", "_in", "_base"))


def running_total(df: DataFrame, group: list[str], order: list, bucket: Column, value: Column,
                  out: str = "total") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` up to and with this one, in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group (for
    example a coarse function of the first order column); it only decides
    how the work is split.
    """
    return _running(df, group, order, bucket, value, out, F.sum,
                    lambda base, inside: F.coalesce(base, F.lit(0)) + inside)


def running_max(df: DataFrame, group: list[str], order: list, bucket: Column, value: Column,
                out: str = "highest") -> DataFrame:
    """Add ``out``: the largest ``value`` up to and with this row; otherwise as :func:`running_total`."""
    return _running(df, group, order, bucket, value, out, F.max, F.greatest)


def number_rows(df: DataFrame, group: list[str], order: list, bucket: Column,
                out: str = "n") -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each ``group`` in ``order``; see :func:`running_total`."""
    numbered = running_total(df, group, order, bucket, F.lit(1).cast("long"), out)
    return numbered.withColumn(out, F.col(out) - 1)
