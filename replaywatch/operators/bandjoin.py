"""Band join: equal key and the right time within a range of the left time.

Spark plans a join whose only equality is the key as a sort-merge join with
the time range as a residual filter, so a key with many rows compares all of
them pairwise. Adding a time bucket to the equality bounds the work: one side
is bucketed by its time, and each row of the other side is copied to the few
buckets its range can reach (at most three for a symmetric window). Copy the
narrower side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, lower_ms: int, upper_ms: int,
              how: str = "inner", key: str = "key", left_t: str = "t",
              right_t: str = "rt", copy_side: str = "right",
              bucket_ms: int | None = None) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``key`` and
    ``left_t + lower_ms <= right_t <= left_t + upper_ms`` (both ends inclusive).

    ``right`` must not share column names with ``left`` apart from ``key``,
    which is kept once. A left column ``_jb`` is taken as the left bucket
    (``floor(left_t / width)``), so a left side already partitioned by
    (key, _jb) is joined without another shuffle. With ``copy_side="right"`` each left row is present
    once, so ``how`` may be ``inner``, ``left``, ``left_semi`` or
    ``left_anti``; copying the left side allows ``inner`` only.
    """
    width = int(bucket_ms or max(1, upper_ms - lower_ms))
    rk = right.withColumnRenamed(key, "_jk")
    if copy_side == "right":
        # A right row at r matches left times in [r - upper, r - lower].
        lb = left if "_jb" in left.columns else left.withColumn(
            "_jb", F.floor(F.col(left_t) / F.lit(width)))
        first = F.floor((F.col(right_t) - F.lit(upper_ms)) / F.lit(width))
        last = F.floor((F.col(right_t) - F.lit(lower_ms)) / F.lit(width))
        rb = rk.withColumn("_jb", F.explode(F.sequence(first, last)))
    elif copy_side == "left":
        if how != "inner":
            raise ValueError("copying the left side supports inner joins only")
        first = F.floor((F.col(left_t) + F.lit(lower_ms)) / F.lit(width))
        last = F.floor((F.col(left_t) + F.lit(upper_ms)) / F.lit(width))
        lb = left.withColumn("_jb", F.explode(F.sequence(first, last)))
        rb = rk.withColumn("_jb", F.floor(F.col(right_t) / F.lit(width)))
    else:
        raise ValueError("copy_side must be 'left' or 'right'")
    cond = ((lb[key] == rb["_jk"]) & (lb["_jb"] == rb["_jb"])
            & (rb[right_t] >= lb[left_t] + F.lit(lower_ms))
            & (rb[right_t] <= lb[left_t] + F.lit(upper_ms)))
    joined = lb.join(rb, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_jb")
    return joined.drop(lb["_jb"]).drop(rb["_jb"]).drop("_jk")
