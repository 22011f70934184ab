"""Plan-shaping helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaywatch.sources.files import total_size

# Stored input per partition: some hundred thousand log records, sorted several times in a task.
PARTITION_BYTES = 4 << 20
# More partitions than this only where the session asks for them: each costs every task before the shuffle a block.
MOST_PARTITIONS = 10_000


def with_join_keys_set(df: DataFrame, cols: list[str]) -> DataFrame:
    """Filter out null join keys before a frame is split into two branches that
    are joined back on ``cols``.

    The optimizer would otherwise infer this filter on one branch only; the
    branches would then differ and the shuffle below them could not be reused.
    """
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def partitions_for(df: DataFrame) -> int:
    """Partitions for sorting ``df``: the session's shuffle partitions, or more if its files are large.

    With a fixed number, what one task sorts would grow with the log.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-total_size(df.sparkSession, df.inputFiles()) // PARTITION_BYTES)
    return max(least, min(needed, MOST_PARTITIONS))


def spread(df: DataFrame, cols: list[str]) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` over as many partitions as its input needs.

    Adaptive execution merges partitions by their compressed size. Sorted for windows and
    joins, such a partition takes many times that memory, so it isn't merged here.
    """
    return df.repartition(partitions_for(df), *cols)
