"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaywatch.llm.storage import store


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b``, one undirected link per row.
    Returns ``node`` and ``component``; nodes without a link to another node give
    no row. Each step points every node at its smallest neighbour and contracts
    the links accordingly, until none is left. The smallest node of a component
    never moves, so it names the component. A hub costs no more than its links:
    the minimum over neighbours combines before the shuffle.
    """
    links = store(links.select("a", "b").filter("a <> b"), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    first = True
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moves")
        if first:
            labels, first = moves.select(F.col("a").alias("node"), F.col("to").alias("component")), False
        else:
            labels = labels.join(moves, labels.component == moves.a, "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        left, right = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        links = store(links.join(left, "a").join(right, "b").filter("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .distinct(), "links")
    return labels
