"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.corpus import settled


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns ``a`` and ``b``, in any order and with repeats.
    Returns ``node`` and ``root`` for every node but the roots themselves.

    Links are moved in turn to the smallest neighbour of their lower and of
    their upper end, until every node hangs on its root.  The number of links
    never grows, and each round is a few joins and aggregations, so a node with
    very many neighbours needs no task that holds them.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges, before = settled(edges, "links"), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        edges = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
        moved = edges.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = settled(moved.union(lowest).distinct(), "links")
