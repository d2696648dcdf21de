"""Connected components of a graph too large for one machine.

Alternates two steps that each node does with its neighbours only: hang every
larger neighbour on the smallest one, then do the same with smaller neighbours.
The links become stars around each component's smallest node after a number of
passes that grows with the logarithm of the graph, also for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import cut_lineage


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every link of the input leads from a larger ``a`` to a smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered; order, repeats and links of a
    node to itself don't matter, links with a NULL end are ignored. Without
    links the result is empty. Each pass is checkpointed, so a lost executor
    costs one pass at most.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, links = None, cut_lineage(links)
    while (now := _digest(links)) != before:
        before = now
        links = cut_lineage(_hang_smaller(_hang_larger(links)))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
