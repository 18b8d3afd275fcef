"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrift.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node the smallest node it can reach: columns ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do not matter.  Each round
    hangs every node's neighbours below its smallest neighbour, first the larger ones, then the smaller
    ones, until all links are stars.  The number of rounds grows with the logarithm of the longest chain,
    and a node's neighbours are only ever aggregated or joined, never gathered.  Rounds are written to the
    shared checkpoint folder, so a lost executor costs one round at most.
    """
    stars = store(_downward(links), "links")
    state = _state(stars)
    while True:
        larger = _rehang(stars.union(stars.select("b", "a")), F.col("b") > F.col("a"))
        stars = store(_rehang(larger, F.lit(True)), "links")
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Every link once, from its larger node ``a`` to its smaller node ``b``."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _rehang(links: DataFrame, moved: F.Column) -> DataFrame:
    """Link each ``moved`` neighbour of a node, and the node itself, to the node's smallest neighbour."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    neighbours = links.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downward(neighbours.union(smallest.select("a", F.col("low").alias("b"))))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
