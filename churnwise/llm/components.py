"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import materialise


def _lowest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with its lowest neighbour, or itself if that is lower."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the lowest node reachable) for every node of ``links(a, b)``.

    Each step hangs the higher neighbours of every node, then its lower ones,
    on the lowest of them. Links never grow in number, and the stars they end
    in are reached after a number of steps that grows as the square of the
    logarithm of the nodes. Each step's links are written to the checkpoint folder.
    """
    links = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_lowest(large), "a")
        hung = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        links = materialise(hung.where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
