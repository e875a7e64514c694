"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.workspace import Workspace


def _to_lowest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's lowest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_parent(links: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them. Every link
    points from ``a`` down to ``b``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct()


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """The lowest node that each linked node reaches: ``(node, component)``.

    ``links`` has two long columns ``a`` and ``b``; null ends and links of a
    node to itself are ignored, repeats and directions do not matter, and an
    empty table gives an empty result. Links are redrawn towards lower nodes
    until every component is a star around its lowest node, which takes a
    number of passes that grows with the logarithm of its size. Each pass
    groups and joins links by node and keeps nothing on the driver.
    """
    links = work.store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        links = work.store(_to_parent(_to_lowest(links)))
