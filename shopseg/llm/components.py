"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.llm.common import scratch_table


def _are_stars(links: DataFrame) -> bool:
    """Whether every node points at one other only, which points nowhere."""
    ends = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(links.select("to", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 OR out + into > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); the component is
    its smallest node. Links may repeat and point either way; an empty table has no nodes.

    Links are turned towards the smallest neighbour again and again ("large star" and
    "small star") until every node points straight at the smallest of its component. Each
    step shuffles the links once or twice and never gathers a component in one place.
    """
    low, high = F.least("a", "b").alias("to"), F.greatest("a", "b").alias("node")
    stars = scratch_table(links.where("a <> b").select(high, low).distinct(), "links")
    while not _are_stars(stars):
        # Large star: every larger neighbour of a node points at the node's smallest neighbour.
        both = stars.union(stars.select(F.col("to"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        up = stars.withColumnsRenamed({"node": "larger", "to": "node"}).join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("to"))
        # Small star: the smaller neighbours of a node, and the node, point at the smallest.
        up = scratch_table(up.distinct(), "links")
        least = up.groupBy("node").agg(F.min("to").alias("least"))
        down = up.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        stars = scratch_table(down.union(least.select("node", F.col("least").alias("to"))).distinct(), "links")
    return stars.union(stars.select("to", "to")).groupBy("node").agg(F.min("to").alias("component"))
