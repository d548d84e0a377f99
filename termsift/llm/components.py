"""Connected components of a graph given as an edge table, in distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``); a component is its smallest node.

    Alternates two steps: every node hands its larger neighbours, then its smaller ones, to the smallest node it
    knows.  Both keep components intact and end in stars around the smallest nodes after a few rounds, whatever
    the degrees.  Each round is checkpointed, so lost executors don't restart the loop.  Null nodes are ignored.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b")
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        handed = stars.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = handed.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
