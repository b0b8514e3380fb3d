"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.session import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by
    its smallest node.

    Each pass hangs every node's larger neighbours, and then the node itself, below its
    smallest neighbour, until only stars are left. The number of passes grows with the
    logarithm of the longest path. Groups are only ever reduced to their minimum, and tables
    are joined by merging, so that none passes through the driver."""
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.where("b > a").join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = up.unionByName(low.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        large = stored(large, "links")
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down.hint("merge"), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        next_edges = stored(small.unionByName(down.withColumnRenamed("low", "b")).distinct(), "links")
        if not next_edges.join(next_edges.select(F.col("b").alias("a")).hint("merge"), "a", "left_semi").take(1):
            break
        edges = next_edges
    stars = next_edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
