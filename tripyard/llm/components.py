"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.corpus import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: node and component.

    ``links`` has long columns a and b.  Each round first hangs a node's larger
    neighbours on its smallest one, then its smaller ones (alternating large
    and small stars), which ends after few rounds even for long chains.  Only
    minima are gathered per node, so a node may have any number of links.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        hung = small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = saved(hung.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        # Done when every node has one link, to a node that has none of its own upwards.
        moved = after.exceptAll(edges).limit(1).count() or edges.exceptAll(after).limit(1).count()
        edges = after
        if not moved:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
