"""Connected components of a link table, in rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.spread import settled


def _hang(links: DataFrame, with_self: bool) -> DataFrame:
    """Link each neighbour of ``u`` to the smallest one; with_self: ``u`` itself counts among them."""
    least = F.min("v")
    least = settled(links.groupBy("u").agg((F.least("u", least) if with_self else least).alias("least")))
    return links.join(least, "u")


def _apart(links: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or one that has a smaller neighbour itself."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        links.select("v", F.lit(0), F.lit(1)))
    found = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return not found.where("above > 0 and above + below > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` but the smallest of each.

    ``links`` has two columns of ids in either order.  Each round first links
    every node's larger neighbours to its smallest one, then all its smaller
    neighbours; chains shorten to stars in a number of rounds that grows with
    the logarithm of their length.  Links that are stars already take no
    round.  Null ids and links of a node with itself are ignored.
    """
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a) != F.col(b))
    links = settled(links.distinct())
    while _apart(links):
        both = links.union(links.select("v", "u"))
        large = _hang(both, True).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = settled(large.distinct())
        small = _hang(large, False)
        links = settled(small.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                        .union(small.select("u", "least")).distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
