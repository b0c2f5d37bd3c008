"""How deep each user sits in the graph's core."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.operators.mutual import mutual_graph_edges
from friendgraph.operators.rounds import stored_lists
from friendgraph.session import work_dir


def core_numbers(edges: DataFrame) -> DataFrame:
    """``user_id, core_number``: the largest k such that the user is in a group where all have k friends in the group.

    Friends list each other.  Users who list or are listed but have no friends get 0.

    Everyone starts with their number of friends.  In each round a user's number becomes the
    largest k for which k friends have a number of k or more; when nobody's changes,
    these are the core numbers (Lü et al., 2016).  A user's friends are counted
    per number before they meet, so a hub's group has one row per distinct number.  The lists
    of friends stay where they are; a round shuffles the numbers only.
    """
    work_dir(edges.sparkSession)
    friends = mutual_graph_edges(edges).checkpoint()
    cores = friends.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("core")).checkpoint()
    total = None
    highest_first = Window.partitionBy("user_id").orderBy(F.desc("core"))
    with stored_lists(friends) as lists:
        while total != (total := cores.agg(F.sum("core")).first()[0]):
            counts = (lists.join(cores).groupBy(F.col("friend_id").alias("user_id"), "core")
                      .agg(F.count(F.lit(1)).alias("n")))
            reached = F.least("core", F.sum("n").over(highest_first))
            cores = (counts.select("user_id", reached.cast("int").alias("core")).groupBy("user_id")
                     .agg(F.max("core").alias("core")).checkpoint())
    everyone = edges.select("user_id").union(edges.select("friend_id")).distinct()
    return (everyone.join(cores, "user_id", "left")
            .select("user_id", F.coalesce("core", F.lit(0)).cast("int").alias("core_number")))
