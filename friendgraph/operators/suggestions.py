"""People you may know: users who are not connected but list the same friends.

Two users share an id when both list it.  Following every id to all who list it
costs the sum of squared listings, which one account listed by most members makes
quadratic.  Ids with more than ``hub_listings`` listings, the hubs, are therefore
not followed:

1. Users who share another id are found by a self-join on it.  The hubs they share
   as well are counted from the short list of hubs that each user carries.
2. Candidates who share nothing but hubs matter only where these could still beat a user's
   ``k`` best so far.  Users with the same hubs form a group, and what they need
   is the same: the first users in order of shared hubs, then of id.  A user reads as
   many of them as can be needed, which is ``k``, plus one for each user to whom they are already
   connected.  That adds up to the number of friendships, not to its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.operators.graph import friend_pairs
from friendgraph.operators.ranking import positions_within
from friendgraph.operators.skew import split_lookup_join
from friendgraph.session import work_dir

# Listings from which an id is a hub.
HUB_LISTINGS = 1000


def _both_ways(pairs: DataFrame, a: str, b: str, *others: str) -> DataFrame:
    return pairs.select(a, b, *others).union(pairs.select(b, a, *others)).toDF("user_id", "suggested_id", *others)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of each user with the highest ``shared_count``, with their ``rank``."""
    order = Window.partitionBy("user_id").orderBy(F.desc("shared_count"), "suggested_id")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _doubling(position: Column) -> Column:
    """Number of the stretch that holds a position: 1, 2-3, 4-7, 8-15..."""
    return F.floor(F.log2(position)).cast("int")


def _up_to(rows: DataFrame, key: str, depth: str, ordered: DataFrame) -> DataFrame:
    """Each of ``rows`` beside the rows of ``ordered`` with the same ``key`` whose ``position`` is at most ``depth``.

    An equi-join on stretches that double in length, so at most about twice the wanted
    rows are compared, and adaptive execution can split a key with many rows.
    """
    reaching = rows.withColumn("_stretch", F.explode(F.sequence(F.lit(0), _doubling(F.col(depth)))))
    return (split_lookup_join(reaching, ordered.withColumn("_stretch", _doubling(F.col("position"))), [key, "_stretch"])
            .where(F.col("position") <= F.col(depth)).drop("_stretch"))


def _sharing_others(edges: DataFrame, hubs_of: DataFrame, connected: DataFrame) -> DataFrame:
    """Unconnected users who share an id that is no hub, with the number of all ids they share."""
    ordinary = split_lookup_join(edges.where("NOT is_hub").select("user_id", "friend_id"), hubs_of, "user_id")
    other = ordinary.select("friend_id", F.col("user_id").alias("suggested_id"), F.col("hubs").alias("other_hubs"))
    pairs = (ordinary.join(other, "friend_id").where(F.col("user_id") < F.col("suggested_id"))
             .groupBy("user_id", "suggested_id")
             .agg((F.count(F.lit(1)) + F.max(F.size(F.array_intersect("hubs", "other_hubs")))).alias("shared_count")))
    return _both_ways(pairs.join(connected.toDF("user_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti"),
                      "user_id", "suggested_id", "shared_count")


def _by_shared_hubs(groups: DataFrame, users: DataFrame) -> DataFrame:
    """For each group of ``groups``, the users who share hubs with it, in order: ``hubs, position, suggested_id, shared_count``.

    ``depth`` says how many are needed and ``least`` how many hubs must be
    shared.  A set of hubs that has ``least`` of them in common with the group has one
    among the rarest ones that are left when ``least - 1`` are taken away.
    """
    members = positions_within(users.select("user_id", F.col("hubs").alias("other_hubs")), ["other_hubs"], ["user_id"])
    rarest = F.slice("hubs", 1, F.greatest(F.size("hubs") - F.col("least") + 1, F.lit(1)))
    others = members.select("other_hubs").distinct().withColumn("hub", F.explode("other_hubs"))
    alike = (groups.withColumn("hub", F.explode(rarest)).join(others, "hub").drop("hub").distinct()
             .withColumn("shared_count", F.size(F.array_intersect("hubs", "other_hubs")).cast("long"))
             .where(F.col("shared_count") >= F.col("least")))
    found = (_up_to(alike, "other_hubs", "depth", members)
             .select("hubs", "shared_count", F.col("user_id").alias("suggested_id"), (-F.col("shared_count")).alias("_fewer")))
    return positions_within(found, ["hubs"], ["_fewer", "suggested_id"]).drop("_fewer")


def friend_suggestions(edges: DataFrame, k: int = 10, hub_listings: int = HUB_LISTINGS) -> DataFrame:
    """The ``k`` users with whom each user shares the most listed friends, not counting those connected to them.

    Columns: ``user_id, rank, suggested_id, shared_count``; ties go to the smaller
    id.  ``edges`` are distinct.  Users who list nobody neither get suggestions nor
    are suggested, and a user without candidates has no row.  ``hub_listings``
    changes the way to the result, not the result.
    """
    work_dir(edges.sparkSession)
    listings = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("listings"))
    marked = (split_lookup_join(edges, listings.where(F.col("listings") > hub_listings), "friend_id", "left")
              .withColumn("is_hub", F.col("listings").isNotNull()).checkpoint())
    rarest_first = F.array_sort(F.collect_list(F.when(F.col("is_hub"), F.struct("listings", "friend_id"))))
    hubs_of = marked.groupBy("user_id").agg(rarest_first["friend_id"].alias("hubs")).checkpoint()
    connected = friend_pairs(edges).checkpoint()

    near = _best(_sharing_others(marked, hubs_of, connected), k).drop("rank").checkpoint()

    known = _both_ways(connected, "user_a", "user_b")
    reach = known.groupBy("user_id").agg((F.count(F.lit(1)) + k + 1).alias("depth"))
    to_beat = near.groupBy("user_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("shared_count")).otherwise(1).cast("int").alias("least"))
    open_users = (hubs_of.where(F.size("hubs") > 0).join(to_beat, "user_id", "left").fillna(1, ["least"])
                  .where(F.size("hubs") >= F.col("least")).join(reach, "user_id").checkpoint())
    groups = open_users.groupBy("hubs").agg(F.max("depth").alias("depth"), F.min("least").alias("least"))
    ordered = _by_shared_hubs(groups, hubs_of.where(F.size("hubs") > 0))
    far = (_up_to(open_users.select("user_id", "hubs", "depth"), "hubs", "depth", ordered)
           .where(F.col("user_id") != F.col("suggested_id"))
           .join(known, ["user_id", "suggested_id"], "left_anti"))

    # Who is in both shares more than hubs, and the higher count is the whole one.
    candidates = (near.unionByName(far.select(*near.columns)).groupBy("user_id", "suggested_id")
                  .agg(F.max("shared_count").alias("shared_count")))
    return _best(candidates, k).select("user_id", "rank", "suggested_id", "shared_count")
