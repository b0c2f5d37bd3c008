"""Edges, pairs and adjacency tables of the friendship graph.

Terms used throughout the library:

* an **edge** is one listing ``user_id -> friend_id``; a friendship need not be
  listed by both sides;
* a **pair** is an unordered friendship ``(user_a, user_b)`` with
  ``user_a < user_b`` that at least one side lists;
* the **adjacency** of a user is the sorted set of ids the user lists.

The pair operators work on edges in long form.  A friend list is never copied
onto a pair row, because a hub that lists most members would otherwise be
copied once per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.skew import split_lookup_join


def empty_ids():
    """An empty bigint array literal."""
    return F.array().cast("array<bigint>")


def clean_links(links: DataFrame) -> DataFrame:
    """Listings with a friend other than the user themself."""
    return (links.select("user_id", "friend_id")
            .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id"))))


def edges_from_links(links: DataFrame) -> DataFrame:
    """Distinct directed edges ``(user_id, friend_id)`` of a friend link log.

    Null friends and self-listings are dropped; repeated rows and repeated
    listings collapse into one edge.  The output is hash-partitioned on both
    columns, which the membership tests below reuse without another shuffle.
    """
    return clean_links(links).distinct()


def edges_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """One edge per user and listed friend of an adjacency table."""
    return (adjacency
            .select("user_id", F.explode("friends").alias("friend_id"))
            .where(F.col("friend_id") != F.col("user_id"))
            .distinct())


def adjacency_from_edges(edges: DataFrame) -> DataFrame:
    """One row per listing user with the ascending set of listed friends.

    Map-side partial aggregation removes repeats before the shuffle.  The
    hub's row necessarily holds the hub's whole list; that is the shape of
    the table, and no other operator needs it.
    """
    return (edges.groupBy("user_id")
            .agg(F.array_sort(F.collect_set("friend_id")).alias("friends")))


def build_adjacency(links: DataFrame) -> DataFrame:
    """Adjacency table of a friend link log: one row per user who lists anyone."""
    return adjacency_from_edges(clean_links(links))


def _pair_key(edges: DataFrame) -> tuple[Column, Column]:
    return (F.least("user_id", "friend_id").alias("user_a"),
            F.greatest("user_id", "friend_id").alias("user_b"))


def pair_listings(edges: DataFrame) -> DataFrame:
    """One row per pair with flags saying which side lists the other.

    Columns: ``user_a, user_b, a_lists_b, b_lists_a``.
    """
    lo, hi = _pair_key(edges)
    return (edges.groupBy(lo, hi)
            .agg(F.max(F.col("user_id") < F.col("friend_id")).alias("a_lists_b"),
                 F.max(F.col("user_id") > F.col("friend_id")).alias("b_lists_a")))


def friend_pairs(edges: DataFrame) -> DataFrame:
    """One row per friendship, smaller id first, whichever side lists it."""
    lo, hi = _pair_key(edges)
    return edges.select(lo, hi).distinct()


def one_sided_pairs(edges: DataFrame) -> DataFrame:
    """Pairs listed by exactly one side, with the id of the side that lists it."""
    return (pair_listings(edges)
            .where(F.col("a_lists_b") != F.col("b_lists_a"))
            .select("user_a", "user_b",
                    F.when(F.col("a_lists_b"), F.col("user_a")).otherwise(F.col("user_b")).alias("lister")))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Number of distinct friends each user lists."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Number of users per out-degree and per in-degree.

    Columns: ``direction`` (``out``: friends a user lists; ``in``: users who
    list them), ``degree`` and ``users``.  Only users with a degree of at
    least one appear.  Both steps are aggregations combined on the map side,
    so a hub adds one row to one group and never a hot partition; the output
    has one row per distinct degree.
    """
    def histogram(key: str, direction: str) -> DataFrame:
        per_user = edges.groupBy(key).agg(F.count(F.lit(1)).alias("degree"))
        return (per_user.groupBy("degree").agg(F.count(F.lit(1)).alias("users"))
                .select(F.lit(direction).alias("direction"), "degree", "users"))

    return histogram("user_id", "out").unionByName(histogram("friend_id", "in"))


def reciprocity_by_channel(links: DataFrame) -> DataFrame:
    """Per listing channel, how many listings the other side returns.

    A listing is a distinct ``(user_id, friend_id, channel)`` of the link log
    (null friends and self-listings dropped); it is returned when the friend
    lists the user back through any channel.  Columns: ``channel`` (null is
    its own group), ``listings``, ``returned`` and ``returned_share``.  The
    test for a return joins on the pair, so a hub's listings spread over as
    many keys as it has friends; the grouping by channel combines on the
    map side.
    """
    listed = (links.select("user_id", "friend_id", "channel")
              .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
              .distinct())
    back = (listed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
            .distinct()
            .withColumn("_returned", F.lit(1)))
    return (listed.join(back, ["user_id", "friend_id"], "left")
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("listings"), F.count("_returned").alias("returned"))
            .withColumn("returned_share", F.col("returned") / F.col("listings")))


def pair_degrees(edges: DataFrame) -> DataFrame:
    """Pairs with the out-degree of each side that lists the other.

    Columns: ``user_a, user_b, degree_a, degree_b``; a degree is null when that
    side does not list the other, so a pair listed both ways has two degrees.
    Each edge carries its owner's degree into the pair grouping.  A hub's
    own edges share one join key, which adaptive execution can split
    (:func:`friendgraph.operators.skew.split_lookup_join`).
    """
    degrees = out_degrees(edges)
    listed = split_lookup_join(edges, degrees, "user_id")
    lo, hi = _pair_key(listed)
    return (listed.groupBy(lo, hi)
            .agg(F.max(F.when(F.col("user_id") < F.col("friend_id"), F.col("degree"))).alias("degree_a"),
                 F.max(F.when(F.col("user_id") > F.col("friend_id"), F.col("degree"))).alias("degree_b")))


def pair_friend_lists(edges: DataFrame) -> DataFrame:
    """Both friend lists on each pair's row, a list only where its owner lists the other.

    Columns: ``user_a, user_b, friends_a, friends_b``.  The output itself holds
    a copy of each list per pair, so its size is the sum of squared degrees;
    the pair operators in :mod:`friendgraph.operators.mutual` avoid this form.
    The longer list of a pair comes last and is never shuffled with the pair, so
    what is moved is the shorter lists: a hub's list is copied only into the result.
    """
    adjacency = adjacency_from_edges(edges)
    both = F.col("degree_a").isNotNull() & F.col("degree_b").isNotNull()
    a_is_longer = F.col("degree_b").isNull() | (F.col("degree_a") > F.col("degree_b"))
    pairs = pair_degrees(edges).select(
        "user_a", "user_b", both.alias("both"), F.coalesce(a_is_longer, F.lit(False)).alias("a_is_longer"))
    ends = [F.when(F.col("a_is_longer"), F.col(x)).otherwise(F.col(y)) for x, y in (("user_a", "user_b"), ("user_b", "user_a"))]
    pairs = pairs.select("*", ends[0].alias("longer"), ends[1].alias("shorter"))
    shorter = adjacency.select(F.col("user_id").alias("shorter"), F.lit(True).alias("both"), F.col("friends").alias("short_list"))
    longer = adjacency.select(F.col("user_id").alias("longer"), F.col("friends").alias("long_list"))
    with_shorter = split_lookup_join(pairs, shorter, ["shorter", "both"], "left")
    return (split_lookup_join(with_shorter, longer, "longer")
            .select("user_a", "user_b",
                    F.when(F.col("a_is_longer"), F.col("long_list")).otherwise(F.col("short_list")).alias("friends_a"),
                    F.when(F.col("a_is_longer"), F.col("short_list")).otherwise(F.col("long_list")).alias("friends_b")))
