"""Mutual friends, their counts and triangles.

Two users who list each other have as mutual friends the ids that both of them
list.  Intersecting whole friend lists per pair costs the sum of squared
degrees, which a hub listed by most members turns into a quadratic job.  The
operators here instead orient every pair towards its endpoint with fewer
friends, expand only that endpoint's edges, and keep a candidate when the other
endpoint lists it too, which is an equi-join on ``(user_id, friend_id)``.  The
work is the sum over pairs of the smaller degree, O(m^1.5) for m edges at
worst (Chiba and Nishizeki, 1985), and no group ever holds a hub's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.graph import empty_ids, out_degrees, pair_degrees, pair_listings
from friendgraph.operators.skew import split_lookup_join
from friendgraph.session import work_dir

PAIR = ["user_a", "user_b"]
# Pairs counted first, per pair wanted, when only those with the most mutual friends are asked for.
FIRST_LOOK = 100


def _both_list(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("degree_a").isNotNull() & F.col("degree_b").isNotNull())


def _expand_smaller_side(edges: DataFrame, mutual: DataFrame) -> DataFrame:
    """Candidate rows ``(via, other, friend_id)`` of mutual pairs.

    ``via`` is the endpoint with fewer friends (the smaller id on a tie) and
    ``friend_id`` runs over its edges.
    """
    via_first = F.col("degree_a") <= F.col("degree_b")
    oriented = mutual.select(
        F.when(via_first, F.col("user_a")).otherwise(F.col("user_b")).alias("via"),
        F.when(via_first, F.col("user_b")).otherwise(F.col("user_a")).alias("other"))
    via_edges = edges.select(F.col("user_id").alias("via"), "friend_id")
    return (oriented.join(via_edges, "via")
            .where(F.col("friend_id") != F.col("other")))


def _keep_listed_by_other(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    other_edges = edges.select(F.col("user_id").alias("other"), "friend_id")
    return split_lookup_join(candidates, other_edges, ["other", "friend_id"], "left_semi")


def shared_friends(edges: DataFrame, pairs: DataFrame | None = None,
                   degrees: DataFrame | None = None) -> DataFrame:
    """One row ``(user_a, user_b, friend_id)`` per mutual friend of each pair.

    Only pairs whose two users list each other have mutual friends.  When
    ``pairs`` (columns ``user_a, user_b``) is given, the work is restricted to
    those pairs.  ``degrees`` is :func:`pair_degrees` of ``edges`` when the
    caller already has it, so one plan computes it once.
    """
    mutual = _both_list(degrees if degrees is not None else pair_degrees(edges))
    if pairs is not None:
        mutual = mutual.join(pairs.select(*PAIR), PAIR, "left_semi")
    candidates = _expand_smaller_side(edges, mutual)
    return _keep_listed_by_other(edges, candidates).select(
        F.least("via", "other").alias("user_a"), F.greatest("via", "other").alias("user_b"), "friend_id")


def _with_every_pair(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """Shared-friend rows plus one row with a null friend for every pair.

    Grouping this by pair gives every pair a row, those without mutual
    friends included, in one aggregation instead of an outer join.
    """
    return shared.unionByName(pairs.select(*PAIR, F.lit(None).cast("bigint").alias("friend_id")))


def mutual_friends(edges: DataFrame) -> DataFrame:
    """Mutual friends of every pair, ascending; empty unless both list each other.

    Columns: ``user_a, user_b, mutual_friends``.  Users who share friends but
    neither lists the other have no row.
    """
    pairs = pair_degrees(edges)
    return (_with_every_pair(pairs, shared_friends(edges, degrees=pairs))
            .groupBy(*PAIR)
            .agg(F.array_sort(F.collect_list("friend_id")).alias("mutual_friends")))


def mutual_friend_counts(edges: DataFrame) -> DataFrame:
    """Number of mutual friends of every pair, zeros included.

    Columns: ``user_a, user_b, mutual_count``.  Counting happens on the long
    form, so no list is ever built.
    """
    return count_pairs(edges, pair_degrees(edges))


def pairs_within_reach(edges: DataFrame, k: int) -> DataFrame:
    """The pairs that can be among the ``k`` with the most mutual friends, with their degrees.

    A pair has fewer mutual friends than either side has friends.  The pairs for
    which this bound is highest are counted first, ``FIRST_LOOK`` times ``k`` of
    them.  Their ``k``-th best count is a mark that all others must be able to reach.
    """
    both = F.col("degree_a").isNotNull() & F.col("degree_b").isNotNull()
    work_dir(edges.sparkSession)
    pairs = pair_degrees(edges).withColumn("most", F.when(both, F.least("degree_a", "degree_b") - 1).otherwise(0)).checkpoint()
    likely = pairs.orderBy(F.desc("most"), *PAIR).limit(FIRST_LOOK * k)
    best = count_pairs(edges, likely).orderBy(F.desc("mutual_count")).limit(k)
    mark = best.agg(F.min("mutual_count").alias("count"), F.count(F.lit(1)).alias("pairs")).first()
    return pairs.where(F.col("most") >= (mark["count"] if mark["pairs"] == k else 0)).drop("most")


def highest_counts(edges: DataFrame, k: int) -> DataFrame:
    """:func:`mutual_friend_counts` of at least the ``k`` pairs with the most mutual friends, ties included."""
    work_dir(edges.sparkSession)
    edges = edges.checkpoint()
    return count_pairs(edges, pairs_within_reach(edges, k))


def count_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_count`` of ``pairs``, which carry their degrees (:func:`pair_degrees`)."""
    return (_with_every_pair(pairs, shared_friends(edges, degrees=pairs))
            .groupBy(*PAIR).agg(F.count("friend_id").alias("mutual_count")))


def _gained_friends(added: DataFrame, friends: DataFrame, listers: DataFrame) -> DataFrame:
    """Pairs of old friends that gain a mutual friend by an added listing: ``user_a, user_b, friend_id``.

    ``added`` lists ``friend_id`` for ``user_id``.  Who is a friend of the user
    (``friends``) and lists the friend as well (``listers``) is found from the
    shorter of the two lists.
    """
    sizes = [("user_id", friends, "n_friends"), ("friend_id", listers, "n_listers")]
    for key, lists, count in sizes:
        added = split_lookup_join(added, lists.groupBy(key).agg(F.count(F.lit(1)).alias(count)), key)
    by_friends = F.col("n_friends") <= F.col("n_listers")
    triple = ["user_id", "other_id", "friend_id"]
    found = [split_lookup_join(added.where(shorter).join(lists, key).select(*triple), test, [other, "other_id"], "left_semi")
             for shorter, lists, key, test, other in ((by_friends, friends, "user_id", listers, "friend_id"),
                                                      (~by_friends, listers, "friend_id", friends, "user_id"))]
    return (found[0].select(*triple).union(found[1].select(*triple))
            .select(F.least("user_id", "other_id").alias("user_a"), F.greatest("user_id", "other_id").alias("user_b"),
                    "friend_id").distinct())


def mutual_count_changes(ties: DataFrame, since: int) -> DataFrame:
    """What listings added at ``since`` add to the mutual-friend counts: ``user_a, user_b, mutual_count``.

    ``ties`` has one row per user and other user they list or are listed by, with
    the times ``lists_since`` and ``listed_since`` (null if not); all ties of both
    sides of every added listing must be there.  Listings are never taken back, so
    counts only grow:

    * a new pair starts at zero;
    * two users who now list each other start with all their mutual friends;
    * a listing ``u -> f`` adds ``f`` to the pair of ``u`` and each friend of ``u``
      who also lists ``f``.
    """
    both = F.col("lists_since").isNotNull() & F.col("listed_since").isNotNull()
    fresh = both & (F.greatest("lists_since", "listed_since") == since)
    pairs = ties.where((F.col("user_id") < F.col("other_id")) & (F.greatest("lists_since", "listed_since") == since))
    named = [F.col("user_id").alias("user_a"), F.col("other_id").alias("user_b")]

    started = ties.where(fresh)
    edges = split_lookup_join(ties.where("lists_since IS NOT NULL"), started.select("user_id").distinct(), "user_id",
                              "left_semi").select("user_id", F.col("other_id").alias("friend_id"))
    begun = shared_friends(edges, started.where("user_id < other_id").select(*named))

    added = ties.where(F.col("lists_since") == since).select("user_id", F.col("other_id").alias("friend_id"))
    friends = ties.where(both & ~fresh).select("user_id", "other_id")
    listers = ties.where("listed_since IS NOT NULL").select(F.col("user_id").alias("friend_id"), "other_id")
    gained = _gained_friends(added, friends, listers)
    return (_with_every_pair(pairs.select(*named), begun.unionByName(gained))
            .groupBy(*PAIR).agg(F.count("friend_id").alias("mutual_count")))


def pair_mutual_friends(edges: DataFrame, a: int, b: int) -> DataFrame:
    """The mutual-friends row of one pair, given in either order.

    Only the two users' edges are read: the filter on ``user_id`` reaches the
    Parquet scan.  No row when neither lists the other or ``a == b``.
    """
    lo, hi = (a, b) if a <= b else (b, a)
    two = edges.where(F.col("user_id").isin(lo, hi))
    by_friend = (two.groupBy("friend_id")
                 .agg(F.max(F.col("user_id") == lo).alias("by_lo"),
                      F.max(F.col("user_id") == hi).alias("by_hi")))
    summary = by_friend.agg(
        F.max((F.col("friend_id") == hi) & F.col("by_lo")).alias("a_lists_b"),
        F.max((F.col("friend_id") == lo) & F.col("by_hi")).alias("b_lists_a"),
        F.array_sort(F.collect_list(F.when(F.col("by_lo") & F.col("by_hi"), F.col("friend_id")))).alias("ids"))
    both = F.col("a_lists_b") & F.col("b_lists_a")
    return (summary.where(F.col("a_lists_b") | F.col("b_lists_a"))
            .select(F.lit(lo).cast("long").alias("user_a"), F.lit(hi).cast("long").alias("user_b"),
                    F.when(both, F.col("ids")).otherwise(empty_ids()).alias("mutual_friends")))


def mutual_graph_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every pair whose users list each other."""
    both = pair_listings(edges).where(F.col("a_lists_b") & F.col("b_lists_a"))
    return (both.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
            .unionByName(both.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"))))


def triangle_count(edges: DataFrame) -> DataFrame:
    """Number of triangles of mutual friendships, as one row ``triangles``.

    Every friendship points from the user with fewer friends to the one with
    more (the smaller id first on a tie).  A triangle then has one user who points
    to both others, and is found once, from there.  Nobody points to more than the
    square root of twice the number of friendships, hubs included.
    """
    sides = [F.struct(F.col(f"degree_{x}").alias("degree"), F.col(f"user_{x}").alias("user_id")) for x in "ab"]
    arrows = (pair_degrees(mutual_graph_edges(edges)).select(F.least(*sides).alias("start"), F.greatest(*sides).alias("end"))
              .select("start.user_id", F.col("end.user_id").alias("friend_id"), "end.degree"))
    others = arrows.select("user_id", F.col("friend_id").alias("other_id"), F.col("degree").alias("other_degree"))
    corners = (arrows.join(others, "user_id")
               .where((F.col("degree") < F.col("other_degree"))
                      | ((F.col("degree") == F.col("other_degree")) & (F.col("friend_id") < F.col("other_id"))))
               .select(F.col("friend_id").alias("user_id"), F.col("other_id").alias("friend_id")))
    return (split_lookup_join(corners, arrows.select("user_id", "friend_id"), ["user_id", "friend_id"])
            .agg(F.count(F.lit(1)).alias("triangles")))


def approx_mutual_counts(edges: DataFrame) -> DataFrame:
    """Mutual-friend counts as estimates: ``user_a, user_b, mutual_count_estimate``.

    Most pairs share few friends, and a sample that keeps such a count within
    one of the truth must hold nearly all friends.  Each pair is expanded from
    its endpoint with fewer friends anyway, so the estimates are the exact counts.
    """
    return mutual_friend_counts(edges).select(*PAIR, F.col("mutual_count").cast("double").alias("mutual_count_estimate"))
