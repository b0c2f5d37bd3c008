"""Name and state labels of mutual friends.

A label is ``first_name:state`` from a friend's profile.  Friends without a
profile get no label and are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.columns import label
from friendgraph.operators.mutual import PAIR, pair_mutual_friends, shared_friends
from friendgraph.operators.skew import split_lookup_join
from friendgraph.session import work_dir


def empty_labels():
    """An empty string array literal."""
    return F.array().cast("array<string>")


def _labels(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.col("user_id").alias("friend_id"),
                           label(F.col("first_name"), F.col("state")).alias("label"))


def label_friends(shared: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach labels to ``(user_a, user_b, friend_id)`` rows, dropping friends without a profile.

    ``friend_id`` is hot for a hub that is everybody's mutual friend; adaptive
    execution can split its rows.
    """
    return (split_lookup_join(shared, _labels(profiles), "friend_id")
            .select(*PAIR, "friend_id", "label"))


def mutual_friend_lookup(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per pair and labelled mutual friend: ``user_a, user_b, friend_id, label``."""
    return label_friends(shared_friends(edges), profiles)


def collect_labels(labelled: DataFrame) -> DataFrame:
    """Gather each pair's labels, ordered by friend id; equal labels all stay."""
    return (labelled.groupBy(*PAIR)
            .agg(F.array_sort(F.collect_list(F.struct("friend_id", "label"))).alias("items"))
            .select(*PAIR, F.col("items.label").alias("labels")))


def mutual_friend_profiles(edges: DataFrame, profiles: DataFrame, a: int, b: int) -> DataFrame:
    """Labels of the mutual friends of one pair, given in either order.

    One row ``(user_a, user_b, labels)``, or none when the two are not friends
    or no mutual friend has a profile.  Profiles are narrowed to the mutual
    friends before they are used.
    """
    row = pair_mutual_friends(edges, a, b)
    shared = row.select(*PAIR, F.explode("mutual_friends").alias("friend_id"))
    wanted = profiles.join(shared.select(F.col("friend_id").alias("user_id")), "user_id", "left_semi")
    return collect_labels(label_friends(shared, wanted))


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct valid pairs of a request table, smaller id first."""
    return (requests
            .where(F.col("user_b").isNotNull() & (F.col("user_a") != F.col("user_b")))
            .select(F.least("user_a", "user_b").alias("user_a"),
                    F.greatest("user_a", "user_b").alias("user_b"))
            .distinct())


def answer_pair_requests(requests: DataFrame, edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Labels of the mutual friends of each requested pair.

    One row per request: ``request_id, user_a, user_b`` as submitted and
    ``labels`` (empty when the pair has none, is not connected, names the same
    user twice or misses ``user_b``).  Only the edges of requested users are
    read, which is exact: a pair's answer depends on its two users' lists alone.
    Those edges are checkpointed to the session's checkpoint folder, as the
    rest of the plan reads them several times.
    """
    pairs = requested_pairs(requests)
    users = (pairs.select(F.col("user_a").alias("user_id"))
             .unionByName(pairs.select(F.col("user_b").alias("user_id")))
             .distinct())
    # Read several times below, so the requested users' edges are written once
    # to the checkpoint folder.
    work_dir(edges.sparkSession)
    local_edges = split_lookup_join(edges, users, "user_id", how="left_semi").checkpoint(eager=True)
    answers = collect_labels(label_friends(shared_friends(local_edges, pairs), profiles))
    keyed = requests.select("request_id", "user_a", "user_b",
                            F.least("user_a", "user_b").alias("_lo"),
                            F.greatest("user_a", "user_b").alias("_hi"))
    return (keyed.join(answers.select(F.col("user_a").alias("_lo"), F.col("user_b").alias("_hi"), "labels"),
                       ["_lo", "_hi"], "left")
            .select("request_id", "user_a", "user_b",
                    F.coalesce(F.col("labels"), empty_labels()).alias("labels")))
