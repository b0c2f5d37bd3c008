"""Reports over the typed friend link log and profile store.

Each function takes a session and the folder holding the input tables, and
returns a DataFrame; nothing runs until the caller acts on it.  Reports that
build tables (the adjacency table, the current-profile table) publish them to
a folder and return what was written.

Defaults chosen for reproducible reports:

* ``as_of`` defaults to :data:`REPORT_DATE`, so a rerun gives the same ages;
* a pair lookup without explicit users takes :func:`default_pair`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph import schemas
from friendgraph.operators import (chains, cores, graph, history, influence, labels, mutual, profiles, ranking, states,
                                   suggestions)
from friendgraph.session import new_folder
from friendgraph.sources.buckets import BucketTable
from friendgraph.sources.tables import load_table, publish

# Reference date of the reports' ages.
REPORT_DATE = "2025-02-28"
# Last month of the retention report.
LAST_MONTH = dt.date(2025, 12, 1)
# Length of the top-k rankings.
TOP_K = 10
# The site's welcome account, friends with most members.
WELCOME_ACCOUNT = 1000
# Profile fields that make up a friend's label.
LABEL_FIELDS = ["first_name", "state"]


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "friend_links")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges_from_links(links(spark, data_dir))


def current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` of each user's current profile; no others are read."""
    members = load_table(spark, data_dir, "members").select("user_id", "updated_at", *columns)
    return profiles.current_profiles(members)


def default_pair(edge_table: DataFrame, user: int = WELCOME_ACCOUNT) -> tuple[int, int]:
    """``user`` and the smallest id that lists ``user`` and is listed back.

    Falls back to ``(user, user)`` (an empty answer) when ``user`` has no such
    friend.  Only one value reaches the driver.
    """
    back = (edge_table.where(F.col("friend_id") == user)
            .select(F.col("user_id").alias("friend_id")))
    found = (edge_table.where(F.col("user_id") == user)
             .join(back, "friend_id", "left_semi")
             .agg(F.min("friend_id").alias("b"))
             .first())
    partner = found["b"] if found is not None else None
    return user, (partner if partner is not None else user)


def build_adjacency(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Adjacency table of the link log, published to ``output`` and read back."""
    path = output or new_folder(spark, "adjacency")
    publish(graph.build_adjacency(links(spark, data_dir)), path)
    return spark.read.parquet(path)


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.friend_pairs(edges(spark, data_dir))


def pair_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pair_friend_lists(edges(spark, data_dir))


def one_sided_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.one_sided_pairs(edges(spark, data_dir))


def reciprocity_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings returned by the other side, per channel the listing came through."""
    return graph.reciprocity_by_channel(links(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per out-degree and in-degree of the link log, to size the pair jobs and spot hubs."""
    return graph.degree_distribution(edges(spark, data_dir))


def influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's influence in the friendship graph, to rank accounts for review and promotion."""
    return influence.influence_scores(edges(spark, data_dir))


def friendship_periods(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """History table of all friend lists, published to ``output`` and read back; it gives the graph of any past date."""
    path = output or new_folder(spark, "friendship_periods")
    removals = load_table(spark, data_dir, "friend_removals")
    publish(history.friendship_periods(links(spark, data_dir), removals), path)
    return spark.read.parquet(path)


def shared_friend_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each friend was a mutual friend of two connected users: the mutual friends at any past date."""
    return history.shared_friend_periods(friendship_periods(spark, data_dir))


def friendship_retention(spark: SparkSession, data_dir: str, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """How long friendships last: of each month's new listings, those still there after every later month."""
    removals = load_table(spark, data_dir, "friend_removals")
    return history.friendship_retention(history.friendship_periods(links(spark, data_dir), removals), last_month)


def state_connectedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the members of every two states are connected, for regional campaigns."""
    return states.state_connectedness(friend_pairs(spark, data_dir), current(spark, data_dir, "state"))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user sits in the graph's core, to tell well-knit members from loosely attached accounts."""
    return cores.core_numbers(edges(spark, data_dir))


def connection_distance(spark: SparkSession, data_dir: str, skip: tuple[int, ...] = (WELCOME_ACCOUNT,)) -> DataFrame:
    """Steps between the users of every submitted pair lookup, not by way of the welcome account that joins all."""
    requests = load_table(spark, data_dir, "pair_requests")
    return chains.connection_distance(requests, edges(spark, data_dir), list(skip))


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual.mutual_friends(edges(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual.mutual_friend_counts(edges(spark, data_dir))


def approx_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual.approx_mutual_counts(edges(spark, data_dir))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual.triangle_count(edges(spark, data_dir))


def top_mutual_pairs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` pairs with the most mutual friends; ties by ascending ids."""
    counts = mutual.highest_counts(edges(spark, data_dir), k)
    return ranking.top_k(counts, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")], k)


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every user, the ``k`` users not connected to them with whom they share the most listed friends."""
    return suggestions.friend_suggestions(edges(spark, data_dir), k)


def order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual-friend rows with their place in key-text order (``'10,2'`` before ``'9,3'``)."""
    rows = mutual.mutual_friends(edges(spark, data_dir))
    placed = ranking.positions_by_text(
        rows, F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string")))
    return placed.select("position", "user_a", "user_b", "mutual_friends")


def pair_mutual_friends(spark: SparkSession, data_dir: str,
                        a: int | None = None, b: int | None = None) -> DataFrame:
    edge_table = edges(spark, data_dir)
    if a is None or b is None:
        a, b = default_pair(edge_table)
    return mutual.pair_mutual_friends(edge_table, a, b)


def mutual_friend_profiles(spark: SparkSession, data_dir: str,
                           a: int | None = None, b: int | None = None) -> DataFrame:
    edge_table = edges(spark, data_dir)
    if a is None or b is None:
        a, b = default_pair(edge_table)
    return labels.mutual_friend_profiles(edge_table, current(spark, data_dir, *LABEL_FIELDS), a, b)


def mutual_friend_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.mutual_friend_lookup(edges(spark, data_dir), current(spark, data_dir, *LABEL_FIELDS))


def collect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.collect_labels(mutual_friend_lookup(spark, data_dir))


def mutual_friend_profiles_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = load_table(spark, data_dir, "pair_requests")
    return labels.answer_pair_requests(requests, edges(spark, data_dir), current(spark, data_dir, *LABEL_FIELDS))


def merge_current_profiles(spark: SparkSession, versions: DataFrame, table_root: str) -> DataFrame:
    """Upsert profile versions into the current-profile table at ``table_root``.

    The newest ``updated_at`` wins per user, so an older version never
    overwrites a newer one, and merging the same rows again changes nothing.
    Only buckets with users in ``versions`` are rewritten.  Returns the table.
    """
    table = BucketTable(spark, table_root.rstrip("/"), schemas.MEMBERS, "user_id")
    table.upsert(profiles.current_profiles(versions), profiles.current_profiles)
    return table.read()


def current_profiles(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The current-profile table, upserted from the whole profile history."""
    root = table_root or new_folder(spark, "current_profiles")
    return merge_current_profiles(spark, load_table(spark, data_dir, "members"), root)


def project_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.project_profiles(current(spark, data_dir, *profiles.CONTACT, "birth_date"))


def user_ages(spark: SparkSession, data_dir: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    return profiles.user_ages(current(spark, data_dir, "birth_date"), as_of)


def friend_ages(spark: SparkSession, data_dir: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    return profiles.friend_ages(edges(spark, data_dir), current(spark, data_dir, "birth_date"), as_of)


def min_friend_age(spark: SparkSession, data_dir: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    return profiles.min_friend_age(friend_ages(spark, data_dir, as_of))


def users_with_friends(spark: SparkSession, data_dir: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    return profiles.users_with_friends(min_friend_age(spark, data_dir, as_of),
                                       current(spark, data_dir, *profiles.CONTACT))


def top_users_by_youngest_friend(spark: SparkSession, data_dir: str, as_of: str | dt.date = REPORT_DATE,
                                 k: int = TOP_K) -> DataFrame:
    """The ``k`` users whose youngest friend is oldest, with their contact fields."""
    summary = users_with_friends(spark, data_dir, as_of)
    return ranking.top_k(summary, [F.desc("min_friend_age"), F.asc("user_id")], k)
