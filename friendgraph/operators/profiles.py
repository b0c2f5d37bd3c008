"""Current profiles, ages and the youngest-friend measures.

A profile store keeps one row per profile version; the current profile of a
user is the version with the latest ``updated_at``.  Ages are whole years on a
given ``as_of`` date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.columns import age_on, label
from friendgraph.operators.skew import split_lookup_join

CONTACT = ["first_name", "address", "city", "state"]


def latest_per_key(rows: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Keep, for each ``key``, the row with the greatest ``order_by``.

    A grouped ``max_by`` aggregates partially on the map side, so a key with
    many rows never meets in one task as raw rows.
    """
    others = [c for c in rows.columns if c != key]
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    return (rows.groupBy(key)
            .agg(F.max_by(F.struct(*others), order).alias("row"))
            .select(key, *[F.col(f"row.{c}").alias(c) for c in others]))


def current_profiles(members: DataFrame) -> DataFrame:
    """The newest version of each user's profile, all columns verbatim.

    Versions sharing the latest ``updated_at`` are identical, so any of them is
    the answer; a null in the newest version is kept.
    """
    return latest_per_key(members, "user_id", "updated_at")


def dedupe_profiles(parsed: DataFrame) -> DataFrame:
    """One profile per user from parsed profile lines: the last line in file order wins.

    File order is ``file_name`` as text, then ``line_no``.
    """
    fields = ["first_name", "field_2", "address", "city", "state",
              "field_6", "field_7", "field_8", "birth_date"]
    position = F.struct("file_name", "line_no")
    return latest_per_key(parsed.select("user_id", *fields, position.alias("_position")),
                          "user_id", "_position").drop("_position")


def project_profiles(profiles: DataFrame) -> DataFrame:
    """Label, contact and birth views of each profile.

    Columns: ``user_id, label, first_name, address, city, state, birth_date``,
    where ``label`` is ``first_name:state``.
    """
    return profiles.select("user_id", label(F.col("first_name"), F.col("state")).alias("label"),
                           *CONTACT, "birth_date")


def user_ages(profiles: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Age of each user in completed years on ``as_of`` (null without a birth date)."""
    return profiles.select("user_id", age_on(F.col("birth_date"), as_of).alias("age"))


def friend_ages(edges: DataFrame, profiles: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Age of each listed friend whose profile has a birth date.

    Columns: ``user_id, friend_id, age``.  The friend need not list the user
    back.  The join key ``friend_id`` is hot for a hub everybody lists, and
    adaptive execution can split its rows.
    """
    ages = (profiles.where(F.col("birth_date").isNotNull())
            .select(F.col("user_id").alias("friend_id"), age_on(F.col("birth_date"), as_of).alias("age")))
    return split_lookup_join(edges, ages, "friend_id").select("user_id", "friend_id", "age")


def min_friend_age(ages: DataFrame) -> DataFrame:
    """The age of each user's youngest friend of known age."""
    return ages.groupBy("user_id").agg(F.min("age").alias("min_friend_age"))


def users_with_friends(youngest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each user's own contact fields next to the youngest friend's age.

    Users without a profile give no row.
    """
    return (youngest.join(profiles.select("user_id", *CONTACT), "user_id")
            .select("user_id", *CONTACT, "min_friend_age"))
