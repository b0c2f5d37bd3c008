"""History of friend lists from the logs of listings and removals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.operators.skew import split_lookup_join


def _events(log: DataFrame, time: str, removed: bool) -> DataFrame:
    return (log.where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
            .select("user_id", "friend_id", F.col(time).alias("at"), F.lit(removed).alias("removed")))


def friendship_periods(links: DataFrame, removals: DataFrame) -> DataFrame:
    """The periods during which each friend was on a user's list.

    Columns: ``user_id, friend_id, listed_from, listed_until``; the end is null
    while the friend is still listed.  Only events that change the list count:
    the first listing after a removal and the first removal after a listing.
    At one instant listings come first, and periods of no length are left out.
    Each listing direction has a history of its own, so a hub's events spread
    over as many groups as it has friends.
    """
    events = _events(links, "linked_at", False).unionByName(_events(removals, "removed_at", True))
    in_order = Window.partitionBy("user_id", "friend_id").orderBy("at", "removed")
    changes = (events.withColumn("_before", F.lag("removed", 1, True).over(in_order))
               .where(F.col("removed") != F.col("_before")))
    return (changes.withColumn("listed_until", F.lead("at").over(in_order))
            .where(~F.col("removed") & (F.col("listed_until").isNull() | (F.col("listed_until") > F.col("at"))))
            .select("user_id", "friend_id", F.col("at").alias("listed_from"), "listed_until"))


def _while_both(rows: DataFrame) -> DataFrame:
    """Cut the time of each row, from ``since`` until ``until``, to the period ``listed_from, listed_until`` beside it."""
    return (rows.withColumns({"since": F.greatest("since", "listed_from"), "until": F.least("until", "listed_until")})
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))).drop("listed_from", "listed_until"))


def shared_friend_periods(periods: DataFrame) -> DataFrame:
    """When each friend was a mutual friend of two users who listed each other, from :func:`friendship_periods`.

    Columns: ``user_a, user_b, friend_id, shared_from, shared_until``; the end is null
    while it lasts.  Each stretch of time is the overlap of four periods: both
    listings between the two users and each user's listing of the friend.  Periods of one listing never
    touch, so neither do their overlaps.  A pair follows the user with fewer periods, and
    the other's are looked up by user and friend, so a hub's list is never copied.
    """
    sizes = periods.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    sized = split_lookup_join(periods, sizes, "user_id")
    first = sized.where("user_id < friend_id").select(
        F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"), F.col("size").alias("size_a"),
        F.col("listed_from").alias("since"), F.col("listed_until").alias("until"))
    second = sized.where("user_id > friend_id").select(
        F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b"), F.col("size").alias("size_b"),
        "listed_from", "listed_until")
    together = _while_both(first.join(second, ["user_a", "user_b"]))

    by_a = F.col("size_a") <= F.col("size_b")
    oriented = together.select("user_a", "user_b", "since", "until",
                               F.when(by_a, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
                               F.when(by_a, F.col("user_b")).otherwise(F.col("user_a")).alias("other"))
    candidates = _while_both(oriented.join(periods, "user_id")).where(F.col("friend_id") != F.col("other"))
    lookup = periods.withColumnRenamed("user_id", "other")
    return (_while_both(split_lookup_join(candidates, lookup, ["other", "friend_id"]))
            .select("user_a", "user_b", "friend_id", F.col("since").alias("shared_from"), F.col("until").alias("shared_until")))


def _month(time: str) -> Column:
    """First day of the calendar month in UTC."""
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")


def friendship_retention(periods: DataFrame, last_month: dt.date) -> DataFrame:
    """Of the friends listed in each month, how many are still listed after every later month up to ``last_month``.

    Columns: ``listed_month, month, listed, remaining``, months written as their
    first day.  Takes the rows of :func:`friendship_periods` and counts each period once.  The periods are first counted
    by the months of their start and end, so only those few counts are
    spread over the months between.
    """
    last = F.lit(last_month).cast("date")
    counts = (periods.groupBy(_month("listed_from").alias("listed_month"), _month("listed_until").alias("end_month"))
              .agg(F.count(F.lit(1)).alias("n")))
    months = F.sequence("listed_month", F.greatest("listed_month", last), F.expr("interval 1 month"))
    stays = F.col("end_month").isNull() | (F.col("month") < F.col("end_month"))
    return (counts.select("*", F.explode(months).alias("month")).where(F.col("month") <= last)
            .groupBy("listed_month", "month")
            .agg(F.sum("n").alias("listed"), F.sum(F.when(stays, F.col("n")).otherwise(0)).alias("remaining")))
