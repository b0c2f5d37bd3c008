"""Influence of users: being listed by influential users who list few others counts most.

A user's score is a fixed share for everybody plus what they receive from the
users who list them, each of whom divides a damped part of their own score
evenly among the friends they list; users who list nobody divide theirs among
all users (PageRank; Brin and Page, 1998).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.rounds import stored_lists

# Part of a score that is passed on, and the greatest relative error of a score.
DAMPING = 0.85
ACCURACY = 0.001
# Rounds after which the scores are compared with those of the round before.
COMPARED = 3


def influence_scores(edges: DataFrame, damping: float = DAMPING, accuracy: float = ACCURACY) -> DataFrame:
    """``user_id, score`` of every user who lists or is listed; the scores sum to one.

    Each round gives every user what the last scores of their listers pass on.  What is
    missing from a total of one belongs to users who list nobody and is divided
    evenly.  Scores start equal and sum to one in every round, so only their
    distribution has to settle.  A round shuffles one row per edge, summed on the
    map side; the lists stay where they are.  No edges give an empty result.
    """
    with stored_lists(edges) as lists:
        users = edges.select("user_id").union(edges.select("friend_id")).distinct().checkpoint()
        count = users.count()
        if not count:
            return users.select("user_id", F.lit(0.0).alias("score"))
        # Later changes shrink by the damping at least, so all of them add up to damping / (1 - damping) of the last.
        enough = accuracy / 2 * (1 - damping) / damping
        received, even, done, change = users.limit(0).withColumn("received", F.lit(0.0)), 1 / count, 0, None

        def score(received: str, even: float):
            return damping * F.coalesce(received, F.lit(0.0)) + F.lit(even)

        while change is None or change > enough:
            before, even_before = received, even
            passed_on = lists.join(before, "left").select(
                F.col("friend_id").alias("user_id"), (score("received", even) / F.col("degree")).alias("part"))
            received = passed_on.groupBy("user_id").agg(F.sum("part").alias("received")).checkpoint()
            even = (1 - damping * received.agg(F.sum("received")).first()[0]) / count
            done += 1
            if done % COMPARED == 0:
                both = received.join(before.withColumnRenamed("received", "before"), "user_id", "left")
                now = score("received", even)
                change = max(abs(1 - even_before / even),
                             both.agg(F.max(F.abs(now - score("before", even_before)) / now)).first()[0])
        return users.join(received, "user_id", "left").select("user_id", score("received", even).alias("score"))
