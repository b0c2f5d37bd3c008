"""How closely the members of different states are connected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.skew import split_lookup_join


def state_connectedness(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Friendships between the users of every two states, as a share of all that are possible.

    Columns: ``state_a, state_b, friendships, connectedness``, with ``state_a <= state_b``;
    only states with a friendship between them get a row.  States are compared
    without outer spaces and in lower case, and users without one are left out.
    Each pair looks up one short text per side, which adaptive execution can
    split for hubs; pairs are counted on the map side, so a populous state is no hot key.
    """
    state = F.lower(F.trim("state"))
    located = profiles.select("user_id", state.alias("state")).where("state != ''")
    members = located.groupBy("state").agg(F.count(F.lit(1)).cast("double").alias("members"))
    for side in ("user_a", "user_b"):
        pairs = split_lookup_join(pairs, located.select(F.col("user_id").alias(side), F.col("state").alias(f"of_{side}")), side)
    counts = (pairs.groupBy(F.least("of_user_a", "of_user_b").alias("state_a"),
                            F.greatest("of_user_a", "of_user_b").alias("state_b"))
              .agg(F.count(F.lit(1)).alias("friendships")))
    for side in ("a", "b"):
        counts = counts.join(members.select(F.col("state").alias(f"state_{side}"), F.col("members").alias(side)), f"state_{side}")
    possible = F.when(F.col("state_a") == F.col("state_b"), F.col("a") * (F.col("a") - 1) / 2).otherwise(F.col("a") * F.col("b"))
    return counts.select("state_a", "state_b", "friendships", (F.col("friendships") / possible).alias("connectedness"))
