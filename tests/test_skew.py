"""Joins with hot keys give the ordinary join, and adaptive execution splits them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from friendgraph.operators import graph, mutual
from friendgraph.operators.skew import split_lookup_join
from tests.conftest import rows_of_spark

# Small enough that a test's hub counts as skewed, and no join is a broadcast.
SPLIT_SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def splitting(spark):
    before = {key: spark.conf.get(key, None) for key in SPLIT_SMALL}
    for key, value in SPLIT_SMALL.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _split_joins(df) -> int:
    """Joins that the final plan of ``df`` splits."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("(skew=true)")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_split_join_equals_plain_join(spark, how):
    # One key holds most rows of the large side; a null key and a key missing from the lookup are included.
    big = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 100), (3, 101), (None, 102), (9, 103), (2, 104)],
                                "k bigint, v bigint")
    lookup = spark.createDataFrame([(1, "hub"), (2, "two"), (3, "three"), (4, "unused"), (None, "none")],
                                   "k bigint, name string")
    expected = big.join(lookup, "k", how)
    got = split_lookup_join(big, lookup, "k", how)
    assert got.columns == expected.columns
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_a_grouped_lookup_side_is_split(splitting):
    big = splitting.range(0, 40_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("k"), F.xxhash64("id").alias("v"))
    lookup = (splitting.range(0, 40_000, numPartitions=8).select((F.col("id") % 20_000).alias("k"))
              .groupBy("k").agg(F.count("*").alias("n")))
    assert _split_joins(big.join(lookup, "k")) == 0
    assert _split_joins(split_lookup_join(big, lookup, "k")) == 1


def test_a_hub_and_a_celebrity_are_split_among_tasks(splitting):
    # 3,000 members list the hub (0) and the celebrity (1) and are listed by the hub, which lists the celebrity too.
    members = splitting.range(2, 3_002, numPartitions=8)
    edges = (members.select(F.col("id").alias("user_id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("friend_id"))
             .unionByName(members.select(F.lit(0).alias("user_id"), F.col("id").alias("friend_id")))
             .unionByName(splitting.sql("SELECT 0 AS user_id, 1 AS friend_id"))
             .selectExpr("CAST(user_id AS BIGINT) AS user_id", "CAST(friend_id AS BIGINT) AS friend_id"))
    shared = mutual.shared_friends(graph.edges_from_links(edges))
    assert _split_joins(shared) >= 1
    assert rows_of_spark(shared) == sorted(((0, i, 1) for i in range(2, 3_002)), key=repr)
