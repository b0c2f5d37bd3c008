"""A hub's list is copied into the result for every pair, but not moved with every pair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from friendgraph.operators import graph

PLAIN = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture()
def plain_joins(spark):
    before = {key: spark.conf.get(key, None) for key in PLAIN}
    for key, value in PLAIN.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _shuffled_bytes(plan) -> int:
    """Size of all rows that the executed ``plan`` shuffled."""
    own = plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(_shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_a_hubs_list_is_not_shuffled_with_its_pairs(plain_joins):
    users = plain_joins.range(2, 502)
    edges = users.select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("friend_id")).union(
        users.select("id", F.lit(1).cast("long"))).union(plain_joins.sql("SELECT 2L, 3L"))
    lists = graph.pair_friend_lists(edges)
    rows = {(r.user_a, r.user_b): (r.friends_a, r.friends_b) for r in lists.collect()}
    hub = list(range(2, 502))
    assert len(rows) == 501 and rows[1, 2] == (hub, [1, 3]) and rows[1, 400] == (hub, [1]) and rows[2, 3] == ([1, 3], None)
    # 500 copies of the hub's list have 2 MB.
    assert _shuffled_bytes(lists._jdf.queryExecution().executedPlan()) < 500_000
