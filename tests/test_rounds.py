"""Friend lists that are read in many rounds stay where they are."""

from __future__ import annotations

import pytest

from friendgraph.operators.rounds import stored_lists
from friendgraph.session import work_dir
from tests.conftest import rows_of_spark

PLAIN = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture()
def plain_joins(spark):
    before = {key: spark.conf.get(key, None) for key in PLAIN}
    for key, value in PLAIN.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_round_shuffles_the_values_and_not_the_lists(plain_joins):
    work_dir(plain_joins)
    edges = plain_joins.createDataFrame([(1, i) for i in range(2, 40)] + [(i, 1) for i in range(2, 30)] + [(50, 1)],
                                        "user_id long, friend_id long")
    values = plain_joins.createDataFrame([(i, i * 10) for i in range(1, 30)], "user_id long, value long")
    with stored_lists(edges, piece=5) as lists:
        joined = lists.join(values)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert rows_of_spark(joined.select("user_id", "value", "friend_id")) == rows_of_spark(
            edges.join(values, "user_id").select("user_id", "value", "friend_id"))
        assert lists.join(values, "left").count() == edges.count()
    assert plan.count("Exchange hashpartitioning") == 1
