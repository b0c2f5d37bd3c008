"""Influence scores against a direct solution, hand-worked list histories, and jobs on exported text."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from friendgraph import schemas
from friendgraph.operators import history, influence, states
from friendgraph.plans import reports, text_jobs
from tests.conftest import rows_of_spark, scale_dir


def _solved(edges: list[tuple[int, int]]) -> dict[int, float]:
    """Scores as the solution of the linear equations that define them."""
    users = sorted({u for e in edges for u in e})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    passed = np.zeros((n, n))
    for user, friend in edges:
        passed[at[friend], at[user]] = 1
    listed = passed.sum(0)
    passed = np.where(listed > 0, passed / np.maximum(listed, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_solves_its_equations(spark, scale):
    expected = _solved([tuple(r) for r in reports.edges(spark, scale_dir(scale)).collect()])
    found = {r.user_id: r.score for r in reports.influence_scores(spark, scale_dir(scale)).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[u] / expected[u] - 1) < 0.001 for u in expected)
    assert sum(found.values()) == pytest.approx(1)


@pytest.mark.parametrize("edges", [[(1, 2), (2, 1), (3, 1)], [(i, i + 1) for i in range(12)], [(1, 2)]])
def test_influence_on_small_graphs(spark, edges):
    expected = _solved(edges)
    found = influence.influence_scores(spark.createDataFrame(edges, "user_id long, friend_id long"))
    assert {r.user_id: r.score for r in found.collect()} == pytest.approx(expected, rel=0.001)


def test_influence_without_edges(spark):
    assert influence.influence_scores(spark.createDataFrame([], "user_id long, friend_id long")).isEmpty()


def test_periods_of_a_friend_list(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    listed = [(1, 2, day[1]), (1, 2, day[2]), (1, 2, day[5]), (1, 2, day[5]),  # listed twice, removed, listed again
              (1, 3, day[4]),  # removed at the same instant
              (1, 4, day[3]),  # removed only before it was listed
              (1, 1, day[1]), (1, None, day[1])]
    removed = [(1, 2, day[3]), (1, 2, day[4]), (1, 3, day[4]), (1, 4, day[2]), (2, 1, day[6]), (1, None, day[3])]
    links = spark.createDataFrame([(*r, day[8], None) for r in listed], schemas.FRIEND_LINKS)
    removals = spark.createDataFrame([(*r, day[8]) for r in removed], schemas.FRIEND_REMOVALS)
    found = {tuple(r) for r in history.friendship_periods(links, removals).collect()}
    assert found == {(1, 2, day[1], day[3]), (1, 2, day[5], None), (1, 4, day[3], None)}


def test_retention_counts_friends_left_after_each_month(spark):
    def at(month, day=1):
        return dt.datetime(2024, month, day)

    periods = [(1, 2, at(1, 5), at(1, 9)), (1, 3, at(1, 31), at(3)), (2, 1, at(1), None), (1, 2, at(3, 2), at(5)), (3, 1, at(4), None)]
    table = spark.createDataFrame(periods, "user_id long, friend_id long, listed_from timestamp, listed_until timestamp")
    found = {tuple(r) for r in history.friendship_retention(table, dt.date(2024, 3, 1)).collect()}
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert found == {(january, january, 3, 2), (january, february, 3, 2), (january, march, 3, 1), (march, march, 1, 1)}


def test_states_are_compared_by_possible_friendships(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 5), (3, 6)], "user_a long, user_b long")
    people = [(1, "TX"), (2, " tx "), (3, "Ohio"), (4, None), (5, " "), (7, "tx"), (8, "Ohio")]
    found = states.state_connectedness(pairs, spark.createDataFrame(people, "user_id long, state string"))
    assert {tuple(r) for r in found.collect()} == {("tx", "tx", 1, 1 / 3), ("ohio", "tx", 1, 1 / 6)}


def test_text_jobs_run_on_an_export(spark, scratch_dir):
    output = f"{scratch_dir}/export"
    text_jobs.text_inputs_export_job(spark, scale_dir("sf0.001"), output)
    assert rows_of_spark(text_jobs.read_adjacency(spark, output)) == rows_of_spark(
        reports.build_adjacency(spark, scale_dir("sf0.001")))
    assert text_jobs.top_mutual_pairs_job(spark, output).count() == 10
    with pytest.raises(FileExistsError):
        text_jobs.text_inputs_export_job(spark, scale_dir("sf0.001"), output)
