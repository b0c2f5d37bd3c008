"""Properties on random graphs with a hub, checked against brute force in Python."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from friendgraph import schemas
from friendgraph.operators import graph, labels, mutual, ranking


def random_links(seed: int, users: int = 60, hub_share: float = 0.8, degree: int = 5):
    """Listings of a random graph: a hub listed by and listing most users, one-sided links, repeats."""
    rng = random.Random(seed)
    rows = []
    for u in range(1, users):
        if rng.random() < hub_share:
            rows.append((u, 0))
            rows.append((0, u))
        for _ in range(rng.randint(0, degree)):
            v = rng.randrange(users)
            rows.append((u, v))
            if rng.random() < 0.8:
                rows.append((v, u))
        if rng.random() < 0.1:
            rows.append((u, None))
    rows += rng.sample(rows, len(rows) // 20)
    return rows


def brute_force(rows):
    sets = {}
    for u, v in rows:
        if v is not None and v != u:
            sets.setdefault(u, set()).add(v)
    pairs = {(min(u, v), max(u, v)) for u, vs in sets.items() for v in vs}
    result = {}
    for a, b in pairs:
        both = b in sets.get(a, set()) and a in sets.get(b, set())
        result[(a, b)] = sorted(sets[a] & sets[b]) if both else []
    return sets, result


def links_df(spark, rows):
    return spark.createDataFrame(rows, "user_id long, friend_id long")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mutual_friends_equal_brute_force(spark, seed):
    rows = random_links(seed)
    _, expected = brute_force(rows)
    edges = graph.edges_from_links(links_df(spark, rows))
    got = {(r.user_a, r.user_b): list(r.mutual_friends) for r in mutual.mutual_friends(edges).collect()}
    assert got == expected
    counts = {(r.user_a, r.user_b): r.mutual_count for r in mutual.mutual_friend_counts(edges).collect()}
    assert counts == {k: len(v) for k, v in expected.items()}


def test_counts_sum_to_three_triangles_on_symmetric_graph(spark):
    rows = random_links(7)
    symmetric = sorted({(u, v) for u, v in rows if v is not None} | {(v, u) for u, v in rows if v is not None})
    sets, _ = brute_force(symmetric)
    triangles = sum(1 for a, b, c in itertools.combinations(sorted(sets), 3)
                    if b in sets[a] and c in sets[a] and c in sets[b])
    edges = graph.edges_from_links(links_df(spark, symmetric))
    total = mutual.mutual_friend_counts(edges).agg(F.sum("mutual_count")).first()[0]
    assert total == 3 * triangles
    assert mutual.triangle_count(edges).first().triangles == triangles


def test_triangles_at_most_a_third_of_counts_with_one_sided_links(spark):
    edges = graph.edges_from_links(links_df(spark, random_links(8)))
    total = mutual.mutual_friend_counts(edges).agg(F.sum("mutual_count")).first()[0]
    assert 3 * mutual.triangle_count(edges).first().triangles <= total


@pytest.mark.parametrize("seed", [4, 5])
def test_pair_lookup_ignores_argument_order(spark, seed):
    rows = random_links(seed)
    _, expected = brute_force(rows)
    edges = graph.edges_from_links(links_df(spark, rows))
    for a, b in list(expected)[:5] + [(0, 0), (10 ** 6, 1)]:
        forward = [tuple(r) for r in mutual.pair_mutual_friends(edges, a, b).collect()]
        backward = [tuple(r) for r in mutual.pair_mutual_friends(edges, b, a).collect()]
        assert forward == backward
        want = [(a, b, expected[(a, b)])] if (a, b) in expected else []
        assert [(x, y, list(z)) for x, y, z in forward] == want


def test_results_do_not_depend_on_partitioning(spark):
    rows = random_links(9)
    edges = graph.edges_from_links(links_df(spark, rows).repartition(1))
    one = sorted(tuple(r) for r in mutual.mutual_friend_counts(edges).collect())
    edges = graph.edges_from_links(links_df(spark, rows).repartition(7, "friend_id"))
    seven = sorted(tuple(r) for r in mutual.mutual_friend_counts(edges).collect())
    assert one == seven


def test_approx_counts_are_exact_below_the_sample_size(spark):
    rows = random_links(10)
    _, expected = brute_force(rows)
    edges = graph.edges_from_links(links_df(spark, rows))
    got = {(r.user_a, r.user_b): r.mutual_count_estimate for r in mutual.approx_mutual_counts(edges).collect()}
    assert got == {k: float(len(v)) for k, v in expected.items()}
    # The hub lists far more than 8 friends, but every pair has a small side, so all stay exact.
    got = {(r.user_a, r.user_b): r.mutual_count_estimate for r in mutual.approx_mutual_counts(edges).collect()}
    sets, _ = brute_force(rows)
    for pair, ids in expected.items():
        if min(len(sets.get(pair[0], ())), len(sets.get(pair[1], ()))) <= 8:
            assert got[pair] == float(len(ids))


def test_estimates_stay_near_the_counts(spark):
    # A denser made-up graph in which pairs share many friends.
    rng = random.Random(11)
    rows = [(u, v) for u in range(80) for v in range(80) if u != v and rng.random() < 0.5]
    sets, expected = brute_force(rows)
    edges = graph.edges_from_links(links_df(spark, rows))
    got = {(r.user_a, r.user_b): r.mutual_count_estimate for r in mutual.approx_mutual_counts(edges).collect()}
    assert set(got) == set(expected)
    for (a, b), estimate in got.items():
        both = b in sets.get(a, set()) and a in sets.get(b, set())
        if not both:
            assert estimate == 0.0
        assert 0.0 <= estimate <= min(len(sets.get(a, ())), len(sets.get(b, ())))
    near = [abs(got[k] - len(v)) <= max(1, 0.1 * len(v)) for k, v in expected.items()]
    assert sum(near) >= 0.99 * len(near)


def test_requests_answer_every_request(spark):
    rows = random_links(12)
    _, expected = brute_force(rows)
    edges = graph.edges_from_links(links_df(spark, rows))
    people = spark.createDataFrame([(u, f"n{u}", f"s{u % 3}") for u in range(0, 60, 2)],
                                   "user_id long, first_name string, state string")
    pair = next(k for k, v in expected.items() if len(v) > 1)
    requests = spark.createDataFrame(
        [(1, pair[0], pair[1]), (2, pair[1], pair[0]), (3, 5, None), (4, 7, 7), (5, 10 ** 6, 1)],
        "request_id long, user_a long, user_b long")
    got = {r.request_id: list(r.labels) for r in labels.answer_pair_requests(requests, edges, people).collect()}
    want = [f"n{f}:s{f % 3}" for f in expected[pair] if f % 2 == 0]
    assert got == {1: want, 2: want, 3: [], 4: [], 5: []}


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_and_no_cartesian_product(spark):
    edges = graph.edges_from_links(links_df(spark, random_links(13)))
    people = spark.createDataFrame([(u, "n", "s", None) for u in range(60)],
                                   "user_id long, first_name string, state string, birth_date date")
    for df in (mutual.mutual_friends(edges), mutual.triangle_count(edges), mutual.approx_mutual_counts(edges),
               labels.mutual_friend_lookup(edges, people), mutual.pair_mutual_friends(edges, 0, 1)):
        plan = _plan_text(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan


def test_top_k_is_a_partial_sort(spark):
    counts = mutual.mutual_friend_counts(graph.edges_from_links(links_df(spark, random_links(14))))
    top = ranking.top_k(counts, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")], 10)
    assert "TakeOrderedAndProject" in _plan_text(top)


def test_pair_lookup_pushes_the_user_filter_to_the_scan(spark, scratch_dir):
    path = f"{scratch_dir}/links"
    spark.createDataFrame(random_links(15), "user_id long, friend_id long").write.parquet(path)
    edges = graph.edges_from_links(spark.read.schema(schemas.EDGES).parquet(path))
    plan = _plan_text(mutual.pair_mutual_friends(edges, 3, 4))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(friend_id), In(user_id, [3,4])" in plan \
        or "In(user_id, [3,4])" in plan


def test_reciprocity_by_channel_counts_distinct_listings(spark):
    rows = [
        (1, 2, "app"), (1, 2, "app"),      # repeated row counts once
        (2, 1, "web"),                      # returns 1 -> 2
        (1, 3, "app"), (1, 3, "web"),       # one pair through two channels: a listing in each
        (3, 4, None), (4, 3, None),         # null channel is its own group
        (5, 5, "app"), (5, None, "app"),    # self-listing and missing friend are ignored
    ]
    links = spark.createDataFrame(rows, "user_id long, friend_id long, channel string")
    got = {r.channel: (r.listings, r.returned, r.returned_share)
           for r in graph.reciprocity_by_channel(links).collect()}
    assert got == {"app": (2, 1, 0.5), "web": (2, 1, 0.5), None: (2, 2, 1.0)}


def test_degree_distribution_matches_counting(spark):
    rows = random_links(4)
    edges = graph.edges_from_links(links_df(spark, rows))
    distinct = {(u, f) for u, f in rows if f is not None and f != u}
    expected = {}
    for direction, side in (("out", 0), ("in", 1)):
        per_user = {}
        for edge in distinct:
            per_user[edge[side]] = per_user.get(edge[side], 0) + 1
        for degree in per_user.values():
            expected[(direction, degree)] = expected.get((direction, degree), 0) + 1
    got = {(r.direction, r.degree): r.users for r in graph.degree_distribution(edges).collect()}
    assert got == expected
