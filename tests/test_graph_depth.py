"""Chains between users, core numbers and bounded top pairs, compared with plain versions on made-up graphs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

from friendgraph import schemas
from friendgraph.operators import chains, cores, mutual
from tests.conftest import rows_of_spark

# A hub 0 that most list, a loose tail 90-91-92-93-94, and an island 200-201.
HUB = 0


def made_up_edges():
    rng = random.Random(11)
    edges = {(u, HUB) for u in range(1, 80) if rng.random() < 0.8} | {(HUB, u) for u in range(1, 80) if rng.random() < 0.8}
    edges |= {(a, b) for a in range(1, 80) for b in range(1, 80) if a != b and abs(a - b) < 7 and rng.random() < 0.5}
    return sorted(edges | {(79, 90), (91, 90), (91, 92), (92, 93), (93, 94), (94, 93), (200, 201)})


def steps(edges, skip):
    friends = defaultdict(set)
    for a, b in edges:
        friends[a].add(b)
        friends[b].add(a)

    def distance(a, b):
        seen, queue = {a: 0}, deque([a] if a in friends else [])
        while queue:
            user = queue.popleft()
            if user != a and user in skip:
                continue
            for friend in friends[user] - seen.keys():
                seen[friend] = seen[user] + 1
                queue.append(friend)
        return seen.get(b)

    return friends, distance


def test_chains_are_shortest_and_avoid_skipped_users(spark):
    edges, rng = made_up_edges(), random.Random(2)
    asked = [(1, 79), (79, 1), (HUB, 94), (94, HUB), (5, 5), (999, 999), (3, 999), (3, 200), (200, 201), (90, 94), (7, None)]
    asked += [(rng.randrange(95), rng.randrange(95)) for _ in range(40)]
    requests = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(asked)], "request_id long, user_a long, user_b long")
    found = chains.connection_distance(requests, spark.createDataFrame(edges, schemas.EDGES), [HUB]).collect()
    assert sorted(r.request_id for r in found) == list(range(len(asked)))
    friends, distance = steps(edges, {HUB})
    for r in found:
        assert (r.user_a, r.user_b) == asked[r.request_id]
        assert r.distance == (None if r.user_b is None else distance(r.user_a, r.user_b)), r
        assert len(r.chain) == (0 if r.distance is None else r.distance + 1)
        assert all(b in friends[a] for a, b in zip(r.chain, r.chain[1:], strict=False))
        assert not r.chain or ((r.chain[0], r.chain[-1]) == (r.user_a, r.user_b) and HUB not in r.chain[1:-1])


def test_chains_through_landmarks_are_shortest_too(spark, monkeypatch):
    monkeypatch.setattr(chains, "MANY_FRIENDS", 10)
    closed, search = [], chains._meeting
    monkeypatch.setattr(chains, "_meeting", lambda *given: closed.extend(given[-1]) or search(*given))
    test_chains_are_shortest_and_avoid_skipped_users(spark)
    assert len(closed) > 10  # the friends of landmarks are not followed for each pair


def test_core_numbers_match_peeling(spark):
    edges = made_up_edges()
    friends = {u: {b for a, b in edges if a == u and (b, a) in edges} for e in edges for u in e}
    expected, left, k = {}, dict(friends), 0
    while left:
        few = [u for u in left if len(left[u] & left.keys()) <= k]
        for u in few:
            expected[u] = k
            del left[u]
        k += not few
    found = cores.core_numbers(spark.createDataFrame(edges, schemas.EDGES))
    assert dict(rows_of_spark(found)) == expected
    assert cores.core_numbers(spark.createDataFrame([], schemas.EDGES)).count() == 0


def test_top_pairs_leave_most_pairs_uncounted(spark, monkeypatch):
    monkeypatch.setattr(mutual, "FIRST_LOOK", 2)
    group = [(a, b) for a in range(12) for b in range(12) if a != b]  # 66 pairs with ten mutual friends
    loose = [e for i in range(100, 700, 2) for e in ((i, i + 1), (i + 1, i), (i, 5000))]
    edges = spark.createDataFrame(group + loose, schemas.EDGES)
    counts = mutual.highest_counts(edges, 3)
    assert counts.count() == 66 and mutual.mutual_friend_counts(edges).count() == 666
    assert {r.mutual_count for r in counts.collect()} == {10}
    assert mutual.highest_counts(edges, 1000).count() == 666  # fewer pairs than asked for
