"""Friend suggestions on graphs with hubs, compared with a plain count of shared friends."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from friendgraph import schemas
from friendgraph.operators import suggestions


def plain(edges, k):
    friends = defaultdict(set)
    for user, friend in edges:
        friends[user].add(friend)
    found = set()
    for u, listed in friends.items():
        counts = sorted((-len(listed & other), v) for v, other in friends.items()
                        if v != u and v not in listed and u not in other and listed & other)
        found |= {(u, rank, v, -n) for rank, (n, v) in enumerate(counts[:k], 1)}
    return found


def made_up_edges(hubs, users, friends, seed):
    """Ordinary users list a few others and often hubs; the first hub lists most users back."""
    rng = random.Random(seed)
    edges = {(0, u) for u in range(hubs, users) if rng.random() < 0.8}
    for u in range(hubs, users):
        edges |= {(u, rng.randrange(hubs, users)) for _ in range(rng.randrange(friends))}
        edges |= {(u, h) for h in range(hubs) if rng.random() < 0.9 / (h + 1)}
    return sorted((u, f) for u, f in edges if u != f)


@pytest.mark.parametrize("hubs,users,friends,hub_listings", [(4, 150, 4, 20), (5, 80, 3, 0)])
def test_suggestions_match_a_plain_count(spark, hubs, users, friends, hub_listings):
    edges = made_up_edges(hubs, users, friends, seed=hubs)
    found = suggestions.friend_suggestions(spark.createDataFrame(edges, schemas.EDGES), 5, hub_listings)
    assert {tuple(r) for r in found.collect()} == plain(edges, 5)


def test_hub_listers_are_not_paired(spark):
    """Two thousand users who list one hub and nobody else: each needs ten of the others, not all."""
    edges = spark.createDataFrame([(u, 1) for u in range(10, 2010)], schemas.EDGES)
    hubs_of = spark.createDataFrame([(u, [1]) for u in range(10, 2010)], "user_id long, hubs array<long>")
    groups = spark.createDataFrame([([1], 12, 1)], "hubs array<long>, depth long, least int")
    assert suggestions._by_shared_hubs(groups, hubs_of).count() == 12
    found = suggestions.friend_suggestions(edges, hub_listings=100)
    assert found.count() == 20_000
    assert [r.suggested_id for r in found.where("user_id = 12").orderBy("rank").collect()] == [10, 11, *range(13, 21)]
