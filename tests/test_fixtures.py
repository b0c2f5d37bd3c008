"""Hand-worked graphs with known answers, built by the tests.

Fixture A covers the awkward cases: a friendless line, a three-field line,
one-sided friendships, an unknown first friend, users without a profile,
ties, numeric ordering and birthdays around 28/29 February.  Fixture B
reproduces known output lines of the four programs byte for byte.
All names, addresses and dates below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from friendgraph import schemas
from friendgraph.operators import graph, labels, mutual, profiles, ranking
from friendgraph.sources import text
from tests.conftest import rows_of_spark

AS_OF = "2019-02-28"

ADJACENCY_A = [
    "0\t1,5,20",
    "1\t0,5,20,30",
    "5\t0,1",
    "7\t",
    "8\t999,30,1",
    "9\t1\t5",
    "20\t0,1,100",
    "30\t1",
    "100\t20,7",
]

PROFILES_A = [
    "0,Ada,x,1 Ash St,Akron,Ohio,x,x,x,3/1/1990",
    "1,Bo,x,2 Bay St,Boise,Idaho,x,x,x,2/28/1980",
    "5,Cy,x,3 Cove St,Cary,North Carolina,x,x,x,2/29/2000",
    "7,Flo,x,4 Fir St,Fargo,North Dakota,x,x,x,6/15/1975",
    "8,Gus,x,5 Gum St,Gary,Indiana,x,x,x,7/4/1960",
    "20,Di,x,6 Dale St,Dover,Delaware,x,x,x,12/31/1950",
    "30,Ed,x,7 Elm St,Erie,Pennsylvania,x,x,x,1/1/1931",
    "100,Hal,x,8 Hill St,Hilo,Hawaii,x,x,x,",
]

ADJACENCY_B = [
    "0\t1,5,20",
    "1\t0,5,20,28193,29826",
    "20\t0,1,28193",
    "28193\t1,20",
    "29826\t1",
    "6222\t19263,19272,19280,19281,19282",
    "19272\t6222,19263,19280,19281,19282",
    "28041\t6245,28054,28056,28061",
    "28056\t6245,28041,28054,28061",
]

PROFILES_B = [
    "5,Juan,x,1 Oak St,Aiken,South Carolina,x,x,x,1/2/1980",
    "20,Beth,x,2 Elm St,Tampa,Florida,x,x,x,3/4/1985",
]


def lines(spark, rows, name="part-000.txt"):
    return spark.createDataFrame([(name, i + 1, row) for i, row in enumerate(rows)], schemas.TEXT_LINES)


@pytest.fixture()
def fixture_a(spark):
    edges = text.adjacency_edges(lines(spark, ADJACENCY_A), on_error="drop")
    people = profiles.dedupe_profiles(text.read_profiles(lines(spark, PROFILES_A), on_error="drop"))
    return edges, people


def test_mutual_friends_of_fixture_a(fixture_a):
    edges, _ = fixture_a
    got = {(r.user_a, r.user_b): list(r.mutual_friends) for r in mutual.mutual_friends(edges).collect()}
    assert got == {
        (0, 1): [5, 20], (0, 5): [1], (0, 20): [1], (1, 5): [0], (1, 20): [0],
        (1, 8): [], (1, 30): [], (7, 100): [], (8, 30): [], (8, 999): [], (20, 100): [],
    }


def test_top_pairs_of_fixture_a(fixture_a):
    edges, _ = fixture_a
    counts = mutual.mutual_friend_counts(edges)
    top = ranking.top_k(counts, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")], 3)
    assert [tuple(r) for r in top.collect()] == [(1, 0, 1, 2), (2, 0, 5, 1), (3, 0, 20, 1)]


@pytest.mark.parametrize("a,b", [(0, 1), (1, 0)])
def test_pair_labels_either_order(fixture_a, a, b):
    edges, people = fixture_a
    rows = labels.mutual_friend_profiles(edges, people, a, b).collect()
    assert [(r.user_a, r.user_b, list(r.labels)) for r in rows] == [(0, 1, ["Cy:North Carolina", "Di:Delaware"])]


@pytest.mark.parametrize("a,b", [(5, 20), (1, 8), (5, 5), (0, 424242)])
def test_pair_labels_empty_when_not_mutual(fixture_a, a, b):
    edges, people = fixture_a
    assert labels.mutual_friend_profiles(edges, people, a, b).count() == 0


def test_youngest_friend_ranking_of_fixture_a(fixture_a):
    edges, people = fixture_a
    youngest = profiles.min_friend_age(profiles.friend_ages(edges, people, AS_OF))
    ranked = ranking.top_k(profiles.users_with_friends(youngest, people),
                           [F.desc("min_friend_age"), F.asc("user_id")], 10)
    assert [(r.user_id, r.min_friend_age) for r in ranked.collect()] == \
        [(8, 39), (30, 39), (5, 28), (20, 28), (0, 18), (1, 18)]


def test_ages_around_leap_day(spark, fixture_a):
    _, people = fixture_a
    ages = {r.user_id: r.age for r in profiles.user_ages(people, AS_OF).collect()}
    assert ages[0] == 28 and ages[1] == 39 and ages[5] == 18
    on = spark.createDataFrame([(1, "2000-02-29"), (2, "2000-02-28"), (3, "2030-01-01")], "user_id long, b string")
    on = on.select("user_id", F.to_date("b").alias("birth_date"))
    got = {r.user_id: r.age for r in profiles.user_ages(on, "2025-02-28").collect()}
    assert got == {1: 24, 2: 25, 3: -5}
    leap = {r.user_id: r.age for r in profiles.user_ages(on, "2025-03-01").collect()}
    assert leap[1] == 25


def test_one_sided_pairs_and_triangles(spark, fixture_a):
    edges, _ = fixture_a
    one_sided = {(r.user_a, r.user_b): r.lister for r in graph.one_sided_pairs(edges).collect()}
    assert one_sided == {(1, 8): 8, (7, 100): 100, (8, 30): 8, (8, 999): 8}
    assert mutual.triangle_count(edges).first().triangles == 2


def test_saved_output_lines_of_fixture_b(spark):
    edges = text.adjacency_edges(lines(spark, ADJACENCY_B), on_error="drop")
    rows = mutual.mutual_friends(edges).withColumn("line", text.format_line("pair_list"))
    placed = ranking.positions_by_text(rows, F.concat_ws(",", F.col("user_a").cast("string"),
                                                         F.col("user_b").cast("string")))
    ordered = [r.line for r in placed.orderBy("position").collect()]
    expected = ["0,1\t5,20", "1,29826\t", "20,28193\t1", "28041,28056\t6245,28054,28061",
                "6222,19272\t19263,19280,19281,19282"]
    assert [line for line in ordered if line in expected] == expected

    people = profiles.dedupe_profiles(text.read_profiles(lines(spark, PROFILES_B), on_error="drop"))
    answer = labels.mutual_friend_profiles(edges, people, 0, 1).withColumn("line", text.format_line("pair_labels"))
    assert [r.line for r in answer.collect()] == ["0,1\t[Juan:South Carolina,Beth:Florida]"]


def test_ranked_summary_line(spark):
    row = spark.createDataFrame([(1, "Wilma", "12 Example Lane", "Springfield", "Oregon", 88)],
                                "user_id long, first_name string, address string, city string, state string, "
                                "min_friend_age int")
    assert row.select(text.format_line("ranked_summary")).first()[0] == \
        "\tWilma,12 Example Lane,Springfield,Oregon,88.0"
    assert row.select(text.format_line("user_summary")).first()[0] == \
        "1\tWilma,12 Example Lane,Springfield,Oregon,88.0"


def test_pairs_and_friend_lists_by_hand(spark):
    """1 and 2 list each other, 3 lists 1 but not the reverse, and 2 lists itself and nobody (null)."""
    links = spark.createDataFrame([(2, 1), (1, 2), (1, 2), (3, 1), (2, None), (2, 2), (2, 9)], "user_id long, friend_id long")
    edges = graph.edges_from_links(links)
    assert rows_of_spark(graph.friend_pairs(edges)) == [(1, 2), (1, 3), (2, 9)]
    assert rows_of_spark(graph.pair_friend_lists(edges)) == [
        (1, 2, (2,), (1, 9)), (1, 3, None, (1,)), (2, 9, (1, 9), None)]


def test_profile_views_by_hand(spark):
    people = [(1, " Ada", "1 Ash St", "Akron", "Ohio", "1990-03-01"), (2, "Bo", None, None, None, None),
              (3, None, "3 Cove St", "Cary", "Iowa", "2000-02-29")]
    table = spark.createDataFrame(people, "user_id long, first_name string, address string, city string, state string, "
                                          "birth_date string").withColumn("birth_date", F.to_date("birth_date"))
    views = profiles.project_profiles(table).orderBy("user_id").collect()
    assert [r.label for r in views] == [" Ada:Ohio", "Bo:", ":Iowa"]
    assert [(r.user_id, r.first_name, r.address, r.city, r.state, r.birth_date and str(r.birth_date)) for r in views] == people
