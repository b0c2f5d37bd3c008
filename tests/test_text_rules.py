"""Line rules of the text readers and writers on small, deliberately malformed lines."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from friendgraph import schemas
from friendgraph.operators import mutual
from friendgraph.sources import tables, text
from tests.test_fixtures import lines


# Made-up adjacency lines covering each way a line can be kept or dropped.
ODD_ADJACENCY = [
    "",                       # blank
    "   ",                    # blank after trimming
    "user_id\tfriends",       # header: not a number
    "5\t1,,2",                # empty entry
    "6",                      # one field
    "6\t",                    # id and a lone tab: one field
    "7\t1\t2",                # three fields
    " 007\t 1, 2,,",          # padded ids, leading zeros, trailing commas
    "8\t8,9",                 # self-listing
    "8\t9,10",                # list continued on a second line, with a repeat
    "9\t,,,",                 # nothing left after trailing commas
    "10\t1x",                 # bad entry
    "11\t99999999999999999999",  # does not fit in a bigint
    "12\t1 2",                # space inside an id
    "13\t 9223372036854775807 ,1",  # the largest bigint, padded
    "14\t9223372036854775808",  # one past the largest bigint
    "15\t0000000000000000000001",  # long only through leading zeros
    "16\t1, ,2",              # entry of spaces only
    "17\t-3",                 # signed id
]


def test_adjacency_reasons(spark):
    got = {r.line_no: r.reason for r in text.rejected_adjacency_lines(lines(spark, ODD_ADJACENCY)).collect()}
    assert got == {1: "blank", 2: "blank", 3: "id", 4: "id", 5: "fields", 6: "fields", 7: "fields",
                   12: "id", 13: "id", 14: "id", 16: "id", 18: "id", 19: "id"}


def test_adjacency_merges_lines_of_one_user(spark):
    got = {r.user_id: list(r.friends) for r in text.read_adjacency(lines(spark, ODD_ADJACENCY), "drop").collect()}
    assert got == {7: [1, 2], 8: [9, 10], 9: [], 13: [1, 9223372036854775807], 15: [1]}


def test_adjacency_raise_mode_fails_on_bad_id(spark):
    with pytest.raises(PySparkException):
        text.read_adjacency(lines(spark, ["5\t1", "x5\t1"]), "raise").collect()
    # Field-count failures are dropped silently even when raising.
    assert text.read_adjacency(lines(spark, ["5\t1", "6", "7\t1\t2"]), "raise").count() == 1


def test_valid_records_keep_fields_verbatim(spark):
    got = [list(r.fields) for r in text.valid_adjacency_records(lines(spark, [" 1 \t 2,3,", "4\t\t"])).collect()]
    assert got == [[" 1 ", " 2,3,"]]


# Made-up profile lines: bad dates, header, extra comma, empty date, nine commas.
ODD_PROFILES = [
    "1,Ann,x,1 A St,Avon,Ohio,x,x,x,2/30/1988",
    "2,Ben,x,2 B St,Bath,Iowa,x,x,x,13/45/1988",
    "3,Cal,x,3 C St,Cody,Utah,x,x,x,1988-04-02",
    "4,Dee,x,4 D St,Dale,Texas,x,x,x,unknown",
    "user_id,first_name,field_2,address,city,state,field_6,field_7,field_8,birth_date",
    "5,Eve,x,5 E St, Suite 2,Erie,Ohio,x,x,x,1/1/1990",
    "6,Fay,x,6 F St,Fife,Iowa,x,x,x,",
    ",,,,,,,,,",
    " 7 , Gil:G,x,7 G St,Gary,INDIANA,x,x,x,02/03/1990",
    "",
    "8,Hal,x,8 H St,Hilo,Hawaii,x,x,x,2/29/2000",
]


def test_profile_reasons_and_dates(spark):
    df = lines(spark, ODD_PROFILES)
    reasons = {r.line_no: r.reason for r in text.rejected_profile_lines(df).collect()}
    assert reasons == {5: "id", 6: "fields", 7: "fields", 8: "fields", 10: "blank"}
    kept = {r.user_id: r for r in text.read_profiles(df, "drop").collect()}
    assert sorted(kept) == [1, 2, 3, 4, 7, 8]
    assert [kept[i].birth_date for i in (1, 2, 3, 4)] == [None, None, None, None]
    assert kept[7].first_name == " Gil:G" and kept[7].state == "INDIANA"
    assert str(kept[7].birth_date) == "1990-02-03" and str(kept[8].birth_date) == "2000-02-29"


def test_profile_raise_mode_fails_on_bad_id(spark):
    with pytest.raises(PySparkException):
        text.read_profiles(lines(spark, ["x1,A,x,a,c,s,x,x,x,1/1/1990"]), "raise").collect()


def test_last_line_in_file_order_wins(spark):
    from friendgraph.operators import profiles

    rows = [("b.txt", 1, "1,Old,x,a,c,Ohio,x,x,x,1/1/1990"),
            ("a.txt", 9, "1,Older,x,a,c,Ohio,x,x,x,1/1/1990"),
            ("b.txt", 2, "1,New,x,a,c,Iowa,x,x,x,bad"),
            ("b.txt", 3, "1,Broken line")]
    df = spark.createDataFrame(rows, schemas.TEXT_LINES)
    winner = profiles.dedupe_profiles(text.read_profiles(df, "drop")).first()
    assert (winner.first_name, winner.state, winner.birth_date) == ("New", "Iowa", None)


def test_results_round_trip(spark, scratch_dir):
    pairs = spark.createDataFrame([(1, 2, [3, 4], 2), (5, 6, [], 0)],
                                  "user_a long, user_b long, mutual_friends array<long>, mutual_count long")
    for layout in ("pair_list", "pair_count"):
        path = os.path.join(scratch_dir, layout)
        text.write_results(pairs, path, layout)
        back = text.read_saved_text(spark, path, layout)
        column = "mutual_friends" if layout == "pair_list" else "mutual_count"
        got = sorted((r.user_a, r.user_b, r[column] if layout == "pair_count" else list(r[column]))
                     for r in back.collect())
        want = sorted((r.user_a, r.user_b, r[column] if layout == "pair_count" else list(r[column]))
                      for r in pairs.collect())
        assert got == want
    with pytest.raises(Exception):
        text.write_results(pairs, os.path.join(scratch_dir, "pair_list"), "pair_list")


def test_saved_lines_that_do_not_parse_are_dropped(spark):
    # Made-up saved lines: good ones of each layout and broken variants.
    saved = spark.createDataFrame([
        ("pair_list", "1,2\t3,4"), ("pair_list", "1,2\t"), ("pair_list", "1,2 3"), ("pair_list", "1,2\t3,,4"),
        ("pair_count", "1,2\t7"), ("pair_count", "1,2\tseven"), ("pair_count", ""),
        ("user_summary", "9\tAnn,1 A St,Avon,Ohio,88.0"), ("user_summary", "9\tAnn,1 A St,Avon,88.0"),
        ("user_summary", "1000,1\t2,3"),
    ], schemas.SAVED_RESULTS)
    got = [(r.layout, r.user_a, r.user_b, r.mutual_friends and list(r.mutual_friends), r.mutual_count,
            r.user_id, r.min_friend_age) for r in text.read_results(saved).collect()]
    assert sorted(got, key=repr) == sorted([
        ("pair_list", 1, 2, [3, 4], None, None, None), ("pair_list", 1, 2, [], None, None, None),
        ("pair_count", 1, 2, None, 7, None, None), ("user_summary", None, None, None, None, 9, 88),
    ], key=repr)


def test_publish_replaces_keeps_or_refuses(spark, scratch_dir):
    df = spark.range(5).withColumnRenamed("id", "user_id")
    path = os.path.join(scratch_dir, "table")
    tables.publish(df, path)
    tables.publish(df.where(F.col("user_id") > 2), path)
    assert spark.read.parquet(path).count() == 2
    tables.publish(df, path, existing="keep")
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(FileExistsError):
        tables.publish(df, path, existing="fail")
    foreign = os.path.join(scratch_dir, "foreign")
    os.makedirs(foreign)
    with pytest.raises(FileExistsError):
        tables.publish(df, foreign)


def test_raw_text_files_get_line_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "adjacency")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-1.txt"), "w") as out:
        out.write("1\t2,3\n2\t1\n\n3\t1\n")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in text.read_lines(spark, folder).collect())
    assert got == [("part-1.txt", 1, "1\t2,3"), ("part-1.txt", 2, "2\t1"), ("part-1.txt", 3, ""),
                   ("part-1.txt", 4, "3\t1")]
    counts = mutual.mutual_friend_counts(text.adjacency_edges(text.read_lines(spark, folder), "drop"))
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 2, 0), (1, 3, 0)]
