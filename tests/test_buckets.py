"""Tables stored in buckets: upserts, replays, lost races and what stays untouched."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from friendgraph import schemas
from friendgraph.operators import graph, mutual
from friendgraph.sources.buckets import BucketTable
from friendgraph.sources.tables import publish
from friendgraph.sources.versioned import commit_version
from tests.conftest import rows_of_spark


def latest(rows):
    return rows.groupBy("user_id").agg(F.max("friend_id").alias("friend_id"))


def edges(spark, *rows):
    return spark.createDataFrame(rows, schemas.EDGES)


@pytest.fixture()
def table(spark, scratch_dir):
    return BucketTable(spark, f"{scratch_dir}/table", schemas.EDGES, "user_id", buckets=8)


def test_upsert_rewrites_only_the_buckets_of_its_keys(spark, table):
    assert table.read().count() == 0
    table.upsert(edges(spark, *[(u, 1) for u in range(100)]), latest)
    first = table.folders_in_use()
    assert table.upsert(edges(spark, (7, 5), (7, 3)), latest) == table.touched(edges(spark, (7, 0)))
    assert rows_of_spark(table.read()) == sorted([(u, 5 if u == 7 else 1) for u in range(100)], key=repr)
    second = table.folders_in_use() - first
    assert len(second) == 1 and len(os.listdir(second.pop())) <= 4  # one bucket, the commit marker and checksums
    assert table.read(before=1).where("user_id = 7").first().friend_id == 1


def test_replayed_batch_changes_nothing(spark, table):
    def added(rows):
        return rows.groupBy("user_id").agg(F.sum("friend_id").alias("friend_id"))

    for batch in (0, 1, 1, 0):
        table.upsert(edges(spark, (1, 10)), added, batch)
    assert rows_of_spark(table.read()) == [(1, 20)]


def test_buckets_left_empty_disappear(spark, table):
    table.upsert(edges(spark, (1, 1), (2, 2)), latest)
    table.replace(edges(spark), table.touched(edges(spark, (1, 1))), 1)
    assert 1 not in [r.user_id for r in table.read().collect()]


def test_second_of_two_writers_merges_into_the_first(spark, table, monkeypatch):
    table.upsert(edges(spark, (1, 1)), latest)
    other = BucketTable(spark, table.root, schemas.EDGES, "user_id")
    replace = BucketTable.replace

    def beaten(self, *args):
        monkeypatch.setattr(BucketTable, "replace", replace)
        other.upsert(edges(spark, (2, 2)), latest)  # commits the number that the first writer is about to take
        return replace(self, *args)

    monkeypatch.setattr(BucketTable, "replace", beaten)
    table.upsert(edges(spark, (1, 3)), latest)
    assert rows_of_spark(table.read()) == [(1, 3), (2, 2)]


def test_table_published_meanwhile_is_not_touched(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/out"
    writer = type(spark.range(1).write)
    save = writer.save

    def late(self, folder):
        save(self, folder)
        if "_staging" in folder and not os.path.exists(path):
            monkeypatch.setattr(writer, "save", save)
            publish(edges(spark, (1, 1)), path)

    monkeypatch.setattr(writer, "save", late)
    with pytest.raises(FileExistsError):
        publish(edges(spark, (2, 2)), path, existing="fail")
    assert rows_of_spark(spark.read.parquet(path)) == [(1, 1)]
    assert commit_version(edges(spark, (1, 1)), scratch_dir, 3) == commit_version(edges(spark, (9, 9)), scratch_dir, 3)


def test_one_listing_by_a_hub_changes_only_its_pairs(spark):
    """User 0 and 1,000 others list each other.  Then 0 lists 2000, whom two of them list: only their pairs grow."""
    old = [(0, u) for u in range(1, 1001)] + [(u, 0) for u in range(1, 1001)] + [(1, 2000), (2, 2000), (3, 4)]
    ties = spark.createDataFrame([(u, f, 0, None) for u, f in old] + [(f, u, None, 0) for u, f in old]
                                 + [(0, 2000, 1, None), (2000, 0, None, 1)], schemas.TIES)
    ties = ties.groupBy("user_id", "other_id").agg(F.min("lists_since").alias("lists_since"),
                                                   F.min("listed_since").alias("listed_since"))
    changes = mutual.mutual_count_changes(ties, 1)
    assert rows_of_spark(changes) == [(0, 1, 1), (0, 2, 1), (0, 2000, 0)]
    before = mutual.mutual_friend_counts(edges(spark, *old))
    after = before.union(changes).groupBy("user_a", "user_b").agg(F.sum("mutual_count").alias("mutual_count"))
    assert rows_of_spark(after) == rows_of_spark(mutual.mutual_friend_counts(edges(spark, *old, (0, 2000))))
    assert graph.friend_pairs(edges(spark, *old, (0, 2000))).count() == after.count()
