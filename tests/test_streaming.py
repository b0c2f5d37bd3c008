"""Streaming jobs: many micro-batches, stop and resume, late and repeated rows.

The input tables are cut into arrival files by ``loaded_at`` (or by
``updated_at`` for profiles, delivered newest first so that older versions
arrive late); the final tables must equal the batch reports over the whole
table, however the stream was split or restarted.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from friendgraph import schemas
from friendgraph.operators import graph, mutual, profiles
from friendgraph.streaming import jobs
from tests.conftest import rows_of_spark, scale_dir

PARTS = 4


def _deliver(df, order_col, folder, name, descending=False):
    """Cut ``df`` into PARTS deliveries by ranges of ``order_col``: (file path, rows) in arrival order."""
    order = F.desc(order_col) if descending else F.asc(order_col)
    ranked = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order)))
    return [(os.path.join(folder, f"{name}-{part:03d}.parquet"), ranked.where(F.col("_part") == part).drop("_part"))
            for part in range(1, PARTS + 1)]


def _write_part(spark, schema, path, chunk):
    """Write ``chunk`` as the single Parquet file ``path``."""
    staging = path + ".staging"
    chunk.coalesce(1).write.parquet(staging)
    part_file = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.link(os.path.join(staging, part_file), path)


def _run(spark, start, schema, inbox, glob, root, checkpoint):
    stream = jobs.stream_table(spark, inbox, schema, glob, max_files_per_trigger=1)
    query = start(stream, root, checkpoint, available_now=True)
    query.awaitTermination()
    return query


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mutual_counts_stream_resumes_to_batch_result(spark, scratch_dir, scale):
    links = spark.read.parquet(os.path.join(scale_dir(scale), "friend_links.parquet"))
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    parts = _deliver(links, "loaded_at", inbox, "links")
    root, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    for path, chunk in parts[:2]:
        _write_part(spark, schemas.FRIEND_LINKS, path, chunk)
    _run(spark, jobs.start_mutual_counts, schemas.FRIEND_LINKS, inbox, "links-*.parquet", root, checkpoint)
    for path, chunk in parts[2:]:
        _write_part(spark, schemas.FRIEND_LINKS, path, chunk)
    # The first delivery arrives a second time under a new name: its rows must count once.
    _write_part(spark, schemas.FRIEND_LINKS, os.path.join(inbox, "links-repeat.parquet"), parts[0][1])
    _run(spark, jobs.start_mutual_counts, schemas.FRIEND_LINKS, inbox, "links-*.parquet", root, checkpoint)

    expected = rows_of_spark(mutual.mutual_friend_counts(graph.edges_from_links(links)))
    assert rows_of_spark(jobs.mutual_counts_table(spark, root)) == expected
    versions = [v for v in os.listdir(os.path.join(root, "counts", "versions")) if v.startswith("v=")]
    assert len(versions) == PARTS + 1


def test_adjacency_stream_resumes_to_batch_result(spark, scratch_dir):
    links = spark.read.parquet(os.path.join(scale_dir("odd"), "friend_links.parquet"))
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    parts = _deliver(links, "loaded_at", inbox, "links")
    root, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    for i, (path, chunk) in enumerate(parts):
        _write_part(spark, schemas.FRIEND_LINKS, path, chunk)
        if i in (1, 3):
            _run(spark, jobs.start_adjacency_upsert, schemas.FRIEND_LINKS, inbox, "links-*.parquet",
                 root, checkpoint)
    assert rows_of_spark(jobs.adjacency_table(spark, root)) == rows_of_spark(graph.build_adjacency(links))


def test_profiles_stream_keeps_newest_when_older_versions_arrive_late(spark, scratch_dir):
    members = spark.read.parquet(os.path.join(scale_dir("odd"), "members.parquet"))
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    parts = _deliver(members, "updated_at", inbox, "members", descending=True)
    root, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    for i, (path, chunk) in enumerate(parts):
        _write_part(spark, schemas.MEMBERS, path, chunk)
        if i in (0, 3):
            _run(spark, jobs.start_current_profiles, schemas.MEMBERS, inbox, "members-*.parquet",
                 root, checkpoint)
    assert rows_of_spark(jobs.current_profiles_table(spark, root)) == \
        rows_of_spark(profiles.current_profiles(members))
