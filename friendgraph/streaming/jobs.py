"""Streaming maintenance of the adjacency, friend-list, profile and mutual-count tables.

Each job reads its input with Structured Streaming, and a ``foreachBatch`` sink
merges every micro-batch into stored tables (:mod:`friendgraph.sources.buckets`),
rewriting only the buckets that the batch touches.  The stream's checkpoint
records which input has been consumed, and commits are numbered by batch id,
so a job stopped anywhere resumes without losing or repeating rows.  Arrival
order does not matter: every merge is commutative (a set union, or "newest
``updated_at`` wins"), so late rows count like any other.

Tables under one root, by job:

* ``adjacency``            one row per user with the friends listed;
* ``changes``, ``friends`` latest listing and removal per user and friend, and
  the friend lists that follow from them;
* ``profiles``             newest version per user;
* ``ties``, ``counts``     who lists whom since which batch, seen from both
  sides, and the mutual counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from friendgraph import schemas
from friendgraph.operators import graph, mutual, profiles
from friendgraph.sources.buckets import BucketTable


def _table(spark: SparkSession, table_root: str, name: str) -> BucketTable:
    schema, key = schemas.STORED[name]
    return BucketTable(spark, f"{table_root.rstrip('/')}/{name}", schema, key)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def adjacency_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The adjacency table merged so far: one row per user with the ascending friend set."""
    return _table(spark, table_root, "adjacency").read()


def _all_friends(lists: DataFrame) -> DataFrame:
    """One row per user with the friends of all the user's rows."""
    friends = F.array_sort(F.array_distinct(F.flatten(F.collect_list("friends"))))
    return lists.groupBy("user_id").agg(friends.alias("friends"))


def start_adjacency_upsert(links_stream: DataFrame, table_root: str, checkpoint: str,
                           available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Merge streamed friend listings into each user's friend set.

    Null and self listings are ignored and repeats count once.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        _table(batch.sparkSession, table_root, "adjacency").upsert(graph.build_adjacency(batch), _all_friends, batch_id)

    return _start(links_stream, merge, checkpoint, available_now, processing_time)


def _latest_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("user_id", "friend_id").agg(
        F.max("linked_at").alias("linked_at"), F.max("removed_at").alias("removed_at"))


def current_friends_table(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per user with friends left: those whose latest listing is later than their latest removal."""
    return _table(spark, table_root, "friends").read()


def start_current_friends(links_stream: DataFrame, removals_stream: DataFrame, table_root: str, checkpoint: str,
                          available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep each user's friend list current while listings and removals stream in.

    Both streams feed one query, so one checkpoint covers them.  Only the latest
    times matter, so rows may repeat, come late or arrive in any order, a
    removal before its listing included.  Users left without friends lose their row.
    """
    never = F.lit(None).cast("timestamp")
    changes = (links_stream.select("user_id", "friend_id", "linked_at", never.alias("removed_at"))
               .unionByName(removals_stream.select("user_id", "friend_id", never.alias("linked_at"), "removed_at"))
               .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id"))))
    listed = F.col("linked_at").isNotNull() & (F.col("removed_at").isNull() | (F.col("linked_at") > F.col("removed_at")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest, friends = (_table(batch.sparkSession, table_root, name) for name in ("changes", "friends"))
        touched = latest.upsert(_latest_changes(batch), _latest_changes, batch_id)
        left = latest.read(touched, before=batch_id + 1).where(listed)
        friends.replace(graph.adjacency_from_edges(left), touched, batch_id)

    return _start(changes, merge, checkpoint, available_now, processing_time)


def current_profiles_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current-profile table merged so far: the newest version per user."""
    return _table(spark, table_root, "profiles").read()


def start_current_profiles(members_stream: DataFrame, table_root: str, checkpoint: str,
                           available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Upsert streamed profile versions by user; a late older version never replaces a newer one."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        _table(batch.sparkSession, table_root, "profiles").upsert(
            profiles.current_profiles(batch), profiles.current_profiles, batch_id)

    return _start(members_stream, merge, checkpoint, available_now, processing_time)


def mutual_counts_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Mutual counts of every pair seen so far."""
    return _table(spark, table_root, "counts").read()


def _first_times(ties: DataFrame) -> DataFrame:
    return ties.groupBy("user_id", "other_id").agg(
        F.min("lists_since").alias("lists_since"), F.min("listed_since").alias("listed_since"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_a", "user_b").agg(F.sum("mutual_count").alias("mutual_count"))


def start_mutual_counts(links_stream: DataFrame, table_root: str, checkpoint: str,
                        available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep mutual-friend counts current as listings stream in.

    Every batch adds its listings to both users' ties.  Those that are new then
    change the counts of the pairs they concern and of no others, so a new
    listing of a hub costs about as much as any other.  Repeated and late
    listings count once.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        ties, counts = (_table(batch.sparkSession, table_root, name) for name in ("ties", "counts"))
        edges, now, no = graph.clean_links(batch), F.lit(batch_id).cast("long"), F.lit(None).cast("long")
        added = (edges.select("user_id", F.col("friend_id").alias("other_id"), now.alias("lists_since"),
                              no.alias("listed_since"))
                 .union(edges.select("friend_id", "user_id", no, now)))
        touched = ties.upsert(added, _first_times, batch_id)
        counts.upsert(mutual.mutual_count_changes(ties.read(touched, before=batch_id + 1), batch_id), _summed, batch_id)

    return _start(links_stream, merge, checkpoint, available_now, processing_time)


def stream_table(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files in ``folder`` with a declared schema.

    ``file_glob`` keeps only matching file names, for folders that hold more
    than one table.  New files are picked up in arrival order, at most
    ``max_files_per_trigger`` per micro-batch when given.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
