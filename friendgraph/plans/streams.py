"""Streaming jobs over a data folder, run until the available input is consumed.

Each function starts its stream with an ``availableNow`` trigger over the
table (the file ``<table>.parquet``, or a folder of that name to which later
deliveries add files), waits for it to finish, and returns the table it maintains.
Given the same ``table_root`` and ``checkpoint`` again, a job resumes where it
stopped; new input files are picked up by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from friendgraph import schemas
from friendgraph.session import new_folder
from friendgraph.sources.tables import is_folder, table_path
from friendgraph.streaming import jobs


def _locations(spark: SparkSession, name: str, table_root: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = table_root or new_folder(spark, name)
    return root, checkpoint or f"{root.rstrip('/')}/_checkpoint"


def _stream(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream a table's files: those in its folder, or the one file it consists of."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return jobs.stream_table(spark, path, schema)
    return jobs.stream_table(spark, data_dir, schema, f"{name}.parquet")


def adjacency_upsert_stream(spark: SparkSession, data_dir: str, table_root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    root, cp = _locations(spark, "adjacency_stream", table_root, checkpoint)
    stream = _stream(spark, data_dir, "friend_links", schemas.FRIEND_LINKS)
    jobs.start_adjacency_upsert(stream, root, cp, available_now=True).awaitTermination()
    return jobs.adjacency_table(spark, root)


def current_friends_stream(spark: SparkSession, data_dir: str, table_root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Friend lists after all listings and removals so far."""
    root, cp = _locations(spark, "friends_stream", table_root, checkpoint)
    links = _stream(spark, data_dir, "friend_links", schemas.FRIEND_LINKS)
    removals = _stream(spark, data_dir, "friend_removals", schemas.FRIEND_REMOVALS)
    jobs.start_current_friends(links, removals, root, cp, available_now=True).awaitTermination()
    return jobs.current_friends_table(spark, root)


def current_profiles_stream(spark: SparkSession, data_dir: str, table_root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    root, cp = _locations(spark, "profiles_stream", table_root, checkpoint)
    stream = _stream(spark, data_dir, "members", schemas.MEMBERS)
    jobs.start_current_profiles(stream, root, cp, available_now=True).awaitTermination()
    return jobs.current_profiles_table(spark, root)


def mutual_counts_stream(spark: SparkSession, data_dir: str, table_root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    root, cp = _locations(spark, "mutual_counts_stream", table_root, checkpoint)
    stream = _stream(spark, data_dir, "friend_links", schemas.FRIEND_LINKS)
    jobs.start_mutual_counts(stream, root, cp, available_now=True).awaitTermination()
    return jobs.mutual_counts_table(spark, root)
