"""Typed tables: loading the inputs and publishing outputs whole.

Inputs are Parquet tables named after their content (``friend_links``,
``members``, ...) inside one data folder.  Outputs are published with a
staging folder and a rename, so a reader sees either no table or a complete
one, and a rerun after a stopped run simply writes again.
"""

from __future__ import annotations

import posixpath
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from friendgraph import schemas

INPUT_SCHEMAS = {
    "friend_links": schemas.FRIEND_LINKS,
    "friend_removals": schemas.FRIEND_REMOVALS,
    "members": schemas.MEMBERS,
    "adjacency_lines": schemas.TEXT_LINES,
    "profile_lines": schemas.TEXT_LINES,
    "pair_requests": schemas.PAIR_REQUESTS,
    "saved_results": schemas.SAVED_RESULTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema.

    Known inputs are read with the schema of :data:`INPUT_SCHEMAS` rather
    than the one stored in the files, so a file whose columns drift fails at
    the read instead of deep inside a job.
    """
    expected = INPUT_SCHEMAS.get(name)
    reader = spark.read if expected is None else spark.read.schema(expected)
    return reader.parquet(table_path(data_dir, name))


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def is_published(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a complete table (a commit marker is present)."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path.suffix("/_SUCCESS")))


def _move_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``FileExistsError`` if the target exists, however recently it appeared."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    _, from_path = _filesystem(spark, source)
    fs, to_path = _filesystem(spark, target)
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
            from_path, to_path, options)
    except Py4JJavaError as error:
        if fs.exists(to_path):
            raise FileExistsError(f"{target} exists") from error
        raise


def publish(df: DataFrame, path: str, fmt: str = "parquet", existing: str = "replace") -> str:
    """Write ``df`` to ``path`` so that the table appears whole or not at all.

    The rows are written to a fresh staging folder beside ``path`` and then
    renamed into place.  ``existing`` says what happens to a complete table
    that is already there: ``replace`` sets it aside, under a name that starts
    with ``_replaced-``; ``keep`` writes nothing, for replayed batches; ``fail``
    raises ``FileExistsError``.  Any other content is left alone and the call
    fails, also when another writer publishes to ``path`` at the same time.  A
    run that was stopped or lost leaves only its staging folder, whose name starts with ``_`` so
    readers skip it.
    """
    spark = df.sparkSession
    if existing == "keep" and is_published(spark, path):
        return path
    fs, target = _filesystem(spark, path)
    if fs.exists(target) and (existing != "replace" or not is_published(spark, path)):
        raise FileExistsError(f"{path} exists")
    parent, name = posixpath.split(path.rstrip("/"))
    run = uuid.uuid4().hex
    staging = f"{parent}/_staging-{name}-{run}"
    df.write.format(fmt).mode("errorifexists").save(staging)
    if fs.exists(target):
        if existing == "keep" and is_published(spark, path):
            return path
        if existing != "replace":
            raise FileExistsError(f"{path} exists")
        _, aside = _filesystem(spark, f"{parent}/_replaced-{name}-{run}")
        if not fs.rename(target, aside):
            raise OSError(f"could not set {path} aside")
    try:
        _move_new(spark, staging, path)
    except FileExistsError:
        if existing != "keep" or not is_published(spark, path):
            raise
    return path
