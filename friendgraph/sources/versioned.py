"""Keyed tables kept as numbered, immutable versions.

A table root holds one folder per committed version, ``v=<n>``, each published
whole by :func:`friendgraph.sources.tables.publish`.  Readers take the highest
complete version.  Writers derive the next version from the current one, so an
upsert is "read current, merge, publish version n+1".  A version number that
is already committed is never rewritten, which makes a replayed write (for
example a streaming micro-batch run again after a failure) a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from friendgraph.sources.tables import _filesystem, is_published, publish


def _version_of(name: str) -> int | None:
    if name.startswith("v=") and name[2:].isdigit():
        return int(name[2:])
    return None


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, ascending."""
    fs, hadoop_root = _filesystem(spark, root)
    if not fs.exists(hadoop_root):
        return []
    found = []
    for status in fs.listStatus(hadoop_root):
        n = _version_of(status.getPath().getName())
        if n is not None and is_published(spark, version_path(root, n)):
            found.append(n)
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:09d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The given version, or the latest one; ``None`` when nothing is committed."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(version_path(root, version))


def commit_version(df: DataFrame, root: str, version: int, replayed: bool = True) -> str:
    """Publish ``df`` as ``version`` of the table at ``root``.

    A version that is already committed stays as it is: a ``replayed`` write
    then does nothing, any other raises ``FileExistsError``.
    """
    return publish(df, version_path(root, version), existing="keep" if replayed else "fail")
