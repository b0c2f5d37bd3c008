"""Keyed tables in buckets: an upsert rewrites only the buckets that its keys fall into.

A row's key decides its bucket.  Every commit writes the buckets that changed to a
new folder and publishes a small list that says which folder holds each
bucket; the other buckets stay where they are.  A table therefore never needs
compaction, and its readers always see one whole version.

Commits are numbered.  A streaming job uses its batch ids, so a batch that runs
again after a failure finds its own commit and changes nothing.  Other writers take
the next free number, and of two that want the same one the second merges again.

Replaced buckets stay on disk, for readers that still use them; ``folders_in_use``
tells which folders the latest version needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from friendgraph.session import work_dir
from friendgraph.sources.tables import _filesystem
from friendgraph.sources.versioned import commit_version, committed_versions, read_version

BUCKETS = 32
PLACES = "bucket int, of int, folder string"


@dataclass
class BucketTable:
    """The table at ``root`` with the columns of ``schema``, spread over buckets by ``key``.

    ``buckets`` counts when the table is first written; later it keeps its number.
    """
    spark: SparkSession
    root: str
    schema: T.StructType
    key: str
    buckets: int = BUCKETS

    def _versions(self, before: int | None) -> list[int]:
        versions = committed_versions(self.spark, f"{self.root}/versions")
        return [v for v in versions if before is None or v < before]

    def _places(self, before: int | None) -> dict[int, str]:
        """The folder of every bucket that holds rows, in the last version or the last one before ``before``."""
        versions = self._versions(before)
        if not versions:
            return {}
        rows = read_version(self.spark, f"{self.root}/versions", versions[-1]).collect()  # one per bucket
        for row in rows:
            self.buckets = row["of"]
        return {row.bucket: row.folder for row in rows}

    def folders_in_use(self) -> set[str]:
        return {f"{self.root}/{folder}" for folder in self._places(None).values()}

    def read(self, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or only some of its buckets, as committed last or before version ``before``."""
        paths = [f"{self.root}/{folder}/bucket={bucket}" for bucket, folder in sorted(self._places(before).items())
                 if only is None or bucket in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, changes: DataFrame, before: int | None = None) -> list[int]:
        """The buckets of the keys in ``changes``."""
        self._places(before)
        return sorted(row.bucket for row in changes.select(self._bucket().alias("bucket")).distinct().collect())

    def replace(self, rows: DataFrame, only: list[int], version: int, replayed: bool = True) -> None:
        """Commit ``version``, in which ``rows`` are all there is in the buckets ``only``.

        A version that exists stays as it is if this is a ``replayed`` write, and
        otherwise raises ``FileExistsError``.  The rows of a frequent key go to several files.
        """
        if replayed and version in self._versions(None):
            return
        places = self._places(version)
        folder = f"data/{version:012d}-{uuid.uuid4().hex}"
        (rows.select(*self.schema.names, self._bucket().alias("bucket")).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{self.root}/{folder}"))
        fs, written = _filesystem(self.spark, f"{self.root}/{folder}")
        names = [status.getPath().getName() for status in fs.listStatus(written)]
        places = {b: f for b, f in places.items() if b not in only}
        places |= {int(name.partition("=")[2]): folder for name in names if name.startswith("bucket=")}
        listed = self.spark.createDataFrame([(b, self.buckets, f) for b, f in places.items()], PLACES).coalesce(1)
        commit_version(listed, f"{self.root}/versions", version, replayed)

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], version: int | None = None) -> list[int]:
        """Merge ``changes`` into the rows with the same keys; the buckets that were touched (all of a new table).

        ``merge`` gets the stored rows of those buckets together with the changes
        and returns what is to be stored.  Without a ``version`` the next number is
        taken.
        """
        work_dir(self.spark)
        while True:
            last = self._versions(version)
            number = version if version is not None else (last[-1] + 1 if last else 0)
            if self._places(number):
                changes = changes.checkpoint()  # read twice: for its buckets and for its rows
                only = self.touched(changes, number)
            else:
                only = list(range(self.buckets))
            try:
                self.replace(merge(self.read(only, number).unionByName(changes)), only, number, version is not None)
            except FileExistsError:  # another writer took the number first: merge into its version
                continue
            return only
