"""Friend lists that stay in place while a job reads them in many rounds.

A job that passes values along the friendships round after round joins the same
listings with a new table of values each time.  Here the listings are stored once, as a
table in buckets by user, so that a round moves the values and never the lists.  Long lists
are stored in pieces that lie in different buckets, so no task reads a hub's whole list.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.graph import out_degrees
from friendgraph.operators.skew import split_lookup_join
from friendgraph.session import new_folder

# Listings in a piece of a long list.
PIECE = 10_000


class FriendLists:
    """Stored listings ``user_id, friend_id``, with the ``degree`` of ``user_id`` and what else the edges tell."""

    def __init__(self, listings: DataFrame, long_lists: DataFrame):
        self._listings, self._long_lists, self.spark = listings, long_lists, listings.sparkSession

    def join(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """The listings with the columns of ``values``, matched by ``user_id``; only ``values`` are shuffled."""
        pieces = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
        dealt = values.join(F.broadcast(self._long_lists), "user_id", "left").withColumn("piece", pieces).drop("pieces")
        return self._listings.join(dealt, ["user_id", "piece"], how).drop("piece")


@contextmanager
def stored_lists(edges: DataFrame, piece: int = PIECE) -> Iterator[FriendLists]:
    """Store distinct ``edges`` for the rounds of a job; results must be checkpointed before the block ends.

    The table is known to the session under a name of its own until then.
    """
    spark = edges.sparkSession
    name, buckets = f"friend_lists_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_folder(spark, "friend_lists")
    degrees = out_degrees(edges).withColumn("pieces", F.ceil(F.col("degree") / piece).cast("int")).checkpoint()
    key = ["user_id", "piece"]
    listings = (split_lookup_join(edges, degrees, "user_id")
                .withColumn("piece", F.pmod(F.xxhash64("friend_id"), "pieces").cast("int")).drop("pieces"))
    (listings.repartition(buckets, *key).write.bucketBy(buckets, *key).option("path", folder).format("parquet")
     .saveAsTable(name))
    try:
        yield FriendLists(spark.table(name), degrees.where("pieces > 1").select("user_id", "pieces"))
    finally:
        spark.sql(f"DROP TABLE {name}")
