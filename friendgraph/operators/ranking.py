"""Top-k rankings and key-text ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.session import work_dir


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows under ``order``, with their ``rank`` (1 to k).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once
    (``TakeOrderedAndProject``), so no full sort and no single-task funnel of
    all rows.  Numbering then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def positions_in_runs(df: DataFrame, runs: list[str], order: list[str], within: list[str] | None = None,
                      id_col: str = "_id") -> DataFrame:
    """Add ``position``: the 1-based place of each row in ``order`` of its run, then ``id_col``.

    A run is a block of rows that share ``runs`` and were given consecutive
    ``id_col`` values (``monotonically_increasing_id`` taken where each run is
    contiguous in one partition, such as a file split or a sorted partition).
    Each run is offset by the rows of the runs before it in ``order``,
    counted within ``within`` (or over all runs), so no row moves: only a
    table with one row per run is aggregated and joined back.
    """
    sizes = df.groupBy(*runs).agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if within:
        earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*runs, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (df.join(offsets, runs)
            .withColumn("position", (F.col("_offset") + F.col(id_col) - F.col("_first") + 1).cast("long"))
            .drop("_first", "_offset"))


def positions_within(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``position``: the 1-based place of each row of a group in ``order``.

    Rows are range-partitioned on group and order together, so a group with a
    third of all rows is spread over a third of the tasks.  The sorted rows are
    checkpointed, as :func:`positions_by_text` explains.
    """
    work_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftright("_id", 33)))
    return positions_in_runs(ranged, [*group, "_part"], ["_part"], group).drop("_part", "_id")


def positions_by_text(df: DataFrame, key: Column, partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 1-based place of each row when ``key`` is sorted as text.

    Keys must be unique.  Rows are range-partitioned and sorted on the key;
    each partition is then a run of consecutive ids in key order, and the
    partitions are offset by the row counts of the earlier ones
    (:func:`positions_in_runs`).  The data is shuffled once.

    Range bounds are sampled each time a plan runs, so the sorted rows are
    checkpointed to the shared checkpoint folder once; the numbering and the
    partition sizes then read the same partitions, and a lost executor
    recovers from the checkpoint instead of resampling.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_key", key)
              .repartitionByRange(n, "_key")
              .sortWithinPartitions("_key")
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_part", F.shiftright("_id", 33)))
    return positions_in_runs(ranged, ["_part"], ["_part"]).drop("_key", "_part", "_id")
