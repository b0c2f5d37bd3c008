"""Helpers that keep large groups spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.session import new_folder, work_dir

BUCKET_ROWS = 50_000
MIN_BUCKETS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later jobs neither compute it again nor depend on the executors that did.
    A join of two settled tables also lets adaptive execution split the
    partitions of hot keys on either side.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like :func:`settled`, as a compressed table: for results that are large themselves."""
    folder = new_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bucket_count(rows: int) -> int:
    """Buckets that hold about ``BUCKET_ROWS`` of ``rows`` rows each."""
    return max(MIN_BUCKETS, -(-rows // BUCKET_ROWS))


def in_written_order(df: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: each row's number, from 0, in the order in which the Parquet table ``df`` was written."""
    rows = df.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    # One row per file.  Their numbers have five digits or more, so longer names come later.
    earlier = Window.orderBy(F.length("__file"), "__file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("__file").agg(F.count("*").alias("__rows"))
             .select("__file", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__first")))
    return (rows.join(F.broadcast(files), "__file").withColumn(name, F.col("__first") + F.col("__row"))
            .drop("__file", "__row", "__first"))


def running_total(df: DataFrame, group: str, order: list[str], value: Column, name: str, buckets: int,
                  bucket: Column | None = None) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows of the same ``group`` that come before.

    Rows of a group are ordered by a hash of ``order``, then by ``order``.
    The hash deals a group out over ``buckets`` buckets that are summed
    separately, so a group holding a third of all rows is still worked on by
    many tasks; only one row per bucket meets in one place.  A null group is a
    group of its own.  A ``bucket`` that rises with ``order`` takes the place of
    the hash where rows must be summed in that order itself.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets)) if bucket is None else bucket
    parts = df.withColumns({"__bucket": bucket, "__value": value.cast("long")})
    key = [F.coalesce(F.col(group).cast("string"), F.lit("")).alias("__key"), F.col(group).isNull().alias("__null")]
    parts = parts.select("*", *key)
    by = ["__key", "__null", "__bucket"]
    earlier = Window.unboundedPreceding, -1
    within = Window.partitionBy(*by).orderBy(*order).rowsBetween(*earlier)
    across = Window.partitionBy("__key", "__null").orderBy("__bucket").rowsBetween(*earlier)
    starts = (parts.groupBy(*by).agg(F.sum("__value").alias("__total"))
              .select(*by, F.coalesce(F.sum("__total").over(across), F.lit(0)).alias("__bucket_start")))
    return (parts.withColumn("__before", F.coalesce(F.sum("__value").over(within), F.lit(0)))
            .join(starts, by)
            .withColumn(name, F.col("__bucket_start") + F.col("__before"))
            .drop(*by, "__value", "__before", "__bucket_start"))
