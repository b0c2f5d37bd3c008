"""Second jobs of the chained programs, reading results saved by a first job.

A first job saves ``key<TAB>value`` lines (``saved_results``); these jobs
parse them with :func:`friendgraph.sources.text.read_results`, finish the
computation and write their own lines into a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import labels, ranking
from friendgraph.plans.reports import TOP_K
from friendgraph.plans.text_jobs import text_profiles
from friendgraph.session import new_folder, work_dir
from friendgraph.sources import text
from friendgraph.sources.tables import load_table


def saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "saved_results")


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every saved result line that parses."""
    return text.read_results(saved_results(spark, data_dir))


def _rank_and_write(candidates: DataFrame, order: list, k: int, layout: str, path: str) -> DataFrame:
    work_dir(candidates.sparkSession)
    ranked = (ranking.top_k(candidates, order, k)
              .withColumn("line", text.format_line(layout))
              .checkpoint(eager=True))
    text.write_results(ranked.orderBy("rank"), path, layout, single_file=True)
    return ranked


def rank_saved_counts(spark: SparkSession, data_dir: str, k: int = TOP_K, output: str | None = None) -> DataFrame:
    """The ``k`` saved ``pair_count`` lines with the highest counts, ties by ascending ids."""
    path = output or new_folder(spark, "ranked_counts")
    counts = (text.read_saved_lines(saved_results(spark, data_dir))
              .where(F.col("layout") == "pair_count")
              .select("user_a", "user_b", "mutual_count"))
    ranked = _rank_and_write(counts, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")], k,
                             "pair_count", path)
    return ranked.select("rank", "user_a", "user_b", "mutual_count", "line")


def rank_saved_summaries(spark: SparkSession, data_dir: str, k: int = TOP_K,
                         output: str | None = None, saved: str | None = None) -> DataFrame:
    """The ``k`` saved ``user_summary`` lines with the oldest youngest friend.

    Ties go by ascending user id, then by the saved line as text.  Written
    lines carry no id before the tab.  ``saved`` names a folder of lines written
    by :func:`friendgraph.plans.text_jobs.user_summaries_job`, to rank those
    instead of the folder's saved results.
    """
    path = output or new_folder(spark, "ranked_summaries")
    lines = (saved_results(spark, data_dir) if saved is None else
             spark.read.text(saved).select(F.lit("user_summary").alias("layout"), F.col("value").alias("line")))
    summaries = (text.read_saved_lines(lines)
                 .where(F.col("layout") == "user_summary")
                 .select("user_id", "first_name", "address", "city", "state", "min_friend_age",
                         F.col("line").alias("saved_line")))
    ranked = _rank_and_write(summaries, [F.desc("min_friend_age"), F.asc("user_id"), F.asc("saved_line")],
                             k, "ranked_summary", path)
    return ranked.select("rank", "user_id", "first_name", "address", "city", "state", "min_friend_age", "line")


def label_saved_pairs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Labels of the ids of saved ``pair_list`` lines, from the profile text.

    Ids listed for a pair on any of its lines form one set; ids without a
    profile are skipped, and pairs left with no label give no row.  The
    labels are written as ``pair_labels`` lines into a new folder.
    """
    path = output or new_folder(spark, "labelled_pairs")
    ids = (text.read_saved_lines(saved_results(spark, data_dir))
           .where(F.col("layout") == "pair_list")
           .select("user_a", "user_b", F.explode("mutual_friends").alias("friend_id"))
           .distinct())
    answer = labels.collect_labels(labels.label_friends(ids, text_profiles(spark, data_dir)))
    work_dir(spark)
    answer = answer.checkpoint(eager=True)
    text.write_results(answer, path, "pair_labels")
    return answer
