"""Jobs over the raw text deliveries: adjacency lines and profile lines.

These are the batch programs of the friendship service.  They read the raw
lines (``adjacency_lines``, ``profile_lines``), either a folder of text files
of that name or a ``.parquet`` table of lines, drop or quarantine bad
lines, compute the answer with the operators, and write text or typed tables
into new folders.  Jobs that write return what they wrote, read back.

Output folders default to fresh folders under the session's shared work
folder (:func:`friendgraph.session.new_folder`).  Text outputs refuse an
existing folder; typed tables are published whole, so a rerun after a stopped
run leaves one complete table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import graph, labels, mutual, profiles, ranking
from friendgraph.plans.reports import REPORT_DATE, TOP_K, default_pair
from friendgraph.session import new_folder, work_dir
from friendgraph.sources import text
from friendgraph.sources.tables import is_folder, load_table, publish


# Folders of an export, by the name of the delivery that they stand for.
EXPORT_FOLDERS = {"adjacency_lines": "adjacency", "profile_lines": "userdata"}


def _delivered_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lines of the text files in folder ``name`` or its export folder, or else of the table called ``name``."""
    for folder in (f"{data_dir.rstrip('/')}/{n}" for n in (name, EXPORT_FOLDERS[name])):
        if is_folder(spark, folder):
            return text.read_lines(spark, folder)
    return load_table(spark, data_dir, name)


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered_lines(spark, data_dir, "adjacency_lines")


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered_lines(spark, data_dir, "profile_lines")


def text_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.adjacency_edges(adjacency_lines(spark, data_dir), on_error="drop")


def text_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user from the profile text, the last kept line winning."""
    return profiles.dedupe_profiles(text.read_profiles(profile_lines(spark, data_dir), on_error="drop"))


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written pair layout with ``user_a, user_b`` taken from the key."""
    key = F.substring_index(F.col("line"), "\t", 1)
    return (spark.read.text(path)
            .select(F.col("value").alias("line"))
            .select(F.substring_index(key, ",", 1).cast("long").alias("user_a"),
                    F.substring_index(key, ",", -1).cast("long").alias("user_b"),
                    "line"))


# ------------------------------------------------------------ line readers

def read_adjacency(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    return text.read_adjacency(adjacency_lines(spark, data_dir), on_error)


def read_profiles(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    return text.read_profiles(profile_lines(spark, data_dir), on_error)


def valid_adjacency_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.valid_adjacency_records(adjacency_lines(spark, data_dir))


def valid_profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.valid_profile_records(profile_lines(spark, data_dir))


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges of the adjacency text, one per user and listed friend."""
    return text_edges(spark, data_dir)


def dedupe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_profiles(spark, data_dir)


def rejected_adjacency_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine table of dropped adjacency lines, published and read back."""
    path = output or new_folder(spark, "rejected_adjacency_lines")
    publish(text.rejected_adjacency_lines(adjacency_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def rejected_profile_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine table of dropped profile lines, published and read back."""
    path = output or new_folder(spark, "rejected_profile_lines")
    publish(text.rejected_profile_lines(profile_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


# --------------------------------------------------------- import jobs

def adjacency_import_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed adjacency table from the adjacency text, published whole."""
    path = output or new_folder(spark, "adjacency")
    publish(text.read_adjacency(adjacency_lines(spark, data_dir), on_error="drop"), path)
    return spark.read.parquet(path)


def profile_import_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed profile table (last kept line per user) from the profile text, published whole."""
    path = output or new_folder(spark, "profiles")
    publish(text_profiles(spark, data_dir), path)
    return spark.read.parquet(path)


def text_inputs_export_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The link log and profile store as the text folders ``adjacency`` and ``userdata`` of the new folder ``output``.

    The other jobs of this module run on ``output``.  Returns the written lines
    read back: ``folder, user_id, line``.  An existing ``output`` is refused.
    """
    path = output or new_folder(spark, "text_inputs")
    if is_folder(spark, path):
        raise FileExistsError(f"{path} exists")
    members = load_table(spark, data_dir, "members")
    lines = {"adjacency": (text.adjacency_text(graph.build_adjacency(load_table(spark, data_dir, "friend_links"))), "\t"),
             "userdata": (text.profile_text(profiles.current_profiles(members)), ",")}
    back = []
    for folder, (written, end_of_id) in lines.items():
        text.write_lines(written, f"{path}/{folder}")
        line = F.col("value")
        back.append(spark.read.text(f"{path}/{folder}").select(
            F.lit(folder).alias("folder"), F.substring_index(line, end_of_id, 1).cast("long").alias("user_id"),
            line.alias("line")))
    return back[0].unionByName(back[1])


# ----------------------------------------------------------- result jobs

def write_results(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mutual-friend counts of the link log written as ``pair_count`` lines, read back."""
    from friendgraph.plans.reports import edges

    path = output or new_folder(spark, "pair_counts")
    text.write_results(mutual.mutual_friend_counts(edges(spark, data_dir)), path, "pair_count")
    return _read_back(spark, path)


def mutual_friends_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mutual friends of every pair from the adjacency text, as ``pair_list`` lines in key-text order.

    Returns the written lines read back with their ``position`` in the
    written files, which is key-text order (``'10,2'`` before ``'9,3'``).
    """
    path = output or new_folder(spark, "mutual_friends")
    rows = mutual.mutual_friends(text_edges(spark, data_dir))
    key = F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string"))
    text.write_results(rows.orderBy(key), path, "pair_list")
    back = text.read_ordered_lines(spark, path)
    line_key = F.substring_index(F.col("line"), "\t", 1)
    return back.select(F.substring_index(line_key, ",", 1).cast("long").alias("user_a"),
                       F.substring_index(line_key, ",", -1).cast("long").alias("user_b"),
                       "line", "position")


def top_mutual_pairs_job(spark: SparkSession, data_dir: str, k: int = TOP_K,
                         output: str | None = None) -> DataFrame:
    """The ``k`` pairs with the most mutual friends from the adjacency text, as ``pair_count`` lines."""
    path = output or new_folder(spark, "top_mutual_pairs")
    counts = mutual.highest_counts(text_edges(spark, data_dir), k)
    order = [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")]
    best = ranking.top_k(counts, order, k).orderBy("rank")
    text.write_results(best, path, "pair_count", single_file=True)
    back = _read_back(spark, path).withColumn(
        "mutual_count", F.substring_index(F.col("line"), "\t", -1).cast("long"))
    return ranking.top_k(back, order, k).select("rank", "user_a", "user_b", "mutual_count", "line")


def mutual_friend_profiles_job(spark: SparkSession, data_dir: str, a: int | None = None, b: int | None = None,
                               output: str | None = None) -> DataFrame:
    """Labels of the mutual friends of users ``a`` and ``b`` from the text inputs, as one ``pair_labels`` line.

    Without ``a`` and ``b`` the pair of :func:`friendgraph.plans.reports.default_pair` is used.
    """
    path = output or new_folder(spark, "mutual_friend_profiles")
    edge_table = text_edges(spark, data_dir)
    if a is None or b is None:
        a, b = default_pair(edge_table)
    work_dir(spark)
    answer = (labels.mutual_friend_profiles(edge_table, text_profiles(spark, data_dir), a, b)
              .withColumn("line", text.format_line("pair_labels")).checkpoint())
    text.write_results(answer, path, "pair_labels", single_file=True)
    return answer.select("user_a", "user_b", "labels", "line")


def _youngest_friend_summaries(edges: DataFrame, people: DataFrame, as_of: str | dt.date) -> DataFrame:
    return profiles.users_with_friends(profiles.min_friend_age(profiles.friend_ages(edges, people, as_of)), people)


def user_summaries_job(spark: SparkSession, data_dir: str | None = None, as_of: str | dt.date = REPORT_DATE,
                       output: str | None = None, adjacency: str | None = None, userdata: str | None = None) -> DataFrame:
    """Every user's contact fields and youngest friend's age from the text inputs, as ``user_summary`` lines.

    ``adjacency`` and ``userdata`` are the folders of the two text inputs, by
    default those in ``data_dir``.  Users with a kept adjacency line or a profile
    all get a line, which ends after the tab when they have no profile or no
    friend of known age.
    :func:`friendgraph.plans.chains.rank_saved_summaries` ranks the folder.
    """
    path = output or new_folder(spark, "user_summaries")
    lists = text.read_lines(spark, adjacency) if adjacency else adjacency_lines(spark, data_dir)
    people_lines = text.read_lines(spark, userdata) if userdata else profile_lines(spark, data_dir)
    people = profiles.dedupe_profiles(text.read_profiles(people_lines, on_error="drop"))
    listing = text.adjacency_line_lists(lists, on_error="drop").select("user_id")
    users = listing.unionByName(people.select("user_id")).distinct()
    work_dir(spark)
    summary = _youngest_friend_summaries(text.adjacency_edges(lists, on_error="drop"), people, as_of)
    summaries = (users.join(summary, "user_id", "left")
                 .select("user_id", "min_friend_age", text.format_line("user_summary").alias("line")).checkpoint())
    text.write_lines(summaries.select("line"), path)
    return summaries


def youngest_friend_ranking_job(spark: SparkSession, data_dir: str, as_of: str | dt.date = REPORT_DATE,
                                k: int = TOP_K, output: str | None = None) -> DataFrame:
    """The ``k`` users whose youngest friend is oldest, from the text inputs, as ranked summary lines.

    The lines carry no user id, so the ranking itself is checkpointed (at
    most ``k`` rows) and returned with the line written for each row.
    """
    path = output or new_folder(spark, "youngest_friend_ranking")
    summary = _youngest_friend_summaries(text_edges(spark, data_dir), text_profiles(spark, data_dir), as_of)
    work_dir(spark)
    ranked = (ranking.top_k(summary, [F.desc("min_friend_age"), F.asc("user_id")], k)
              .withColumn("line", text.format_line("ranked_summary"))
              .checkpoint(eager=True))
    text.write_results(ranked.orderBy("rank"), path, "ranked_summary", single_file=True)
    return ranked
