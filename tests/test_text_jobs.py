"""Text readers, text jobs and saved-result chains, checked against independent SQL."""

from __future__ import annotations

import os

import pytest

from friendgraph.plans import chains, text_jobs
from friendgraph.plans import text_jobs_sql as sql
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    ("valid_adjacency_records", text_jobs.valid_adjacency_records, sql.VALID_ADJACENCY_RECORDS_SQL),
    ("valid_profile_records", text_jobs.valid_profile_records, sql.VALID_PROFILE_RECORDS_SQL),
    ("read_adjacency", text_jobs.read_adjacency, sql.READ_ADJACENCY_SQL),
    ("adjacency_import_job", text_jobs.adjacency_import_job, sql.ADJACENCY_IMPORT_JOB_SQL),
    ("rejected_adjacency_lines", text_jobs.rejected_adjacency_lines, sql.REJECTED_ADJACENCY_LINES_SQL),
    ("friend_edges", text_jobs.friend_edges, sql.FRIEND_EDGES_SQL),
    ("read_profiles", text_jobs.read_profiles, sql.READ_PROFILES_SQL),
    ("rejected_profile_lines", text_jobs.rejected_profile_lines, sql.REJECTED_PROFILE_LINES_SQL),
    ("dedupe_profiles", text_jobs.dedupe_profiles, sql.DEDUPE_PROFILES_SQL),
    ("profile_import_job", text_jobs.profile_import_job, sql.PROFILE_IMPORT_JOB_SQL),
    ("mutual_friends_job", text_jobs.mutual_friends_job, sql.MUTUAL_FRIENDS_JOB_SQL),
    ("top_mutual_pairs_job", text_jobs.top_mutual_pairs_job, sql.TOP_MUTUAL_PAIRS_JOB_SQL),
    ("mutual_friend_profiles_job", text_jobs.mutual_friend_profiles_job, sql.MUTUAL_FRIEND_PROFILES_JOB_SQL),
    ("youngest_friend_ranking_job", text_jobs.youngest_friend_ranking_job, sql.YOUNGEST_FRIEND_RANKING_JOB_SQL),
    ("text_inputs_export_job", text_jobs.text_inputs_export_job, sql.TEXT_INPUTS_EXPORT_JOB_SQL),
    ("write_results", text_jobs.write_results, sql.WRITE_RESULTS_SQL),
    ("read_results", chains.read_results, sql.READ_RESULTS_SQL),
    ("rank_saved_counts", chains.rank_saved_counts, sql.RANK_SAVED_COUNTS_SQL),
    ("rank_saved_summaries", chains.rank_saved_summaries, sql.RANK_SAVED_SUMMARIES_SQL),
    ("label_saved_pairs", chains.label_saved_pairs, sql.LABEL_SAVED_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, query):
    data_dir = scale_dir(scale)
    assert_same_rows(job(spark, data_dir), query, data_dir)


def _deliver_text(folder: str) -> None:
    """A made-up delivery of text files: 1, 2 and 3 all know each other, and 4 knows only 1."""
    files = {"adjacency_lines/a.txt": "1\t2,3,4\n2\t1,3\n", "adjacency_lines/b.txt": "3\t1,2\n4\t1\n5\t\n6\t1\nbad line\n",
             "profile_lines/p.txt": "".join(
                 f"{i},{name},Test,{i} Sample Street,Town,State{i},00000,XX,user{i},1/1/{year}\n"
                 for i, name, year in [(1, "Ada", 1980), (2, "Bo", 1990), (3, "Cy", 2000), (4, "Di", 1970)])}
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write(content)


def test_jobs_run_on_text_files(spark, scratch_dir):
    _deliver_text(scratch_dir)
    lines = text_jobs.mutual_friends_job(spark, scratch_dir).orderBy("position").collect()
    assert [r.line for r in lines] == ["1,2\t3", "1,3\t2", "1,4\t", "1,6\t", "2,3\t1"]
    top = text_jobs.top_mutual_pairs_job(spark, scratch_dir, k=2).orderBy("rank").collect()
    assert [r.line for r in top] == ["1,2\t1", "1,3\t1"]
    labelled = text_jobs.mutual_friend_profiles_job(spark, scratch_dir, 2, 1).collect()
    assert [r.line for r in labelled] == ["1,2\t[Cy:State3]"]
    oldest = text_jobs.youngest_friend_ranking_job(spark, scratch_dir, "2025-02-28", k=2).orderBy("rank").collect()
    assert [(r.user_id, r.min_friend_age) for r in oldest] == [(4, 45), (3, 35)]


def test_saved_summaries_can_be_ranked(spark, scratch_dir):
    _deliver_text(scratch_dir)
    saved = os.path.join(scratch_dir, "summaries")
    rows = text_jobs.user_summaries_job(spark, scratch_dir, "2025-02-28", output=saved).orderBy("user_id").collect()
    assert [(r.user_id, r.min_friend_age) for r in rows] == [(1, 25), (2, 25), (3, 35), (4, 45), (6, None)]
    assert [rows[0].line, rows[-1].line] == ["1\tAda,1 Sample Street,Town,State1,25.0", "6\t"]
    assert sorted(r.value for r in spark.read.text(saved).collect()) == [r.line for r in rows]
    ranked = chains.rank_saved_summaries(spark, scratch_dir, k=3, saved=saved).orderBy("rank").collect()
    assert [r.line for r in ranked] == ["\tDi,4 Sample Street,Town,State4,45.0", "\tCy,3 Sample Street,Town,State3,35.0",
                                        "\tAda,1 Sample Street,Town,State1,25.0"]


def test_summaries_take_two_folders(spark, scratch_dir):
    _deliver_text(scratch_dir)
    rows = text_jobs.user_summaries_job(spark, as_of="2025-02-28", adjacency=f"{scratch_dir}/adjacency_lines",
                                        userdata=f"{scratch_dir}/profile_lines").collect()
    assert sorted((r.user_id, r.min_friend_age) for r in rows if r.min_friend_age) == [(1, 25), (2, 25), (3, 35), (4, 45)]


def test_saved_pairs_by_hand(spark, scratch_dir):
    """Made-up saved lines: tied counts, a line that lost its tab, a pair saved twice and an id without a profile."""
    _deliver_text(scratch_dir)
    saved = [("pair_count", "2,3\t5"), ("pair_count", "1,9\t5"), ("pair_count", "1,2\t7"), ("pair_count", "4,5"),
             ("pair_count", "1,3\t0"), ("pair_list", "1,2\t4,3"), ("pair_list", "1,2\t3,99"), ("pair_list", "1,3\t"),
             ("pair_list", "2,3\t99"), ("user_summary", "1\tAda,x,y,z,25.0")]
    spark.createDataFrame(saved, "layout string, line string").write.parquet(f"{scratch_dir}/saved_results.parquet")
    ranked = chains.rank_saved_counts(spark, scratch_dir, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in ranked] == [(1, 1, 2, 7, "1,2\t7"), (2, 1, 9, 5, "1,9\t5"), (3, 2, 3, 5, "2,3\t5")]
    labelled = chains.label_saved_pairs(spark, scratch_dir).collect()
    assert [(r.user_a, r.user_b, r.labels) for r in labelled] == [(1, 2, ["Cy:State3", "Di:State4"])]
