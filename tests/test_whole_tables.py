"""Jobs over tables of several files, and repeated runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from friendgraph import schemas
from friendgraph.plans import reports, streams
from friendgraph.sources import tables
from tests.conftest import rows_of_spark, scale_dir


@pytest.mark.parametrize("stream, batch, name", [
    (streams.adjacency_upsert_stream, reports.build_adjacency, "friend_links"),
    (streams.current_profiles_stream, reports.current_profiles, "members"),
    (streams.mutual_counts_stream, reports.mutual_friend_counts, "friend_links"),
])
def test_streams_read_every_file_of_a_table(spark, scratch_dir, stream, batch, name):
    rows = tables.load_table(spark, scale_dir("sf0.001"), name)
    rows.repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    got = stream(spark, scratch_dir)
    assert rows_of_spark(got) == rows_of_spark(batch(spark, scratch_dir).select(got.columns))


def test_a_second_run_returns_the_new_rows(spark, scratch_dir):
    output = os.path.join(scratch_dir, "adjacency")
    first = reports.build_adjacency(spark, scale_dir("sf0.001"), output).count()
    second = reports.build_adjacency(spark, scale_dir("sf0.01"), output).count()
    assert second == reports.build_adjacency(spark, scale_dir("sf0.01")).count() > first


def test_an_older_profile_version_changes_nothing(spark, scratch_dir):
    def version(day: int, city: str):
        fields = dict.fromkeys(schemas.MEMBERS.fieldNames()) | {
            "user_id": 1, "city": city, "updated_at": dt.datetime(2024, 1, day)}
        return spark.createDataFrame([tuple(fields.values())], schemas.MEMBERS)

    root = os.path.join(scratch_dir, "profiles")
    for day, city, kept in ((2, "Avon", "Avon"), (1, "Bath", "Avon"), (3, "Cork", "Cork")):
        got = reports.merge_current_profiles(spark, version(day, city), root)
        assert [r.city for r in got.collect()] == [kept]


def test_ages_read_only_the_columns_they_need(spark):
    plan = reports.user_ages(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,birth_date:date,updated_at:timestamp>" in plan
