"""Current friend lists from streamed listings and removals, stopped and resumed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from friendgraph.plans import reports, reports_sql, streams
from tests.conftest import assert_same_rows, rows_of_spark, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_single_files(spark, scale):
    assert_same_rows(streams.current_friends_stream(spark, scale_dir(scale)), reports_sql.CURRENT_FRIENDS_SQL,
                     scale_dir(scale))


def test_resumed_with_removals_before_their_listings(spark, scratch_dir):
    whole, inbox, root = scale_dir("sf0.001"), f"{scratch_dir}/inbox", f"{scratch_dir}/table"
    links, removals = (spark.read.parquet(f"{whole}/{n}.parquet") for n in ("friend_links", "friend_removals"))
    early = F.col("linked_at") < "2023-06-01"
    removals.write.parquet(f"{inbox}/friend_removals.parquet")
    links.where(~early).write.parquet(f"{inbox}/friend_links.parquet")
    streams.current_friends_stream(spark, inbox, root)
    links.where(early).write.mode("append").parquet(f"{inbox}/friend_links.parquet")
    removals.limit(20).write.mode("append").parquet(f"{inbox}/friend_removals.parquet")  # these rows come again
    found = streams.current_friends_stream(spark, inbox, root)
    still_listed = reports.friendship_periods(spark, whole).where("listed_until IS NULL")
    expected = still_listed.groupBy("user_id").agg(F.array_sort(F.collect_list("friend_id")).alias("friends"))
    assert rows_of_spark(found) == rows_of_spark(expected)
