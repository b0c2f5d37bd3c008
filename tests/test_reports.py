"""Reports over the link log and profile store, checked against independent SQL."""

from __future__ import annotations

import pytest

from friendgraph.plans import reports, reports_sql
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    ("build_adjacency", reports.build_adjacency, reports_sql.BUILD_ADJACENCY_SQL),
    ("friend_pairs", reports.friend_pairs, reports_sql.FRIEND_PAIRS_SQL),
    ("pair_friend_lists", reports.pair_friend_lists, reports_sql.PAIR_FRIEND_LISTS_SQL),
    ("one_sided_pairs", reports.one_sided_pairs, reports_sql.ONE_SIDED_PAIRS_SQL),
    ("degree_distribution", reports.degree_distribution, reports_sql.DEGREE_DISTRIBUTION_SQL),
    ("reciprocity_by_channel", reports.reciprocity_by_channel, reports_sql.RECIPROCITY_BY_CHANNEL_SQL),
    ("friendship_periods", reports.friendship_periods, reports_sql.FRIENDSHIP_PERIODS_SQL),
    ("shared_friend_periods", reports.shared_friend_periods, reports_sql.SHARED_FRIEND_PERIODS_SQL),
    ("friendship_retention", reports.friendship_retention, reports_sql.FRIENDSHIP_RETENTION_SQL),
    ("state_connectedness", reports.state_connectedness, reports_sql.STATE_CONNECTEDNESS_SQL),
    ("mutual_friends", reports.mutual_friends, reports_sql.MUTUAL_FRIENDS_SQL),
    ("mutual_friend_counts", reports.mutual_friend_counts, reports_sql.MUTUAL_FRIEND_COUNTS_SQL),
    ("top_mutual_pairs", reports.top_mutual_pairs, reports_sql.TOP_MUTUAL_PAIRS_SQL),
    ("friend_suggestions", reports.friend_suggestions, reports_sql.FRIEND_SUGGESTIONS_SQL),
    ("order_pairs", reports.order_pairs, reports_sql.ORDER_PAIRS_SQL),
    ("triangle_count", reports.triangle_count, reports_sql.TRIANGLE_COUNT_SQL),
    ("pair_mutual_friends", reports.pair_mutual_friends, reports_sql.PAIR_MUTUAL_FRIENDS_SQL),
    ("mutual_friend_lookup", reports.mutual_friend_lookup, reports_sql.MUTUAL_FRIEND_LOOKUP_SQL),
    ("collect_labels", reports.collect_labels, reports_sql.COLLECT_LABELS_SQL),
    ("mutual_friend_profiles", reports.mutual_friend_profiles, reports_sql.MUTUAL_FRIEND_PROFILES_SQL),
    ("mutual_friend_profiles_requests", reports.mutual_friend_profiles_requests,
     reports_sql.MUTUAL_FRIEND_PROFILES_REQUESTS_SQL),
    ("current_profiles", reports.current_profiles, reports_sql.CURRENT_PROFILES_SQL),
    ("project_profiles", reports.project_profiles, reports_sql.PROJECT_PROFILES_SQL),
    ("user_ages", reports.user_ages, reports_sql.USER_AGES_SQL),
    ("friend_ages", reports.friend_ages, reports_sql.FRIEND_AGES_SQL),
    ("min_friend_age", reports.min_friend_age, reports_sql.MIN_FRIEND_AGE_SQL),
    ("users_with_friends", reports.users_with_friends, reports_sql.USERS_WITH_FRIENDS_SQL),
    ("top_users_by_youngest_friend", reports.top_users_by_youngest_friend,
     reports_sql.TOP_USERS_BY_YOUNGEST_FRIEND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, report, sql):
    data_dir = scale_dir(scale)
    assert_same_rows(report(spark, data_dir), sql, data_dir)
