"""DataFrame operators of the friendship graph."""

from friendgraph.operators.chains import connection_distance
from friendgraph.operators.cores import core_numbers
from friendgraph.operators.duplicates import similar_accounts
from friendgraph.operators.graph import (
    adjacency_from_edges,
    build_adjacency,
    edges_from_adjacency,
    edges_from_links,
    friend_pairs,
    one_sided_pairs,
    degree_distribution,
    out_degrees,
    pair_degrees,
    pair_friend_lists,
    pair_listings,
    reciprocity_by_channel,
)
from friendgraph.operators.history import friendship_periods, shared_friend_periods
from friendgraph.operators.influence import influence_scores
from friendgraph.operators.labels import (
    answer_pair_requests,
    collect_labels,
    label_friends,
    mutual_friend_lookup,
    mutual_friend_profiles,
)
from friendgraph.operators.mutual import (
    approx_mutual_counts,
    mutual_friend_counts,
    mutual_friends,
    pair_mutual_friends,
    shared_friends,
    triangle_count,
)
from friendgraph.operators.profiles import (
    current_profiles,
    dedupe_profiles,
    friend_ages,
    latest_per_key,
    min_friend_age,
    project_profiles,
    user_ages,
    users_with_friends,
)
from friendgraph.operators.ranking import positions_by_text, top_k
from friendgraph.operators.suggestions import friend_suggestions

__all__ = [
    "adjacency_from_edges", "answer_pair_requests", "approx_mutual_counts", "build_adjacency",
    "collect_labels", "current_profiles", "dedupe_profiles", "edges_from_adjacency", "edges_from_links",
    "friend_ages", "friend_pairs", "friendship_periods", "influence_scores", "label_friends", "latest_per_key", "min_friend_age",
    "mutual_friend_counts", "mutual_friend_lookup", "mutual_friend_profiles", "mutual_friends",
    "degree_distribution", "one_sided_pairs", "out_degrees", "pair_degrees", "pair_friend_lists", "pair_listings", "reciprocity_by_channel",
    "pair_mutual_friends", "positions_by_text", "project_profiles", "shared_friends", "top_k",
    "triangle_count", "user_ages", "users_with_friends",
    "connection_distance", "core_numbers", "friend_suggestions", "shared_friend_periods", "similar_accounts",
]
