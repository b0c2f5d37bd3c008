"""Declared schemas of the inputs and typed tables.

Nothing is inferred: raw text is read with :data:`TEXT_LINES` and parsed by
explicit expressions, and typed tables are checked against these schemas.
"""

from pyspark.sql import types as T

# One row per raw text line, with its position in the delivery.
TEXT_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Friend link log: user_id lists friend_id.
FRIEND_LINKS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("friend_id", T.LongType(), True),
    T.StructField("linked_at", T.TimestampType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
    T.StructField("channel", T.StringType(), True),
])

# Log of friends taken off a list: user_id removes friend_id.
FRIEND_REMOVALS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("friend_id", T.LongType(), True),
    T.StructField("removed_at", T.TimestampType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

# Latest listing and removal of a friend on a user's list; either may be missing.
FRIEND_CHANGES = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("friend_id", T.LongType(), False),
    T.StructField("linked_at", T.TimestampType(), True),
    T.StructField("removed_at", T.TimestampType(), True),
])

# The ten positional fields of a profile line, by name.
PROFILE_FIELDS = ["user_id", "first_name", "field_2", "address", "city", "state",
                  "field_6", "field_7", "field_8", "birth_date"]

PROFILE = T.StructType(
    [T.StructField("user_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in PROFILE_FIELDS[1:-1]]
    + [T.StructField("birth_date", T.DateType(), True)]
)

# Profile store with change history: one row per profile version.
MEMBERS = T.StructType(list(PROFILE.fields) + [T.StructField("updated_at", T.TimestampType(), False)])

ADJACENCY = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("friends", T.ArrayType(T.LongType(), False), False),
])

EDGES = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("friend_id", T.LongType(), False),
])

PAIR_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("user_a", T.LongType(), False),
    T.StructField("user_b", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), False),
])

SAVED_RESULTS = T.StructType([
    T.StructField("layout", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

# Parsed saved results; columns a layout does not use are null.
RESULTS = T.StructType([
    T.StructField("layout", T.StringType(), False),
    T.StructField("user_a", T.LongType(), True),
    T.StructField("user_b", T.LongType(), True),
    T.StructField("mutual_friends", T.ArrayType(T.LongType(), True), True),
    T.StructField("mutual_count", T.LongType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("first_name", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("min_friend_age", T.IntegerType(), True),
])

# Who a user lists and is listed by, each since which batch of a stream.
TIES = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("other_id", T.LongType(), False),
    T.StructField("lists_since", T.LongType(), True),
    T.StructField("listed_since", T.LongType(), True),
])

MUTUAL_COUNTS = T.StructType([
    T.StructField("user_a", T.LongType(), False),
    T.StructField("user_b", T.LongType(), False),
    T.StructField("mutual_count", T.LongType(), False),
])

# Tables that streams keep up to date, with the key by which they are stored.
STORED = {
    "adjacency": (ADJACENCY, "user_id"),
    "changes": (FRIEND_CHANGES, "user_id"),
    "friends": (ADJACENCY, "user_id"),
    "profiles": (MEMBERS, "user_id"),
    "ties": (TIES, "user_id"),
    "counts": (MUTUAL_COUNTS, "user_a"),
}
