"""How far apart two users are in the friendship graph, and through whom.

The most connected users, the landmarks, are on many of the shortest chains, and to
follow their friends for every pair would cost more with each member and each pair.
So the steps from every landmark to all users are counted once, for all pairs together.
They give each pair its shortest chain through a landmark.

What is left to find are shorter chains without landmarks.  Every pair is searched from
both ends at once.  In each round a pair's search goes one step further from the end
where that means fewer friends to follow, so a hub at one end is met and never
expanded.  All pairs advance together, one join with the friendships a round, until each
has met in the middle, run out of friends, or can no longer beat its landmarks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.operators.graph import empty_ids, friend_pairs, out_degrees
from friendgraph.operators.rounds import FriendLists, stored_lists
from friendgraph.operators.skew import split_lookup_join
from friendgraph.session import work_dir

PAIR = ["low", "high"]
# At most so many users (bits of a long) are landmarks, and only those with more friends than this.
LANDMARKS, MANY_FRIENDS = 32, 100


def _marks(bits: str) -> Column:
    """One row per landmark whose bit is set."""
    return F.explode(F.expr(f"filter(sequence(0, {LANDMARKS - 1}), i -> (shiftright({bits}, i) & 1) = 1)")).alias("mark")


def _steps_from(landmarks: list[int], lists: FriendLists, skip: list[int]) -> list[DataFrame]:
    """For each number of steps, from 0: ``user_id, new``, the landmarks (as bits) that are so far from the user."""
    spark = lists.spark
    state = spark.createDataFrame([(user, 1 << i, 0) for i, user in enumerate(landmarks)], "user_id long, new long, seen long")
    levels = []
    while not (level := state.where("new != 0").select("user_id", "new")).isEmpty():
        levels.append(level)
        told = (lists.join(level.where(~F.col("user_id").isin(skip)))
                .select(F.col("friend_id").alias("user_id"), "new", F.lit(0).cast("long").alias("seen")))
        known = state.select("user_id", F.lit(0).cast("long").alias("new"), F.expr("seen | new").alias("seen"))
        state = (told.union(known).groupBy("user_id").agg(F.bit_or("new").alias("new"), F.bit_or("seen").alias("seen"))
                 .select("user_id", F.expr("new & ~seen").alias("new"), "seen").checkpoint())
    return levels


def _through_landmarks(pairs: DataFrame, levels: list[DataFrame], skip: list[int]) -> DataFrame:
    """``pairs`` with the ``bound``, the steps of the shortest chain through a landmark, and that landmark's ``mark``.

    ``low_far`` and ``high_far`` are the landmark's steps from both users.  All are null if there is none.  Pairs of which a landmark reaches one user only have no chain and are left out.
    """
    ends = pairs.select(F.explode(F.array(*PAIR)).alias("user_id")).distinct()
    far = reduce(DataFrame.union, [level.withColumn("steps", F.lit(i)) for i, level in enumerate(levels)])
    steps = F.array(*[F.min(F.when(F.col("new").bitwiseAND(F.lit(1 << i)) != 0, F.col("steps"))) for i in range(LANDMARKS)])
    far = far.join(ends, "user_id").groupBy("user_id").agg(steps.alias("steps")).checkpoint()
    for end in PAIR:
        pairs = split_lookup_join(pairs, far.select(F.col("user_id").alias(end), F.col("steps").alias(f"{end}_steps")), end, "left")
    none = F.array_repeat(F.lit(None).cast("int"), LANDMARKS)
    both = [F.coalesce(f"{end}_steps", none) for end in PAIR]
    apart = F.exists(F.zip_with(*both, lambda x, y: x.isNull() != y.isNull()), lambda x: x)
    # A skipped user can be the end of chains in parts of the graph that are not connected otherwise.
    joins_parts = F.col("low").isin(skip) | F.col("high").isin(skip)
    return (pairs.where(~apart | joins_parts).withColumn("sums", F.zip_with(*both, lambda x, y: x + y))
            .withColumn("bound", F.array_min("sums"))
            .withColumn("at", F.array_position("sums", F.col("bound")).cast("int"))
            .select(*PAIR, "bound", (F.col("at") - 1).alias("mark"),
                    *[F.element_at(f"{end}_steps", F.col("at")).alias(f"{end}_far") for end in PAIR]))


def _walk(legs: DataFrame, landmarks: list[int], levels: list[DataFrame], lists: FriendLists, skip: list[int]) -> DataFrame:
    """``end, mark, path``: a shortest path from each user ``end`` to the landmark ``mark``, which is ``steps`` away."""
    walks = legs.select("end", "mark", "steps", F.col("end").alias("user_id"), F.array("end").alias("path")).checkpoint()
    for steps in range(walks.agg(F.max("steps")).first()[0] or 0, 1, -1):
        here = walks.where(F.col("steps") == steps)
        wanted = here.groupBy("user_id").agg(F.bit_or(F.expr("shiftleft(1L, mark)")).alias("wanted"))
        near = lists.join(wanted).select(F.col("user_id").alias("from"), F.col("friend_id").alias("user_id"), "wanted")
        closer = (near.where(~F.col("user_id").isin(skip)).join(levels[steps - 1], "user_id")
                  .select(F.col("from").alias("user_id"), F.col("user_id").alias("next"), F.expr("new & wanted").alias("both"))
                  .where("both != 0").select("user_id", "next", _marks("both"))
                  .groupBy("user_id", "mark").agg(F.min("next").alias("next")))
        moved = here.join(closer, ["user_id", "mark"]).select(
            "end", "mark", (F.col("steps") - 1).alias("steps"), F.col("next").alias("user_id"),
            F.concat("path", F.array("next")).alias("path"))
        walks = walks.where(F.col("steps") != steps).unionByName(moved).checkpoint()
    last = F.element_at(F.array(*[F.lit(user).cast("long") for user in landmarks]), F.col("mark") + 1)
    return walks.select("end", "mark", F.when(F.col("steps") == 0, F.col("path")).otherwise(F.concat("path", F.array(last)))
                        .alias("path"))


def _meeting(pairs: DataFrame, degrees: DataFrame, lists: FriendLists, closed: list[int]) -> DataFrame:
    """``low, high, chain``: a shortest chain of each pair, if it has fewer steps than ``bound`` and none by way of ``closed``."""
    path = "struct<size: int, ids: array<bigint>>"
    nothing, size = F.lit(None).cast(path), F.lit(1)

    def first(end: str) -> list[Column]:
        own = F.struct(size.alias("size"), F.array(end).alias("ids")).cast(path)
        return [F.col(end).alias("user_id")] + [(own if end == side else nothing).alias(f"{side}_path") for side in PAIR]

    counts = [F.lit(0).alias("low_steps"), F.lit(0).alias("high_steps")]
    ends = pairs.select(*PAIR, "bound", *counts, *first("low")).union(pairs.select(*PAIR, "bound", *counts, *first("high")))
    reached = split_lookup_join(ends, degrees, "user_id")
    of_pair, pair = Window.partitionBy(*PAIR), [*PAIR, "bound", "low_steps", "high_steps"]
    # The friends of the users last reached from each end.
    ahead = [F.sum(F.when(F.col(f"{end}_path.size") == F.col(f"{end}_steps") + 1, F.col("degree"))).over(of_pair) for end in PAIR]
    both = F.col("low_path").isNotNull() & F.col("high_path").isNotNull()
    found = []
    while True:
        seen = (reached.select("*", ahead[0].alias("low_ahead"), ahead[1].alias("high_ahead"), both.alias("meets"),
                               F.max(both).over(of_pair).alias("done"))
                .where("meets OR (NOT done AND low_ahead > 0 AND high_ahead > 0"
                       " AND (bound IS NULL OR low_steps + high_steps + 1 < bound))")
                .withColumn("from_low", F.col("low_ahead") <= F.col("high_ahead")).drop("low_ahead", "high_ahead").checkpoint())
        if seen.isEmpty():
            break
        back = F.reverse("high_path.ids")
        chain = F.concat("low_path.ids", F.slice(back, F.lit(2), F.size(back)))
        found.append(seen.where("meets").groupBy(*PAIR).agg(F.min(F.struct(F.size(chain), chain.alias("chain"))).alias("best"))
                     .select(*PAIR, "best.chain"))
        moved = [(F.col(f"{end}_steps") + F.when(F.col("from_low") == (end == "low"), 1).otherwise(0)).alias(f"{end}_steps")
                 for end in PAIR]
        going = seen.where("NOT done").select(*PAIR, "bound", *moved, "user_id", "low_path", "high_path", "degree", "from_low")
        so_far = F.when(F.col("from_low"), F.col("low_path")).otherwise(F.col("high_path"))
        target = F.when(F.col("from_low"), F.col("high")).otherwise(F.col("low"))
        outermost = going.select(*pair, "user_id", "from_low", so_far.alias("path")).where(
            F.col("path.size") == F.when(F.col("from_low"), F.col("low_steps")).otherwise(F.col("high_steps")))
        longer = F.struct((F.col("path.size") + 1).alias("size"), F.concat("path.ids", F.array("friend_id")).alias("ids")).cast(path)
        steps = (lists.join(outermost).where(~F.col("friend_id").isin(closed) | (F.col("friend_id") == target))
                 .select(*pair, F.col("friend_id").alias("user_id"), F.when(F.col("from_low"), longer).alias("low_path"),
                         F.when(~F.col("from_low"), longer).alias("high_path"), F.col("friend_degree").alias("degree")))
        reached = (going.drop("from_low").unionByName(steps).repartition(*PAIR).groupBy(*pair, "user_id")
                   .agg(F.min("low_path").alias("low_path"), F.min("high_path").alias("high_path"), F.max("degree").alias("degree")))
    return reduce(DataFrame.union, found, pairs.select(*PAIR, empty_ids().alias("chain")).limit(0))


def shortest_chains(pairs: DataFrame, edges: DataFrame, skip: list[int]) -> DataFrame:
    """``low, high, chain``: a shortest chain for each of the distinct ``pairs`` (``low`` < ``high``) that has one.

    Which users are landmarks affects speed only.
    """
    work_dir(edges.sparkSession)
    known = friend_pairs(edges).checkpoint()
    friends = known.toDF("user_id", "friend_id").union(known.select("user_b", "user_a"))
    degrees = out_degrees(friends).checkpoint()
    reach = degrees.select(F.col("user_id").alias("friend_id"), F.col("degree").alias("friend_degree"))
    hubs = degrees.where((F.col("degree") > MANY_FRIENDS) & ~F.col("user_id").isin(skip))
    landmarks = [row.user_id for row in hubs.orderBy(F.desc("degree"), "user_id").limit(LANDMARKS).collect()]
    with stored_lists(split_lookup_join(friends, reach, "friend_id")) as lists:
        if not landmarks:
            return _meeting(pairs.withColumn("bound", F.lit(None).cast("int")), degrees, lists, skip).checkpoint()
        levels = _steps_from(landmarks, lists, skip)
        bounded = _through_landmarks(pairs, levels, skip).checkpoint()
        at_landmark = F.col("low").isin(landmarks) | F.col("high").isin(landmarks)
        shorter = _meeting(bounded.where(~at_landmark), degrees, lists, [*skip, *landmarks]).checkpoint()
        through = bounded.where("bound IS NOT NULL").join(shorter, PAIR, "left_anti").checkpoint()
        legs = [through.select(F.col(end).alias("end"), "mark", F.col(f"{end}_far").alias("steps")) for end in PAIR]
        paths = _walk(legs[0].union(legs[1]).distinct(), landmarks, levels, lists, skip)
        for end in PAIR:
            through = through.join(paths.select(F.col("end").alias(end), "mark", F.col("path").alias(f"{end}_path")), [end, "mark"])
        back = F.reverse("high_path")
        chain = F.concat("low_path", F.slice(back, F.lit(2), F.size(back)))
        return shorter.union(through.select(*PAIR, chain.alias("chain"))).checkpoint()


def connection_distance(requests: DataFrame, edges: DataFrame, skip: list[int] | None = None) -> DataFrame:
    """The distance between the users of each request, and a shortest chain of friends from ``user_a`` to ``user_b``.

    Columns: ``request_id, user_a, user_b, distance, chain``.  Two users are one step
    apart if either lists the other.  Users in ``skip`` can only be ends of a chain.
    The distance is 0 between a user and themself, and null, with an empty chain, if
    there is no chain or no ``user_b``.
    """
    low, high = F.least("user_a", "user_b"), F.greatest("user_a", "user_b")
    asked = requests.select("request_id", "user_a", "user_b", low.alias("low"), high.alias("high"))
    pairs = asked.where(F.col("user_a") != F.col("user_b")).select(*PAIR).distinct()
    chain = (F.when(F.col("user_a") == F.col("user_b"), F.array("user_a"))
             .when(F.col("user_a") == F.col("low"), F.col("chain")).otherwise(F.reverse("chain")))
    return (asked.join(shortest_chains(pairs, edges, skip or []), PAIR, "left")
            .select("request_id", "user_a", "user_b", F.coalesce(chain, empty_ids()).alias("chain"))
            .withColumn("distance", F.when(F.size("chain") > 0, F.size("chain") - 1))
            .select("request_id", "user_a", "user_b", "distance", "chain"))
