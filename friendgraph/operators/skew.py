"""Joins whose key can be hot.

A hub account listed by a third of all members makes its id the key of a
third of the rows in every lookup by friend: its age, its label, its degree.
Adaptive execution splits such a key over many tasks, but only when both sides
of the join come straight from a shuffle.  A lookup table that was grouped or
made distinct by the same key does not: Spark joins it where the grouping left
it.  :func:`split_lookup_join` adds a hash of the key to the join, which makes
Spark shuffle the lookup side once more.  That side is the smaller one, and
every hot key can then be split, however many there are.  A small lookup table
is broadcast as in any other join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = "_spread"


def split_lookup_join(big: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """``big.join(lookup, key, how)`` with hot keys of ``big`` left to adaptive execution to split.

    Rows and columns are those of the ordinary join; a null key matches nothing.  One byte of the hash is
    enough, as it only adds a key; a whole hash would be a large part of what is shuffled.
    """
    keys = [key] if isinstance(key, str) else key
    spread = F.pmod(F.xxhash64(*keys), F.lit(128)).cast("byte")
    return (big.withColumn(SPREAD, spread)
            .join(lookup.withColumn(SPREAD, spread), [*keys, SPREAD], how)
            .drop(SPREAD))
