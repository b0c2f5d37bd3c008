"""Exact top-k search by inner product, pruned block by block.

Vectors are terms with weights: each dimension is a term.  They are dealt into
shards and, within a shard, into blocks of similar vectors.  A block keeps the
largest and smallest weight of each term, so the sum over a query's terms of
the better product bounds every score in the block.  For each query the blocks
are scored in order of that bound through their rows of weights, until no
bound reaches the k-th best score so far.

Scores are sums of integer products, exact in double precision.  Queries and
shards both have a bounded size, and every shard meets every group of queries
in a task of its own, so neither side is held whole anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.llm.spread import read_table, settled

SHARD_ROWS, QUERY_ROWS, BLOCK_ROWS = 8192, 1024, 128
SCALE = 256


def block_order(rows: np.ndarray) -> np.ndarray:
    """An order that puts similar rows side by side: halves by the widest term, again and again."""
    done, left = [], [np.arange(len(rows))]
    while left:
        part = left.pop()
        if len(part) <= BLOCK_ROWS:
            done.append(part)
            continue
        values = rows[part]
        term = int(np.argmax(values.std(axis=0)))
        half = np.argsort(values[:, term], kind="stable")
        left += [part[half[:len(part) // 2]], part[half[len(part) // 2:]]]
    return np.concatenate(done) if done else np.arange(0)


class Shard:
    """Blocks of vectors that answer one query at a time."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = block_order(rows)
        self.ids, self.rows = ids[order], rows[order]
        self.starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.high = np.maximum.reduceat(self.rows, self.starts)
        self.low = np.minimum.reduceat(self.rows, self.starts)
        self.first_id = np.minimum.reduceat(self.ids, self.starts)

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` scores and their ids, ties to the smaller id, without the query itself."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        order = np.argsort(-bounds, kind="stable")
        best, ids = np.zeros(0), np.zeros(0, "i8")
        at, step = 0, 4
        while at < len(order):
            blocks = order[at:at + step]
            if len(best) == k:
                # A block can still matter by a better score, or by the same score and a smaller id.
                alive = (bounds[blocks] > best[-1]) | ((bounds[blocks] == best[-1]) & (self.first_id[blocks] < ids[-1]))
                if bounds[blocks[0]] < best[-1]:
                    break
                blocks = blocks[alive]
            at, step = at + step, step * 2
            if not len(blocks):
                continue
            rows = (self.starts[blocks][:, None] + np.arange(BLOCK_ROWS)).ravel()
            rows = rows[(rows < len(self.ids))]
            rows = rows[self.ids[rows] != own_id]
            best = np.concatenate([best, self.rows[rows] @ query])
            ids = np.concatenate([ids, self.ids[rows]])
            keep = np.lexsort((ids, -best))[:k]
            best, ids = best[keep], ids[keep]
        return best, ids


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row that ``is_query`` picks, its ``k`` highest inner products with all other rows.

    ``vectors`` has ``vec_id`` and ``terms``, an array of whole numbers of the
    same length in every row, below 2**20 or so.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; fewer ranks where there are
    fewer other rows, ties to the smaller ``vec_id``.  Rows that repeat a
    ``vec_id`` are one vector; rows with a null id or null terms take no part.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = settled(vectors.where("vec_id is not null and terms is not null")
                   .groupBy("vec_id").agg(F.min("terms").alias("terms"), F.max(is_query).alias("is_query")))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    queries = rows.where("is_query")
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, shards)]
    stored = rows.select("vec_id", "terms", shard.cast("int").alias("shard"), every[0].alias("group"))
    asked = queries.select("vec_id", "terms", group.cast("int").alias("group"), every[1].alias("shard"))

    def answer(index: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(asks):
            held = Shard(index["vec_id"].to_numpy(), np.stack(index["terms"]).astype("f8"))
            for query_id, terms in zip(asks["vec_id"], asks["terms"], strict=True):
                scores, ids = held.top(np.asarray(terms, "f8"), query_id, k)
                found += [(query_id, i, int(s)) for i, s in zip(ids, scores, strict=True)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = (stored.groupBy("shard", "group").cogroup(asked.groupBy("shard", "group"))
            .applyInPandas(answer, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_terms(embedding: str = "embedding") -> Column:
    """The vector's components times 256, rounded down; null if it or a component is null or not finite."""
    scaled = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    odd = F.exists(F.col(embedding), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, scaled)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_terms().alias("terms"))
    return search(vectors, F.col("vec_id") % 50 == 0)
