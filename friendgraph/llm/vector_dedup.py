"""Find near-duplicate embeddings through codes of randomly rotated vectors.

A vector is turned by random rotations and reduced to the signs of its
components, with one correction factor: the code's inner product with the
vector itself.  Stretches of the code serve as keys that near vectors are
likely to share; their number follows from the recall asked for.  Within a key,
a code's product with another vector, divided by the factor, estimates their
cosine without bias.  Only pairs whose confidence bound reaches the threshold
are computed exactly, in double precision.

A key that many vectors share is split into parts, and every two parts meet in
a task of their own.  Tasks return counts and a link to one representative per
group, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.components import connected_components
from friendgraph.llm.spread import read_table, settled

THRESHOLD, RECALL = 0.95, 0.998
#: Rows of one part of a key, and vectors per key aimed at.
PART_ROWS, KEY_ROWS = 2048, 256
#: Standard deviations of the estimate's error within which a pair is computed exactly.
CONFIDENCE = 5.0


class RotatedCodes:
    """Rotations and keys for ``rows`` vectors of ``size`` components."""

    def __init__(self, size: int, rows: int, threshold: float = THRESHOLD, recall: float = RECALL, seed: int = 7):
        self.size, self.threshold = size, threshold
        same_sign = 1 - math.acos(threshold) / math.pi
        self.bits = min(30, max(4, round(math.log2(max(rows, 1) / KEY_ROWS))))
        self.tables = math.ceil(math.log(1 - recall) / math.log(1 - same_sign**self.bits))
        rng = np.random.default_rng(seed)
        turns = -(-self.bits * self.tables // size)
        self.rotations = np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(turns)])

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One whole number per vector and table."""
        signs = (unit @ self.rotations)[:, :self.bits * self.tables] > 0
        return signs.reshape(len(unit), self.tables, self.bits) @ (1 << np.arange(self.bits))

    def close(self, unit: np.ndarray, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ``rows`` with all vectors whose cosine may reach the threshold."""
        turned = unit @ self.rotations
        code = np.where(turned[rows] > 0, 1.0, -1.0)
        factor = np.abs(turned[rows]).sum(axis=1, keepdims=True)
        estimate = code @ turned.T / factor
        turns = self.rotations.shape[1] / self.size
        fit = factor / turns / math.sqrt(self.size)  # cosine of vector and code
        error = np.sqrt((1 - self.threshold**2) * (1 - fit**2) / (max(1, self.size - 1) * turns)) / fit
        return np.nonzero(estimate >= self.threshold - CONFIDENCE * error)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype("f8")
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Per ``vec_id``: ``n_links``, ``component_id`` and ``kept`` under cosine >= ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers of the
    same length in every row; other columns are ignored.  Each pair at the
    threshold is found with probability ``recall``, nearer ones more surely; no
    pair below it is linked.  Null or zero vectors and those with null or
    non-finite components link with nothing.  Rows that repeat a ``vec_id`` are
    one vector; a null ``vec_id`` stays alone.  An empty table gives an empty
    result.
    """
    x = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & (F.size(x) > 0) & F.exists(x, lambda v: v != 0)
              & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    every = settled(vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    rows = every.where(F.coalesce(usable, F.lit(False)))
    size, n = rows.agg(F.max(F.size(x)), F.count(F.lit(1))).first()
    codes = RotatedCodes(size or 1, n, threshold, recall)

    def add_keys(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(keys=list(codes.keys(unit_rows(batch["embedding"]))))

    kind = vectors.select("embedding").schema[0].dataType.simpleString()
    keyed = settled(rows.mapInPandas(add_keys, f"vec_id long, embedding {kind}, keys array<long>"))
    spread = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    large = settled(spread.groupBy("table", "key").count().where(F.col("count") > PART_ROWS)
                    .select("table", "key", F.ceil(F.col("count") / (PART_ROWS // 2)).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("vec_id"), parts).cast("int")
    met = (spread.join(large, ["table", "key"], "left").withColumns({"parts": parts, "part": own})
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        unit, keys = unit_rows(rows["embedding"]), np.stack(rows["keys"])
        part, table = rows["part"].to_numpy(), int(rows["table"][0])
        across = rows["low"][0] != rows["high"][0]
        links = [np.zeros((2, 0), "i8")]
        for start in range(0, len(rows), 64):
            a, b = codes.close(unit, slice(start, start + 64))
            a = a + start
            fresh = (a < b) & ((part[a] != part[b]) if across else True)
            a, b = a[fresh], b[fresh]
            # A pair belongs to the first table in which it shares a key.
            first = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
            a, b = a[first], b[first]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            links.append(np.stack([a[near], b[near]]))
        a, b = np.hstack(links)
        ids, n_links = rows["vec_id"].to_numpy(), np.bincount(np.concatenate([a, b]), minlength=len(rows))
        found = pd.DataFrame({"vec_id": ids, "n_links": n_links, "root": ids[smallest_linked(len(rows), a, b)]})
        return found[n_links > 0]

    links = settled(met.select("vec_id", "embedding", "keys", "table", "key", "part", "low", "high")
                    .groupBy("table", "key", "low", "high")
                    .applyInPandas(compare, "vec_id long, n_links long, root long"))
    found = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("vec_id", "root"))
    return (every.select("vec_id").join(found, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, groups and kept representatives of all embeddings of the folder."""
    return link_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
