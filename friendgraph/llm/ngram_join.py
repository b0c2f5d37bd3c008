"""Find documents that share most of their word sequences.

A document is the set of its distinct five-word shingles; two documents are
linked when their sets' Jaccard similarity reaches the threshold.  All sets are
put in one order, rarest shingles first.  Two similar sets must then share a
shingle within the first quarter of their shingles (the prefix), so only prefixes are
joined.  Lengths, positions of the shared shingle and the sizes of small
sections of each set rule out nearly all other pairs; the rest are compared text
by text, once per pair.

Documents with equal sets are one node.  A shingle that many near copies share
would give a pair for every two of them, so each shingle first links its
documents to one of them; only documents that are not connected after that
are paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.components import connected_components
from friendgraph.llm.spread import read_table, settled, written

WORDS, PERCENT = 5, 75
#: Classes in which shingles are counted to order them by rarity.
CLASSES = 1 << 16
#: Most 64-bit words of the filter for documents whose text is needed.
FILTER_WORDS = 1 << 18
#: Fewest sections of the range of hashes in which a set's shingles are counted; large sets have one per 2 to 4 shingles.
SECTIONS = 128
#: Characters of text a task works on at a time.
_STRETCH = 1 << 18

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 63, WORDS, dtype="u8") * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype="u8")
_VALUE[65:91] = _VALUE[97:123]  # A-Z count as a-z


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its hash."""
    starts, hashes, at = [np.zeros(0, "i8")], [np.zeros(0, "u8")], 0
    while at < len(data):
        end = at + _STRETCH
        if end < len(data):  # up to the next space, so that no word is cut
            gap = _SPACE[data[end:]]
            end += int(gap.argmax()) if gap.any() else len(gap)
        part = data[at:end]
        space = _SPACE[part]
        edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
        first, length = edges[::2], edges[1::2] - edges[::2]
        if len(first):
            offset = np.cumsum(length) - length
            place = np.arange(offset[-1] + length[-1]) - np.repeat(offset, length)
            powers = np.cumprod(np.full(int(length.max()), _BASE))
            hashes.append(_scramble(np.add.reduceat(_VALUE[part[~space]] * powers[place], offset)))
            starts.append(first + at)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; fewer than five words are one shingle."""
    raw = [t.encode() for t in texts]
    starts, words = _word_hashes(np.frombuffer(b" ".join(raw), "u1"))
    ends = np.cumsum([len(r) + 1 for r in raw])
    last = np.searchsorted(starts, ends)
    n = max(0, len(words) - WORDS + 1)
    runs = _scramble(sum((words[k:k + n] * _FACTORS[k] for k in range(WORDS)), np.zeros(n, "u8")))
    at = 0
    for end in last:
        if end - at >= WORDS:
            yield np.unique(runs[at:end - WORDS + 1])
        else:
            few = words[at:end]
            yield _scramble((few * _FACTORS[:len(few)]).sum(keepdims=True) + np.uint64(len(few))) if len(few) else few
        at = end


def set_id(shingles: np.ndarray) -> int:
    """One number per distinct set."""
    return int(_scramble(shingles + _BASE).sum(dtype="u8").astype("i8"))


def section_sizes(shingles: np.ndarray) -> bytes:
    """Shingles in each of equal sections of the range of hashes, up to 255."""
    bits = max(SECTIONS.bit_length() - 1, (len(shingles) // 4).bit_length())
    places = (shingles >> np.uint64(64 - bits)).astype("i8")
    return np.minimum(np.bincount(places, minlength=1 << bits), 255).astype("u1").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Shingles, at least, that only one of two sets holds, by their :func:`section_sizes`."""
    own, other = np.frombuffer(a, "u1").astype("i8"), np.frombuffer(b, "u1").astype("i8")
    n = min(len(own), len(other))
    own, other = (x if len(x) == n else np.minimum(x.reshape(n, -1).sum(axis=1), 255) for x in (own, other))
    return int(np.abs(own - other).sum())


def _in_stretches(batch: pa.RecordBatch) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and shingle sets of a batch of (doc_id, text), some at a time."""
    ids, texts, size = [], [], 0
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        ids.append(doc)
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size > _STRETCH:
            yield ids, list(shingle_sets(texts))
            ids, texts, size = [], [], 0
    yield ids, list(shingle_sets(texts))


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document its set's size, number and section sizes; and, as extra rows, counts of shingles by class."""
    schema = "doc_id long, n long, set_id long, sizes binary, counts array<long>"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.binary(), pa.list_(pa.int64())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES, "i8")
        for batch in batches:
            rows = []
            for ids, sets in _in_stretches(batch):
                for doc, own in zip(ids, sets, strict=True):
                    node = set_id(own) if len(own) and doc is not None else None
                    rows.append((doc, len(own), node, section_sizes(own), None))
                if sets:
                    counts += np.bincount(np.concatenate(sets).astype("i8") & (CLASSES - 1), minlength=CLASSES)
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        if counts.any():
            yield pa.record_batch([pa.array([None], k) for k in kinds[:4]] + [pa.array([counts], kinds[4])], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, schema)


def _prefixes(docs: DataFrame, order: np.ndarray, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as a similar set can't all be without."""
    shared = docs.sparkSession.sparkContext.broadcast(order)  # CLASSES numbers of two bytes

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            for ids, sets in _in_stretches(batch):
                grams, nodes, sizes, places = ([np.zeros(0, "i8")] for _ in range(4))
                for doc, own in zip(ids, sets, strict=True):
                    if doc is None or not len(own):
                        continue
                    n = len(own)
                    length = n - -(-percent * n // 100) + 1
                    rare = np.argsort(order[own.astype("i8") & (CLASSES - 1)], kind="stable")[:length]
                    grams.append(own[rare].astype("i8"))
                    nodes.append(np.full(length, set_id(own)))
                    sizes.append(np.full(length, n))
                    places.append(np.arange(length))
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (grams, nodes, sizes, places)],
                                      names=["gram", "set_id", "n", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "gram long, set_id long, n long, place long")


def _least_overlap(n: Column, m: Column, percent: int) -> Column:
    """Shingles that sets of ``n`` and ``m`` must share to be linked."""
    return F.ceil(percent * (n + m) / (100 + percent))


class _Verifier:
    """Decides pairs of sets by the texts of one document each."""

    def __init__(self, docs: DataFrame, sets: DataFrame, percent: int):
        self.docs, self.percent = docs.select(F.col("doc_id").cast("long"), "text"), percent
        self.nodes = settled(sets.where("set_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("doc"), *(F.first(c).alias(c) for c in ("n", "sizes"))))

    def _needed(self, pairs: DataFrame) -> DataFrame:
        """Documents that may be in ``pairs``, by a filter of bounded size that lets none of them slip."""
        ids = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id"))
        words = FILTER_WORDS
        at = F.pmod(F.xxhash64("doc_id"), F.lit(64 * words))
        bits = np.zeros(words, "i8")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
        found = ids.groupBy(F.floor(at / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits[found["word"].to_numpy()] = found["bits"].to_numpy()
        shared = self.docs.sparkSession.sparkContext.broadcast(bits)

        @F.arrow_udf("boolean")
        def needed(at: pa.Array) -> pa.Array:
            place = at.to_numpy(zero_copy_only=False).astype("i8")
            return pa.array((shared.value[place >> 6] >> (place & 63) & 1).astype(bool))

        return self.docs.where(needed(at))  # the texts themselves stay out of Python here

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of the distinct ``pairs`` (a, b) of sets that are linked."""
        percent = self.percent
        found = pairs
        for side in "ab":
            found = found.join(self.nodes.select(
                F.col("set_id").alias(side), F.col("doc").alias(f"doc_{side}"), F.col("n").alias(f"n_{side}"),
                F.col("sizes").alias(f"sizes_{side}")), side)

        @F.arrow_udf("long")
        def apart(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(map(least_difference, a.to_pylist(), b.to_pylist()), pa.int64())

        n, m = F.col("n_a"), F.col("n_b")
        found = settled(found.where(100 * F.least(n, m) >= percent * F.greatest(n, m))
                        .where(apart("sizes_a", "sizes_b") <= n + m - 2 * _least_overlap(n, m, percent))
                        .select("a", "b", "doc_a", "doc_b"))

        @F.arrow_udf("boolean")
        def similar(a: pa.Array, b: pa.Array, text_a: pa.Array, text_b: pa.Array) -> pa.Array:
            out = []
            for x, y, s, t in zip(a.to_pylist(), b.to_pylist(), text_a, text_b, strict=True):
                own, other = shingle_sets([s.as_py() or "", t.as_py() or ""])
                both = len(np.intersect1d(own, other, assume_unique=True))
                out.append((set_id(own), set_id(other)) == (x, y)
                           and 100 * both >= percent * (len(own) + len(other) - both))
            return pa.array(out, pa.bool_())

        texts = self._needed(found)
        for side in "ab":
            found = found.join(texts.select(F.col("doc_id").alias(f"doc_{side}"), F.col("text").alias(f"text_{side}")),
                               f"doc_{side}")
        return settled(found.where(similar("a", "b", "text_a", "text_b")).select("a", "b").distinct())


def join_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable through links of at
    least ``percent`` similarity, the row's own included.  Upper-case A-Z count
    as lower case.  A text of fewer than five words is one shingle; a null
    text or one without words has none and is linked with nothing, as is a row
    without a ``doc_id``.  Rows that repeat a ``doc_id`` each keep their own
    set.  Other columns are ignored; an empty table gives an empty result.
    """
    profiles = settled(_profiles(docs))
    sets = profiles.where("counts is null").drop("counts")
    classes = profiles.where("counts is not null").select(F.posexplode("counts").alias("class", "count"))
    frequency = np.zeros(CLASSES, "i8")
    counted = classes.groupBy("class").agg(F.sum("count").alias("count")).toArrow()  # CLASSES rows at most
    frequency[counted["class"].to_numpy()] = counted["count"].to_numpy()
    order = np.empty(CLASSES, "u2")
    order[np.argsort(frequency, kind="stable")] = np.arange(CLASSES)

    prefixes = _prefixes(docs, order, percent)
    # Near copies have rare shingles of their own; the text they stem from has few before the shared one.
    shared = settled(prefixes.groupBy("gram").agg(F.min_by("set_id", "place").alias("a"), F.min("set_id").alias("low"),
                                                  F.max("set_id").alias("high"))
                     .where("low < high").select("gram", "a"))
    met = written(prefixes.join(shared, "gram").distinct())
    verifier = _Verifier(docs, sets, percent)
    first = settled(met.where("set_id != a").select("a", F.col("set_id").alias("b")).distinct())
    links = verifier.links(first)

    # What is still apart, though it shares a rare shingle.
    groups = settled(connected_components(links))
    label = F.coalesce("component", "set_id")
    labelled = (met.drop("a").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                .select("gram", "set_id", "n", "place", label.alias("label")))
    mixed = settled(labelled.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                    .where("low < high").select("gram"))
    apart = settled(labelled.join(mixed, "gram"))
    x, y = apart.alias("x"), apart.alias("y")
    n, m = F.col("x.n"), F.col("y.n")
    rest = F.least(n - F.col("x.place"), m - F.col("y.place"))
    second = (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.set_id") < F.col("y.set_id"))
                     & (F.col("x.label") != F.col("y.label"))
                     & (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (rest >= _least_overlap(n, m, percent)))
              .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
              .join(first, ["a", "b"], "left_anti"))
    groups = connected_components(groups.union(verifier.links(settled(second))))

    nodes = verifier.nodes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc", F.coalesce("component", "set_id").alias("component"))
    smallest = settled(nodes.groupBy("component").agg(F.min("doc").alias("component_id")))
    found = settled(nodes.join(smallest, "component").select("set_id", "component_id"))
    return sets.join(found, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of the folder."""
    return join_similar(read_table(spark, data_dir, "documents").select("doc_id", "text"))
