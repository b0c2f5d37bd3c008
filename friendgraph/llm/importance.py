"""Draw the documents that look most like a target set, by the word runs they hold.

Every run of up to ``max_words`` words is a feature, and features fall into
buckets by their CRC-32.  A bucket that is commoner in the target than in the
corpus has a positive gain.  A document's weight is the mean gain of its
features, and Gumbel noise on top turns the highest scores into a random draw in
proportion to the weights (importance resampling; Xie et al., 2023).

Texts are scanned once for all their features.  A batch is normalised to words
with one space before each, and the CRC-32 of everything up to each word's end
is kept.  With A before B, crc(AB) is crc(B) xor crc(A) shifted by the length of
B, so any run's CRC follows from the two prefixes at its ends, whatever its
length.  The shift is a product with a power of x over GF(2), done for all runs
of a batch together.

A task sends one count per bucket to the shuffle.  Only the gains, one number per
bucket, reach the driver and go back to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.spread import in_written_order, read_table, settled, written

#: Bytes that part words, as spaces, and A-Z in lower case: words are made of 0-9, a-z and non-ASCII characters.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: The CRC-32 polynomial with its lowest power in the highest bit.
POLYNOMIAL = 0xEDB88320
#: Characters that are scanned together.
SCAN_CHARS = 2_000_000


def _times_x(crc: np.ndarray, steps: int) -> np.ndarray:
    for _ in range(steps):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return crc


def _tables(images: np.ndarray) -> np.ndarray:
    """Four tables of 256 entries that apply the linear map whose images of the 32 bits are given."""
    values, tables = np.arange(256, dtype=np.uint32), np.zeros((4, 256), np.uint32)
    for bit in range(32):
        tables[bit // 8] ^= np.where(values >> (bit % 8) & 1, images[bit], np.uint32(0))
    return tables


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24])


def shift_tables(powers: int = 32) -> list[np.ndarray]:
    """Table ``k`` shifts a CRC past 2**k bytes."""
    images = _times_x(np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32)), 8)
    tables = []
    for _ in range(powers):
        tables.append(_tables(images))
        images = _apply(tables[-1], images)
    return tables


SHIFTS = shift_tables()


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as its prefix adds it to the CRC of a text that goes on for ``lengths`` bytes."""
    crc = crc.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        crc[at] = _apply(SHIFTS[k], crc[at])
    return crc


def run_crcs(texts: list[str], max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; then, for every run of up to ``max_words`` words of one text, its text's index and CRC-32."""
    words = [text.encode().translate(WORD_BYTES).split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    stream = [b" " + word for found in words for word in found]
    ends = np.fromiter(accumulate(stream, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(stream) + 1)
    at = np.cumsum(np.fromiter(map(len, stream), np.int64, len(stream)))  # where each word ends
    text_of = np.repeat(np.arange(len(texts)), counts)
    # The prefix that ends with the space before each word: one more byte than the prefix before it.
    space = np.uint32(crc32(b" "))
    starts = _apply(SHIFTS[0], ends[:-1]) ^ space
    first = np.concatenate(([0], at[:-1])) + 1
    owners, crcs = [], []
    for n in range(1, max_words + 1):
        last = np.arange(n - 1, len(stream))
        begin = last - (n - 1)
        inside = text_of[begin] == text_of[last]
        begin, last = begin[inside], last[inside]
        owners.append(text_of[begin])
        crcs.append(ends[last + 1] ^ shifted(starts[begin], at[last] - first[begin]))
    return counts, np.concatenate(owners), np.concatenate(crcs)


def _scans(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``SCAN_CHARS`` characters; a null text is empty."""
    found, size = [], 0
    for text in texts:
        found.append(text.as_py() or "")
        size += len(found[-1])
        if size > SCAN_CHARS:
            yield found
            found, size = [], 0
    if found:
        yield found


def bucket_counts(docs: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """``bucket, n``: how many features of all texts fall into each bucket that has any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _scans(batch.column(0)):
                total += np.bincount(run_crcs(texts, max_words)[2] % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(total[held])], names=["bucket", "n"])

    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, max_words: int, buckets: int, scale: int) -> np.ndarray:
    """Per bucket, ``scale`` times the log of how much commoner it is in ``target`` than in ``docs``, rounded down.

    Every bucket counts one feature more than it holds, so an empty one has a gain too.
    """
    def collected(table: DataFrame) -> list[int]:
        held = {r.bucket: r.n for r in bucket_counts(table, max_words, buckets).collect()}  # one row per bucket
        return [held.get(b, 0) for b in range(buckets)]

    corpus, wanted = collected(docs), collected(target)
    s_all, t_all = sum(corpus) + buckets, sum(wanted) + buckets
    return np.array([math.floor(scale * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus, wanted, strict=True)], np.int64)


def _weigher(gains: np.ndarray, max_words: int):
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for scan in _scans(texts):
            words, owner, crcs = run_crcs(scan, max_words)
            features = np.bincount(owner, minlength=len(scan))
            total = np.zeros(len(scan), np.int64)
            np.add.at(total, owner, gains[crcs % len(gains)])
            parts.append((words, features, total // np.maximum(features, 1)))
        columns = [np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in range(3)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(seed: int, key: Column, scale: int) -> Column:
    """``scale`` times a draw from the Gumbel distribution, rounded down, that depends on ``seed`` and ``key`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-scale * F.log(-F.log(uniform))).cast("long")


def score_documents(docs: DataFrame, target: DataFrame, max_words: int = 2, buckets: int = 10_000, seed: int = 2024,
                    scale: int = 1000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score`` (long).

    Both tables have a ``text``; ``docs`` also has a ``doc_id``.  Words are runs
    of digits, non-ASCII characters and letters, A-Z in lower case.  A feature
    counts each time it occurs.  A null or empty text, or one without words, has
    no features and weight 0.  An empty target or corpus gives gains too, since
    every bucket counts one feature more.  The noise depends on ``doc_id``, so
    rows that repeat one share it, as do rows without one.  Other columns pass
    through; columns with the four names are replaced.
    """
    gains = bucket_gains(docs, target, max_words, buckets, scale)
    found = docs.drop("n_words", "n_features", "weight", "score").withColumn("__found", _weigher(gains, max_words)("text"))
    return (found.select("*", "__found.*").drop("__found")
            .withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"), scale)))


def rank_draw(scored: DataFrame, percent: int = 10, min_words: int = 20) -> DataFrame:
    """``scored`` with ``rank`` (long): 1, 2, 3... for the documents that are drawn, null for the others.

    Drawn are the ``percent`` of the documents of at least ``min_words`` words
    with the highest ``score``, ties going to the smaller ``doc_id``.  All given
    columns are sorted by score, so select only those that are needed.  The
    sorted rows are written in order and numbered by file and place in it; no
    task ever sees more than its share.
    """
    scored = settled(scored.drop("rank").withColumns({"__long": F.col("n_words") >= min_words,
                                                      "__given": F.monotonically_increasing_id()}))
    drawn = scored.where("__long").count() * percent // 100
    in_order = written(scored.orderBy(F.desc("__long"), F.desc("score"), "doc_id", "__given"))
    return (in_written_order(in_order, "__place")
            .withColumn("rank", F.when(F.col("__long") & (F.col("__place") < drawn), F.col("__place") + 1))
            .drop("__long", "__given", "__place"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, **scoring) -> DataFrame:
    """The drawn documents with all their columns, their scores and their rank; see the two functions above."""
    return rank_draw(score_documents(docs, target, **scoring), percent, min_words).where("rank is not null")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts by single words, and its rank in a draw of a tenth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, data_dir, "benchmark"), max_words=1)
    return (rank_draw(scored.select("doc_id", "n_words", "n_features", "weight", "score"))
            .select("doc_id", "n_features", "weight", "score", "rank"))
