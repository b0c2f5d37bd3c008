"""Score documents with a two-token language model of the whole corpus.

Stupid backoff: a token after another one scores the share of the pair among
all pairs with that first token; where the pair is too rare to be in the count
table, it scores ``BACKOFF`` times the token's own share of the corpus.

Each text is tokenized once, into a table that all later steps read.  Single
tokens are as many as the tokenizer's vocabulary, so their counts go to every
task.  Pairs are dealt into parts by hash, counted there, and their scores sent
back to the run of documents they came from, as one row per run and part.
Pairs of the most frequent tokens, which a large share of all documents hold,
would make single parts large.  They are counted before any shuffle, in a
table of fixed size, and scored where the document is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.packing import WordEncoder, encoded, read_definition
from friendgraph.llm.spread import read_table, written

BACKOFF, MIN_COUNT = 0.4, 2
#: Tokens whose pairs are counted before the shuffle, and documents read to pick them.  The choice affects speed only.
FREQUENT, SAMPLE_DOCS = 512, 200
#: Tokens of the corpus per part of the pairs, and the fewest parts.
PART_TOKENS, MIN_PARTS = 8_000_000, 32
#: Tokens and documents of a run, which are worked on together.  Documents are numbered in two bytes.
RUN_TOKENS, RUN_DOCS = 1_000_000, 1 << 16


def _narrow(size: int) -> tuple[str, str]:
    """Types that hold any of ``size`` tokens, and any pair of them."""
    return ("<u2", "<u4") if size <= 1 << 16 else ("<u4", "<u8")


def _tokenized(docs: DataFrame, definition: str, kind: str) -> DataFrame:
    """``doc_id`` and the text's tokens as numbers of type ``kind``, written as a table."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(shared.value)
        for batch in batches:
            for ids, texts in encoded(batch, encode):
                tokens = [np.frombuffer(x, "<u4").astype(kind).tobytes() for x in texts]
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(tokens, pa.binary())], names=["doc_id", "tokens"])

    return written(docs.mapInArrow(tokenize, "doc_id long, tokens binary"))


def _runs(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Some documents at a time: their ids, their numbers of tokens, and all their tokens."""
    for batch in batches:
        ids, held = batch.column(0), batch.column(1)
        lengths = pc.binary_length(held).to_numpy(zero_copy_only=False).astype("i8") // np.dtype(kind).itemsize
        total, start = np.cumsum(lengths), 0
        while start < len(ids):
            end = int(np.searchsorted(total, total[start] - lengths[start] + RUN_TOKENS, "right"))
            n = min(max(1, end - start), RUN_DOCS)
            tokens = np.frombuffer(b"".join(held.slice(start, n).to_pylist()), kind).astype("i8")
            yield ids.slice(start, n), lengths[start:start + n], tokens
            start += n


def _pairs(lengths: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document (by place) of each token, and whether a token of the same document precedes it."""
    doc = np.repeat(np.arange(len(lengths)), lengths)
    follows = np.zeros(len(tokens), bool)
    follows[1:] = doc[1:] == doc[:-1]
    return doc, follows


def _frequent_tokens(tokenized: DataFrame, size: int) -> np.ndarray:
    """For each token its place among the ``FREQUENT`` most frequent ones of a few documents, or -1."""
    rows = tokenized.select("tokens").limit(SAMPLE_DOCS).collect()
    counts = np.bincount(np.frombuffer(b"".join(r[0] for r in rows), _narrow(size)[0]), minlength=size)
    place = np.full(size, -1)
    place[np.argsort(-counts, kind="stable")[:FREQUENT]] = np.arange(min(FREQUENT, size))
    return place


def _corpus_counts(tokenized: DataFrame, place: np.ndarray) -> np.ndarray:
    """Counts of all tokens, then of all pairs of frequent ones."""
    size, shared = len(place), tokenized.sparkSession.sparkContext.broadcast(place)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value
        total = np.zeros(size + FREQUENT * FREQUENT, "i8")
        for _, lengths, tokens in _runs(batches, _narrow(size)[0]):
            total[:size] += np.bincount(tokens, minlength=size)
            _, follows = _pairs(lengths, tokens)
            second = np.flatnonzero(follows)
            a, b = place[tokens[second - 1]], place[tokens[second]]
            both = (a >= 0) & (b >= 0)
            total[size:] += np.bincount(a[both] * FREQUENT + b[both], minlength=FREQUENT * FREQUENT)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["at", "count"])

    rows = tokenized.mapInArrow(count, "at long, count long").groupBy("at").agg(F.sum("count"))
    found = rows.toPandas().to_numpy("i8")  # at most the vocabulary and FREQUENT**2 rows
    total = np.zeros(size + FREQUENT * FREQUENT, "i8")
    total[found[:, 0]] = found[:, 1]
    return total


def _partial_scores(tokenized: DataFrame, size: int, min_count: int) -> DataFrame:
    """Scores to be added up by ``run``: for some of its documents, by place, the scores of one part of the pairs.

    One row of each run has the documents' ids and numbers of tokens as well.
    """
    place = _frequent_tokens(tokenized, size)
    totals = _corpus_counts(tokenized, place)
    parts = max(MIN_PARTS, -(-int(totals[:size].sum()) // PART_TOKENS))
    shared = tokenized.sparkSession.sparkContext.broadcast((place, totals))
    token_kind, pair_kind = _narrow(size)

    def pair_scores(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> np.ndarray:
        single = shared.value[1][:size]
        backed_off = BACKOFF * single[second] / single.sum()
        return np.log(np.where(count >= min_count, count / single[first], backed_off))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of pairs still to be counted, by part; one more of each run brings the scores so far."""
        place, totals = shared.value
        single, frequent = totals[:size], totals[size:]
        first_run = TaskContext.get().partitionId() << 32
        for turn, (ids, lengths, tokens) in enumerate(_runs(batches, token_kind)):
            doc, follows = _pairs(lengths, tokens)
            score = np.bincount(doc[~follows], np.log(single[tokens[~follows]] / single.sum()), len(ids))
            second = np.flatnonzero(follows)
            doc, first, second = doc[second], tokens[second - 1], tokens[second]
            a, b = place[first], place[second]
            both = (a >= 0) & (b >= 0)
            known = pair_scores(first[both], second[both], frequent[a[both] * FREQUENT + b[both]])
            score += np.bincount(doc[both], known, len(ids))
            key, doc = first[~both] * size + second[~both], doc[~both].astype("<u2")
            part = (key * 0x9E3779B1 >> 16) % parts
            order = np.argsort(part, kind="stable")
            edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
            every = np.arange(len(ids), dtype="<u2")
            rows = [(turn % parts, ids.to_pylist(), lengths, b"", every.tobytes(), score.tobytes())]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                block = order[start:end]
                rows.append((int(part[block[0]]), None, None, key[block].astype(pair_kind).tobytes(),
                             doc[block].tobytes(), None))
            kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.record_batch([pa.array(np.full(len(rows), first_run + turn)), *columns],
                                  names=["run", "part", "ids", "lengths", "pairs", "docs", "scores"])

    def count_pairs(part: pa.Table) -> pa.Table:
        """Count a part's pairs over all documents, and sum their scores by run and document."""
        pairs = np.concatenate([np.frombuffer(x, pair_kind) for x in part["pairs"].to_pylist()])
        keys, at, count = np.unique(pairs, return_inverse=True, return_counts=True)
        value = pair_scores((keys // size).astype("i8"), (keys % size).astype("i8"), count)
        found, start = [], 0
        for docs, scores in zip(part["docs"].to_pylist(), part["scores"].to_pylist(), strict=True):
            if scores is None:
                doc = np.frombuffer(docs, "<u2")
                held = np.unique(doc)
                docs, scores = held.tobytes(), np.bincount(doc, value[at[start:start + len(doc)]])[held].tobytes()
                start += len(doc)
            found.append((docs, scores))
        docs, scores = (pa.array(x, pa.binary()) for x in zip(*found, strict=True))
        return pa.table({"run": part["run"], "ids": part["ids"], "lengths": part["lengths"], "docs": docs, "scores": scores})

    exploded = tokenized.mapInArrow(explode, "run long, part int, ids array<long>, lengths array<long>, "
                                             "pairs binary, docs binary, scores binary")
    return exploded.groupBy("part").applyInArrow(
        count_pairs, "run long, ids array<long>, lengths array<long>, docs binary, scores binary")


def _sum_run(run: pa.Table) -> pa.Table:
    """Each document of a run with all its scores."""
    head = run.filter(pc.is_valid(run["ids"]))
    ids, lengths = (head[c].combine_chunks().flatten() for c in ("ids", "lengths"))
    docs, scores = (b"".join(run[c].to_pylist()) for c in ("docs", "scores"))
    total = np.bincount(np.frombuffer(docs, "<u2"), np.frombuffer(scores, "<f8"), len(ids))
    return pa.table({"doc_id": ids, "n_tokens": lengths, "log_score": total})


def score_documents(docs: DataFrame, definition: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Per ``doc_id``: ``n_tokens``, ``log_score`` (natural, summed) and ``mean_log_score``.

    ``definition`` is the JSON text of a byte-level tokenizer.  All of ``docs``
    is the corpus; pairs that occur fewer than ``min_count`` times in it are
    not in the count table.  A document's first token scores its share of the
    corpus.  A null or empty text has no tokens, score 0 and a null mean.
    Rows that repeat a ``doc_id`` are scored together, each adding to the
    counts; so are rows without one.  Other columns are ignored; an empty
    table gives an empty result.
    """
    size = WordEncoder(definition).tokenizer.get_vocab_size()
    tokenized = _tokenized(docs.select(F.col("doc_id").cast("long"), "text"), definition, _narrow(size)[0])
    sums = (_partial_scores(tokenized, size, min_count).groupBy("run")
            .applyInArrow(_sum_run, "doc_id long, n_tokens long, log_score double")
            .groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("log_score").alias("log_score")))
    return sums.withColumn("mean_log_score", F.when(F.col("n_tokens") > 0, F.col("log_score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How well each document of the folder fits the language of all of them."""
    return score_documents(read_table(spark, data_dir, "documents"), read_definition(tokenizer_dir))
