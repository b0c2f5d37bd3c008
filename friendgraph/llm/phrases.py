"""Find word pairs and longer phrases that occur together far more often than their parts alone would.

Words that occur often enough are ranked by frequency, so a pair of words is a
cell of a square table whose first rows and columns hold most of the text.  Tasks
cut the table into tiles.  A tile with many pairs is counted by direct address
(``numpy.bincount`` over its cells); the pairs of all other tiles are sorted and
their runs counted.  Frequent pairs are ranked in turn, and a phrase of three
words is a pair of a ranked pair and a word, and so on.

Tasks hold the ``WORDS`` most frequent words and ``PHRASES`` most frequent phrases
of each length, which bounds their memory.  In a corpus with more frequent
phrases than that, the rest is counted as well: by word ids where only the
phrase's beginning is not ranked, and as text where one of its words is not.  The result is
the same.  Counts are combined in every task before a shuffle by phrase, so
neither a common phrase nor a language with most of the text meets in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.llm.spread import in_written_order, read_table, settled, written
from friendgraph.operators.skew import split_lookup_join

#: Most words, and most phrases of one length, that tasks know by rank.
WORDS, PHRASES = 1 << 19, 1 << 21
#: Side of a tile, and the pairs from which one is counted by direct address.
TILE, DENSE = 1024, 1 << 16
#: Words of text that are counted together, and texts in a table of counts before it is passed on.
BLOCK, TEXTS = 1 << 20, 1 << 18
#: Marks that end a piece of text become line ends, tabs become spaces, A-Z lower case.
PIECE_BYTES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
#: In place of a word's rank: the word has none, or a piece ends here.
UNRANKED, END = -1, -2

Ranked = tuple[np.ndarray, np.ndarray, bool]


def _pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of each piece of a text."""
    for piece in (text or "").encode().translate(PIECE_BYTES).split(b"\n"):
        words = piece.split()
        if words:
            yield words


def _counts_batch(counts: Counter) -> pa.RecordBatch:
    langs, texts = zip(*counts, strict=True) if counts else ((), ())
    return pa.record_batch([pa.array(langs, pa.string()), pa.array([t.decode() for t in texts], pa.string()),
                            pa.array(counts.values(), pa.int64())], names=["lang", "phrase", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n``: occurrences of every single word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for words in _pieces(text.as_py()):
                    counts.update([(lang, word) for word in words])
                if len(counts) > TEXTS:
                    yield _counts_batch(counts)
                    counts.clear()
        yield _counts_batch(counts)

    return (docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def count_keys(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ranks ``(left, right)`` and how often each occurs."""
    across = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * across + right // TILE
    found = []
    loads = np.bincount(tile)
    for dense in np.flatnonzero(loads >= DENSE):
        at = tile == dense
        row, column = dense // across * TILE, dense % across * TILE
        cells = np.bincount((left[at] - row) * TILE + right[at] - column)
        held = np.flatnonzero(cells)
        found.append((held // TILE + row, held % TILE + column, cells[held]))
    sparse = loads[tile] < DENSE
    keys, counts = np.unique(left[sparse] << 32 | right[sparse], return_counts=True)
    found.append((keys >> 32, keys & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _rank_of(keys: np.ndarray, ranked: Ranked) -> np.ndarray:
    """The rank of each key in a sorted list of keys; ``UNRANKED`` where it is missing."""
    known, ranks, _ = ranked
    if not len(known):
        return np.full(len(keys), UNRANKED)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, ranks[at], UNRANKED)


def _count_ranked(words: np.ndarray, size: int, shorter: list[Ranked]) -> Iterator[np.ndarray]:
    """Rows of ``size`` word ranks and a count, for the phrases of a stretch of text whose words all have ranks.

    ``shorter`` holds the ranked phrases of 2, 3... words up to one less than ``size``.
    """
    n = len(words) - size + 1
    if n <= 0:
        return
    whole = np.ones(n, bool)
    for i in range(size):
        whole &= words[i:n + i] >= 0
    start = np.flatnonzero(whole)
    head = words[start]
    for i, ranked in enumerate(shorter, 1):
        rank = _rank_of(head << 32 | words[start + i], ranked)
        if not ranked[2]:  # the beginning may be frequent without having a rank
            loose = start[rank < 0]
            rows, counts = np.unique(np.stack([words[loose + j] for j in range(size)], 1), axis=0, return_counts=True)
            yield np.column_stack([rows, counts])
        start, head = start[rank >= 0], rank[rank >= 0]
    left, right, counts = count_keys(head, words[start + size - 1])
    columns = [right]
    for known, ranks, _ in reversed(shorter):  # back from the beginning's rank to its words
        key = np.zeros(int(ranks.max(initial=0)) + 1, np.int64)
        key[ranks] = known
        columns.append(key[left] & 0xFFFFFFFF)
        left = key[left] >> 32
    yield np.column_stack([left, *reversed(columns), counts])


def _count_texts(words: list[bytes], ranks: np.ndarray, langs: list[str], size: int) -> Counter:
    """Counts of the phrases that hold a word without a rank, as text."""
    counts: Counter = Counter()
    n = len(words) - size + 1
    if n > 0:
        views = np.stack([ranks[i:n + i] for i in range(size)])
        for at in np.flatnonzero((views != END).all(0) & (views == UNRANKED).any(0)):
            counts[langs[at], b" ".join(words[at:at + size])] += 1
    return counts


def _blocks(batches: Iterator[pa.RecordBatch], ranks: dict[str, dict[bytes, int]], with_words: bool):
    """Stretches of about ``BLOCK`` words: ranks with an ``END`` after each piece, and if asked the words and languages."""
    found, words, langs = [], [], []
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rank = ranks.get(lang, {}).get
            for piece in _pieces(text.as_py()):
                found.extend([rank(word, UNRANKED) for word in piece])
                found.append(END)
                if with_words:
                    words += [*piece, b""]
                    langs += [lang] * (len(piece) + 1)
                if len(found) > BLOCK:
                    yield np.array(found, np.int64), words, langs
                    found, words, langs = [], [], []
    yield np.array(found, np.int64), words, langs


def most_frequent(counts: DataFrame, key: list[str], most: int) -> tuple[pa.Table, bool]:
    """The ``most`` rows with the highest ``n``, most frequent first, and whether these are all rows."""
    ranked = in_written_order(written(counts.orderBy(F.desc("n"), *key)), "rank")
    table = ranked.where(F.col("rank") < most).select("rank", *key).toArrow().sort_by("rank")
    return table, ranked.count() <= most


def count_phrases(docs: DataFrame, max_words: int, min_count: int, most_words: int = WORDS,
                  most_phrases: int = PHRASES) -> DataFrame:
    """``lang, phrase, size, n``: words and phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    The rows of words hold rare ones as well.
    """
    spark = docs.sparkSession
    words = settled(count_words(docs))
    table, all_words = most_frequent(words.where(F.col("n") >= min_count), ["lang", "phrase"], most_words)
    names = table["phrase"].combine_chunks(), table["lang"].combine_chunks()
    by_lang: dict[str, dict[bytes, int]] = {}
    for rank, (lang, word) in enumerate(zip(names[1].to_pylist(), names[0].to_pylist(), strict=True)):
        by_lang.setdefault(lang, {})[word.encode()] = rank
    ranks, named = spark.sparkContext.broadcast(by_lang), spark.sparkContext.broadcast(names)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, langs = named.value
        for batch in batches:
            parts = [texts.take(column).to_pylist() for column in batch.columns[:-1]]
            phrases = pa.array([" ".join(p) for p in zip(*parts, strict=True)], pa.string())
            yield pa.record_batch([langs.take(batch.column(0)), phrases, batch.columns[-1]], names=["lang", "phrase", "n"])

    found = words.select("lang", "phrase", F.lit(1).alias("size"), "n")
    shorter: list[Ranked] = []
    for size in range(2, max_words + 1):
        held = spark.sparkContext.broadcast(shorter)

        def by_rank(batches, size=size, held=held) -> Iterator[pa.RecordBatch]:
            for block, _, _ in _blocks(batches, ranks.value, False):
                for rows in _count_ranked(block, size, held.value):
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in rows.T], names=[*columns, "n"])

        def by_text(batches, size=size) -> Iterator[pa.RecordBatch]:
            for block, texts, langs in _blocks(batches, ranks.value, True):
                yield _counts_batch(_count_texts(texts, block, langs, size))

        columns = [f"w{i}" for i in range(size)]
        schema = ", ".join(f"{c} long" for c in [*columns, "n"])
        frequent = settled(docs.select("lang", "text").mapInArrow(by_rank, schema).groupBy(*columns)
                           .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        phrases = frequent.mapInArrow(name, "lang string, phrase string, n long")
        if not all_words:
            phrases = phrases.unionByName(
                docs.select("lang", "text").mapInArrow(by_text, "lang string, phrase string, n long")
                .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        found = found.unionByName(phrases.withColumn("size", F.lit(size)))
        if size < max_words:
            table, complete = most_frequent(frequent, columns, most_phrases)
            parts = [table[c].to_numpy() for c in columns]
            head = parts[0]
            for ranked, part in zip(shorter, parts[1:], strict=False):
                head = _rank_of(head << 32 | part, ranked)
            at = np.flatnonzero(head >= 0)
            keys = head[at] << 32 | parts[-1][at]
            order = np.argsort(keys)
            shorter = [*shorter, (keys[order], at[order], complete and len(at) == len(head))]
    return settled(found)


def score_phrases(counts: DataFrame, min_count: int = 10, cover_percent: int = 50) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases in ``counts`` that stand for themselves.

    A phrase is cut after each of its words, and the cut with the lowest
    ``1000000 * a * a / (l * r)`` counts, where ``a``, ``l`` and ``r`` are the
    occurrences of the phrase and of its two parts.  A phrase goes if a longer one
    that contains it has ``cover_percent`` of its occurrences or more.  ``n`` is
    the number of words of the language.
    """
    phrases = counts.where((F.col("size") > 1) & (F.col("n") >= min_count))
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").cast("long").alias("total"))
    word = F.split("phrase", " ")

    inner = phrases.where("size > 2").select("lang", "size", "n", word.alias("words"))
    inner = (inner.select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("take"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("take") + 1)).alias("first"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("first"), F.col("take")), " ").alias("phrase"))
             .agg(F.max("n").alias("longer")))
    own = (phrases.join(inner, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("n"))))

    cuts = (own.select("lang", "phrase", F.col("n").alias("a"), word.alias("words"),
                       F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right")))
    for part, count in (("left", "l"), ("right", "r")):
        lookup = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
        cuts = split_lookup_join(cuts, lookup, ["lang", part])
    # Decimals of 38 digits: the products are exact for counts of up to 15 digits.
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumns({"__up": F.lit(1_000_000).cast("decimal(7,0)") * (a * a), "__down": left * right})
    cut = F.struct(F.expr("__up DIV __down").alias("score"), "k", "l", "r")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"))
    return (split_lookup_join(lowest, totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, cover_percent: int = 50, best: int = 2000,
                 **tables: int) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  A null
    ``lang`` is ``und``, and a null or empty text has no words.  Phrases do not cross ``.,;:!?`` or line ends; A-Z count as a-z.
    Repeated rows count as texts of their own.  Equal scores are ranked by
    occurrences, then by the phrase's bytes.  An empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    scored = score_phrases(count_phrases(docs, max_words, min_count, **tables), min_count, cover_percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words of each language of the folder's documents."""
    return collocations(read_table(spark, data_dir, "documents"))
