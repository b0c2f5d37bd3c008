"""Pack tokenized documents into training sequences with next to no padding.

Each document is cut into pieces of one whole window and a rest.  Only the
number of pieces of each length matters for filling windows, and there are at
most ``window`` lengths, so the plan for any number of documents is made from
that small table: take the longest length left, find the multiset of other
lengths that comes closest to filling the window (subset sums held as bits of
one integer, with the counts traced back), and use that filling as often as
the counts allow.  The pieces then find their place by their rank among the
pieces of the same length.

Documents whose order matters are packed in stretches of ``ORDERED_WINDOWS``
windows instead, each with a plan of its own, so that the sequences follow the
order of the documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.llm.spread import bucket_count, read_table, running_total, settled

WINDOW = 2048
END_ID = 1
#: Distinct words whose ids a task remembers, and the longest such word.
KNOWN_WORDS, KNOWN_CHARS = 600_000, 64
#: Windows' worth of tokens that are packed together where the order of documents is kept.
ORDERED_WINDOWS = 256
#: Characters of text a task works on at a time.
STRETCH = 2_000_000

_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The tokenizer always starts a new token at a space before a visible
    character, so each distinct word needs encoding once.  New words are
    encoded as one text, whose tokens with a leading space show where each
    word starts.  A text that holds one of the tokenizer's added tokens, such as
    ``<|endoftext|>``, is encoded whole, so that the token is found.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        for token, at in self.tokenizer.get_vocab().items():
            self.starts[at] = token.startswith(space)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w and " " not in w]
        for start in range(0, len(plain), 500):
            some = plain[start:start + 500]
            ids = self._encode([" " + " ".join(some)])[0]
            edges = (4 * np.append(np.flatnonzero(self.starts[ids]), len(ids))).tolist()
            raw = ids.tobytes()
            self.known.update(zip(some, (raw[a:b] for a, b in pairwise(edges)), strict=True))
        rest = [w for w in words if not w or " " in w]
        self.known.update(zip(rest, (x.tobytes() for x in self._encode([" " + w for w in rest])), strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = [i for i, t in enumerate(texts) if self.added.search(t)]
        split = [(_WORD_START.split if _ODD_SPACE.search(t) else lambda t: t.split(" "))(t) for t in texts]
        for i in whole:
            split[i] = [""]
        firsts = self._encode([words.pop(0) for words in split])
        if whole:
            self.tokenizer.encode_special_tokens = False
            for i, ids in zip(whole, self._encode([texts[i] for i in whole]), strict=True):
                firsts[i] = ids
            self.tokenizer.encode_special_tokens = True
        distinct = set().union(*split)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = distinct
        self._learn(list(new))
        look = self.known.__getitem__
        found = [first.tobytes() + b"".join(map(look, words)) for first, words in zip(firsts, split, strict=True)]
        for word in new:
            if len(word) > KNOWN_CHARS:
                del self.known[word]
        return found


def encoded(batch: pa.RecordBatch, encode: WordEncoder, stretch: int = STRETCH) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and token ids of a batch of (doc_id, text), about ``stretch`` characters at a time."""
    docs, texts, size = [], [], 0
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        docs.append(doc)
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size > stretch:
            yield docs, encode(texts)
            docs, texts, size = [], [], 0
    if docs:
        yield docs, encode(texts)


def token_pieces(docs: DataFrame, definition: str, window: int = WINDOW, with_ids: bool = False,
                 order: str | None = None) -> DataFrame:
    """Cut each document's ids (its text's, then ``END_ID``) into pieces of at most ``window`` ids.

    With ``order``, the pieces have that column of their document as ``place``.
    """
    # A Python worker keeps what it was sent, so its tasks share one encoder and the words that it knows.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids + ", place long" * bool(order)
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        encode = held["encoder"] = held.get("encoder") or WordEncoder(held["definition"])
        for batch in batches:
            rows: list[tuple] = []
            found = ((d, x + end) for docs, texts in encoded(batch, encode) for d, x in zip(docs, texts, strict=True))
            places = [(x,) for x in batch.column(2).to_pylist()] if order else repeat(())
            for (doc, ids), place in zip(found, places):
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    row = (doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, piece, *place) if with_ids else (*row, *place))
            kinds = [pa.int64()] * 5 + [pa.binary()] * with_ids + [pa.int64()] * bool(order)
            columns = list(zip(*rows, strict=True)) or [[] for _ in kinds]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text", *[order] * bool(order)).mapInArrow(cut, schema)


def best_filling(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``room`` from below."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        steps.append((length, reach))
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            reach |= (reach << (take * length)) & mask
            left, take = left - take, take * 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        times = 0
        while not before >> (total - times * length) & 1:
            times += 1
        if times:
            used[length] = times
            total -= times * length
    return used


def fillings(counts: dict[int, int], window: int = WINDOW) -> Iterator[tuple[dict[int, int], int]]:
    """Fillings of one window, each with the number of windows that use it, until ``counts`` is used up."""
    left = {k: n for k, n in counts.items() if n}
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        used = best_filling(window - longest, rest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[k] // n for k, n in used.items())
        yield used, times
        for k, n in used.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]


def place(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a settled table of pieces."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    uses, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for used, times in fillings(counts, window):
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            first = taken[length]
            taken[length] += n * times
            uses.append((length, first, taken[length], n, sequence, offset))
            offset += n * length
        sequence += times
    plan = spark.createDataFrame(
        uses, "length long, first long, last long, each long, first_sequence long, first_offset long")
    ranked = running_total(pieces, "length", ["doc_id", "start", "ids_crc32"], F.lit(1), "rank",
                           bucket_count(sum(counts.values())))
    at = F.col("rank") - F.col("first")
    inside = (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    # A few thousand rows whatever the input: fillings are as many as lengths, not as pieces.
    return (ranked.join(F.broadcast(plan), inside).drop(plan["length"])
            .withColumns({"sequence_id": F.col("first_sequence") + F.floor(at / F.col("each")),
                          "offset": F.col("first_offset") + F.pmod(at, "each") * F.col("length")})
            .drop("rank", "first", "last", "each", "first_sequence", "first_offset"))


def pack(docs: DataFrame, definition: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Pieces of all ``docs`` and their places: ``offset`` ids into sequence ``sequence_id``.

    ``definition`` is the JSON text of a byte-level tokenizer.  Each id of each
    row lies in exactly one piece.  A null or empty text is the end id alone;
    repeated rows are packed as often as they come; a null ``doc_id`` stays
    null; an empty table gives an empty result; other columns are ignored.
    ``with_ids`` adds each piece's ids as little-endian unsigned 32-bit bytes.
    """
    return place(settled(token_pieces(docs, definition, window, with_ids)), window)


def place_stretch(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece of one stretch; sequences are in the order of their first pieces."""
    left: dict[int, deque[int]] = {}
    for at, length in enumerate(lengths):
        left.setdefault(length, deque()).append(at)
    filled = [sorted(left[k].popleft() for k, n in used.items() for _ in range(n))
              for used, times in fillings({k: len(x) for k, x in left.items()}, window) for _ in range(times)]
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    for number, held in enumerate(sorted(filled)):
        offset = 0
        for at in held:
            sequences[at], offsets[at] = number, offset
            offset += lengths[at]
    return sequences, offsets


def pack_in_order(docs: DataFrame, definition: str, order: str, window: int = WINDOW,
                  stretch_windows: int = ORDERED_WINDOWS) -> DataFrame:
    """Like :func:`pack`, with sequences that follow column ``order``, a different whole number from 0 for each row.

    A document lies in the sequences of its stretch, ``stretch_windows``
    windows of tokens long, so copies further apart never share a sequence.
    """
    pieces = settled(token_pieces(docs, definition, window, order=order))
    last = pieces.agg(F.max("place")).first()[0] or 0
    buckets = bucket_count(last + 1)
    before = running_total(pieces.withColumn("__all", F.lit(0)), "__all", ["place", "start"], F.col("length"), "tokens_before",
                           buckets, F.floor(F.col("place") * buckets / (last + 1)))
    stretches = before.withColumn("stretch", F.floor(F.col("tokens_before") / (window * stretch_windows)))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("start", "ascending")])
        sequences, offsets = place_stretch(table["length"].to_pylist(), window)
        return (table.append_column("sequence", pa.array(sequences, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    columns = [c for c in pieces.columns if c != "place"]
    kinds = ", ".join(f"{c} long" for c in [*pieces.columns, "stretch", "sequence", "offset"])
    placed = settled(stretches.select(*pieces.columns, "stretch").groupBy("stretch").applyInArrow(fill, kinds))
    # One row per stretch.
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("stretch").agg((F.max("sequence") + 1).alias("n"))
              .select("stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    return (placed.join(F.broadcast(starts), "stretch")
            .select(*columns, (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of the folder, packed into sequences of 2,048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), read_definition(tokenizer_dir))


def read_definition(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON text from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
