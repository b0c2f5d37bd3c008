"""Drop lines that several documents share.

Boilerplate such as licence notes, menus and signatures repeats from document
to document.  Every line is reduced to a key (outer white space stripped,
A-Z lower-cased) and hashed; a key of at least ``min_chars`` characters held
by at least ``min_docs`` documents stays only in the smallest ``doc_id``.

Only hashes and positions are shuffled by key, and the texts once by document.
Lines are cut by Spark's own functions, so no second copy of the texts goes to
Python while they are joined and written.
The count of documents per key is combined before the shuffle, and the keys
that repeat are written to the checkpoint folder before they are joined back,
so a line that a third of all documents hold does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.spread import read_table, settled

BLANKS = "\t\n\x0b\x0c\r "
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
LAST_ID = 2**63 - 1
# Documents whose lines a task holds at a time.
DOCS_AT_ONCE = 1_000


def line_keys(text: str | None, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Position and 128-bit key of each line of at least ``min_chars`` characters."""
    for at, line in enumerate((text or "").split("\n")):
        key = line.strip(BLANKS)
        if len(key) >= min_chars:
            yield at, blake2b(key.encode().translate(LOWER), digest_size=16).digest()


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
            doc, version, at, key = [], [], [], []
            for d, v, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                for position, digest in line_keys(text, min_chars):
                    doc.append(d)
                    version.append(v)
                    at.append(position)
                    key.append(digest)
            yield pa.record_batch([pa.array(doc, pa.int64()), pa.array(version, pa.int64()),
                                   pa.array(at, pa.int32()), pa.array(key, pa.binary())],
                                  names=["__doc", "__version", "at", "key"])

    return docs.select("__doc", "__version", "__text").mapInArrow(
        explode, "__doc long, __version long, at int, key binary")


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``: the stretches between them, joined."""
    dropped = F.array_sort(dropped)

    def kept(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
        ends = F.concat(dropped, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start))), "\n")

    # As the argument of a function the text is split once, not once for each stretch.
    return F.transform(F.array(F.split(text, "\n", -1)), kept)[0]


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with the shared lines cut from ``text``, plus ``n_lines`` and ``n_dropped`` (long).

    A document is a ``doc_id``: rows that repeat one count as one document and
    each keeps its own lines.  Rows without a ``doc_id`` count together as one
    document that comes after all others.  A null or empty text is one empty
    line and comes back as an empty text.  All other columns pass through;
    columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = docs.withColumns({
        "__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)),
        "__text": F.coalesce("text", F.lit("")),
    }).withColumn("__version", F.xxhash64("__text"))
    lines = settled(_lines(docs, min_chars))
    counts = [F.min("__doc").alias("first")]
    if min_docs == 2:
        shared = lines.groupBy("key").agg(*counts, F.max("__doc").alias("last")).where("first < last")
    else:
        per_doc = lines.groupBy("key", "__doc").agg(F.lit(1).alias("one"))
        shared = (per_doc.groupBy("key").agg(*counts, F.sum("one").alias("docs"))
                  .where(F.col("docs") >= min_docs))
    shared = settled(shared.select("key", "first"))
    dropped = (lines.join(shared, "key").where("__doc != first")
               .groupBy("__doc", "__version").agg(F.collect_set("at").alias("__dropped")))
    n_lines = F.size(F.split("__text", "\n", -1)).cast("long")
    return (docs.join(dropped, ["__doc", "__version"], "left")
            .withColumns({"text": F.coalesce(_without(F.col("__text"), F.col("__dropped")), "__text"), "n_lines": n_lines,
                          "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long")})
            .drop("__doc", "__version", "__text", "__dropped"))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of the text that stays."""
    kept = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
