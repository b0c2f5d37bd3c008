"""Interleave sources so that every stretch of the training order has the target mix.

A source's documents are laid end to end and cut into blocks of about
``BLOCK_CHARS`` characters.  Where a source has the share ``r`` of all blocks,
its j-th block may be given out from slot ``floor(j/r)`` and must be out by slot
``ceil((j+1)/r)``.  Giving each slot to the released block with the earliest
deadline keeps every source within less than one block of its share after any
number of slots, however long the mix is.

The schedule has a number per block and is worked out once, outside the data.
The documents are only touched by DataFrame functions.
"""

from __future__ import annotations

import heapq
from array import array
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from friendgraph.llm.spread import bucket_count, read_table, running_total

BLOCK_CHARS = 100_000
#: Blocks of a source whose slots share a row of the schedule.
RUN = 1_000
#: Weights are sizes to this power: a little more of the small sources than their share.
FLATTENING = 0.9


def size_weights(docs: DataFrame, power: float = FLATTENING) -> DataFrame:
    """Target weight of each source: its characters to ``power``."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)
    return docs.groupBy("source").agg(F.pow(size.cast("double"), F.lit(power)).alias("weight"))


def schedule(rates: list[float], blocks: list[int]) -> list[array]:
    """The slots of each source's blocks, for sources with these shares (to any scale) and numbers of blocks.

    Shares are taken as exact fractions.  A source that has given all its
    blocks leaves the others to go on; slots that nobody can use are skipped.
    """
    exact = [Fraction(r) for r in rates]
    scale = lcm(*(r.denominator for r in exact))
    parts = [int(r * scale) for r in exact]
    total = sum(parts)
    slots = [array("q") for _ in parts]
    waiting = [(0, at) for at, n in enumerate(blocks) if n]  # released at, source
    released: list[tuple[int, int]] = []  # deadline, source
    slot = now = 0
    while waiting or released:
        if not released:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            at = heapq.heappop(waiting)[1]
            heapq.heappush(released, (-(-(len(slots[at]) + 1) * total // parts[at]), at))
        at = heapq.heappop(released)[1]
        slots[at].append(slot)
        slot, now = slot + 1, now + 1
        if len(slots[at]) < blocks[at]:
            heapq.heappush(waiting, (len(slots[at]) * total // parts[at], at))
    return slots


def _plan(docs: DataFrame, weights: DataFrame, block_chars: int) -> tuple[DataFrame, int]:
    """A row per source and ``RUN`` of its blocks, with their slots; and the number of documents."""
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    sizes = docs.groupBy("source").agg(F.sum(size).alias("chars"), F.count("*").alias("docs"))
    sources = (sizes.alias("z").join(weights.alias("w"), F.col("z.source").eqNullSafe(F.col("w.source")))
               .where("weight > 0").select("z.source", "chars", "docs", "weight").collect())  # one row per source
    total = sum(s.weight for s in sources)
    longest = max((s.chars / s.weight for s in sources), default=0)
    wanted = [max(s.chars, round(longest * s.weight)) for s in sources]
    # A source shorter than a block gives one pass at a time, so that its repeats are spread over the mix. Where its
    # share is so large that passes would follow each other anyway, a block holds several.
    lengths = [min(block_chars, max(s.chars, round(block_chars * s.weight / total))) for s in sources]
    slots = schedule([s.weight / n for s, n in zip(sources, lengths, strict=True)],
                     [-(-w // n) for w, n in zip(wanted, lengths, strict=True)])
    rows = [(s.source, s.chars, w, n, at // RUN, own[at:at + RUN])
            for s, w, n, own in zip(sources, wanted, lengths, slots, strict=True) for at in range(0, len(own), RUN)]
    schema = T.StructType([T.StructField("source", docs.schema["source"].dataType)]
                          + [T.StructField(n, T.LongType()) for n in ("chars", "wanted", "length", "run")]
                          + [T.StructField("slots", T.ArrayType(T.LongType()))])
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    kinds = [None if rows else pa.string(), *[pa.int64()] * 4, pa.list_(pa.int64())]
    table = pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], schema.names)
    return docs.sparkSession.createDataFrame(table, schema), sum(s.docs for s in sources)


def mix(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` in the target mix: each row with ``position`` (its block's slot), ``block_char`` and ``epoch``.

    The mix is as long as it takes for every source to be used up once at its
    weight; sources that run out sooner start again (``epoch`` 1, 2, ...), so no
    document is left out.  Documents of a source come in a fixed pseudo-random
    order; ``block_char`` orders those of one block.  A row belongs to the
    block in which it starts.

    Weights default to :func:`size_weights`; each source of ``docs`` needs one
    above 0, or its rows have no share and are left out.  Null is a source of
    its own.  A null or empty text takes one character.  Repeated rows count as
    often as they come.  An empty table gives an empty result.  Other columns
    pass through; columns with the names of the added ones are replaced.
    """
    docs = docs.drop("position", "block_char", "epoch")
    plan, rows = _plan(docs, size_weights(docs) if weights is None else weights, block_chars)
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    laid = running_total(docs.withColumn("__size", size), "source", ["doc_id", "__size"], F.col("__size"),
                         "__start", bucket_count(rows))
    # Eight bytes per block of text, so the plan is some ten-thousandth of the documents.
    first = plan.where("run = 0").select("source", "chars", "wanted", "length")
    spread = (laid.alias("d").join(F.broadcast(first).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
              .withColumn("epoch", F.explode(F.expr("sequence(0, int((wanted - __start - 1) div chars))")))
              .withColumn("__at", F.expr("__start + epoch * chars"))
              .select("d.*", "epoch", F.expr("__at div length").alias("__block"),
                      F.expr("__at % length").alias("block_char")))
    here = F.col("r.source").eqNullSafe(F.col("t.source")) & (F.expr(f"r.__block div {RUN}") == F.col("t.run"))
    return (spread.alias("r").join(F.broadcast(plan).alias("t"), here)
            .select("r.*", F.expr(f"t.slots[int(r.__block % {RUN})]").alias("position"))
            .drop("__block", "__size", "__start"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents: source, document, epoch and place in the mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("position", "block_char", "source", "doc_id", "epoch")
