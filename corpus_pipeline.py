"""From raw documents to packed training sequences, in five stages.

Each stage takes the table that the one before it wrote.  All but the last
return the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm import language_id, line_dedup, mixing, ngram_join, packing
from friendgraph.llm.spread import in_written_order, read_table, settled, written

#: Documents that a task hands to Python at a time.  Spark's own 10,000 texts take tens of megabytes several times over.
BATCH_DOCS = 1_000


def _hand_over_few_texts(spark: SparkSession) -> None:
    """Set the session to hand at most ``BATCH_DOCS`` rows at a time to Python; a smaller setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_DOCS:
        spark.conf.set(name, str(BATCH_DOCS))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language; name the language where the input does not."""
    _hand_over_few_texts(spark)
    tagger = language_id.train(docs.select("doc_id", "text", "lang"))
    found = language_id.identify(docs.select("*", F.col("lang").alias("__lang")), tagger)
    return (found.where(F.col("lang_pred") != language_id.UNDETERMINED)
            .withColumn("lang", F.coalesce("__lang", "lang_pred")).select(docs.columns))


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that an earlier document already holds."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of rows that are the same."""
    groups = ngram_join.join_similar(docs)
    dropped = settled(groups.where("component_id != doc_id").select("doc_id").distinct())
    kept = docs.join(dropped, "doc_id", "left_anti")
    repeated = settled(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return kept.select(docs.columns)  # no second shuffle of all texts
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def in_target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put documents in training order, sources in their target mix; short sources come again."""
    return mixing.mix(docs).orderBy("position", "block_char", "source").select(docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of one window that follow the order of the written table."""
    return packing.pack_in_order(in_written_order(docs, "place"), packing.read_definition(), "place")


STAGES = [
    ("language ID", known_language),
    ("line dedup", own_lines),
    ("n-gram Jaccard join", one_of_each),
    ("mixing sources to target weights", in_target_mix),
    ("packing", in_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each result written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
