"""Steps whose work must grow no faster than the corpus, on documents made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline
from friendgraph.llm import ngram_scores, packing


def test_language_stage_labels_each_text_once(spark, capsys):
    docs = spark.createDataFrame([(1, "the cat sat", "en"), (2, "le chat noir", "fr"), (3, "12", None)],
                                 "doc_id long, text string, lang string")
    found = corpus_pipeline.known_language(spark, docs, "")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, found.collect())) == [(1, "the cat sat", "en"), (2, "le chat noir", "fr")]


def test_partial_scores_do_not_multiply_with_documents(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "FREQUENT", 1)
    definition = packing.read_definition()
    size = ngram_scores.WordEncoder(definition).tokenizer.get_vocab_size()
    docs = spark.range(400).coalesce(1).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", *(F.sha2((F.col("id") * 10 + i).cast("string"), 256) for i in range(3))).alias("text"))
    tokenized = ngram_scores._tokenized(docs, definition, "<u2")
    partial = ngram_scores._partial_scores(tokenized, size, 2)
    assert partial.count() <= 1 + ngram_scores.MIN_PARTS  # one run of documents
    assert ngram_scores.score_documents(docs, definition).count() == 400


def test_scored_ids_stay_exact_beside_a_missing_one(spark):
    docs = spark.createDataFrame([(2**53 + 1, "one two three"), (None, "one two")], "doc_id long, text string").coalesce(1)
    found = ngram_scores.score_documents(docs, packing.read_definition())
    assert {r.doc_id for r in found.collect()} == {2**53 + 1, None}
