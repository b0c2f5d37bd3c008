"""Stages of the corpus pipeline on small documents made up for the test."""

import pytest

import corpus_pipeline

TEXT = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(30))


@pytest.mark.parametrize("more, kept", [
    ([], [(1, TEXT), (3, OTHER), (4, None)]),
    ([(3, OTHER), (5, "short"), (5, "text")], [(1, TEXT), (3, OTHER), (4, None), (5, "short"), (5, "text")]),
])
def test_one_document_of_each_group_stays(spark, more, kept):
    rows = [(1, TEXT), (2, TEXT + " end"), (3, OTHER), (4, None), *more]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(kept, key=repr)
