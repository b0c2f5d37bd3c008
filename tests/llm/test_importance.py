"""Importance resampling compared with a plain version that hashes every run of words by itself."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from friendgraph.llm import importance

TEXTS = ["Hello, World-foo9 été", None, "", " ...", "x y z X Y z", "a" * 70_000 + " b c", "the cat sat on the mat " * 9,
         "the dog sat " * 3_000, "中文 中文"]
TARGET = ["The cat", None, "cat sat, on the mat", "the cat"]


def runs(text, max_words):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def test_run_hashes_follow_from_prefixes():
    texts = [t or "" for t in TEXTS]
    words, owners, crcs = importance.run_crcs(texts, 3)
    assert words.tolist() == [len(runs(t, 1)) for t in texts]
    assert Counter(zip(owners.tolist(), crcs.tolist(), strict=True)) == Counter(
        (i, crc32(run.encode())) for i, t in enumerate(texts) for run in runs(t, 3))


@pytest.mark.parametrize("max_words", [1, 3])
def test_scores_and_draw_match_a_plain_version(spark, max_words):
    buckets, seed = 50, 7
    rows = list(enumerate(TEXTS * 4))
    corpus, wanted = (Counter(crc32(f.encode()) % buckets for t in texts for f in runs(t, max_words))
                      for texts in ([t for _, t in rows], TARGET))
    s_all, t_all = corpus.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(buckets)]
    expected = {}
    for i, text in rows:
        features = [gain[crc32(f.encode()) % buckets] for f in runs(text, max_words)]
        weight = sum(features) // len(features) if features else 0
        uniform = (int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = (len(features), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))))
    long = sorted((i for i, t in rows if len(runs(t, 1)) >= 6), key=lambda i: (-expected[i][2], i))
    drawn = {i: rank for rank, i in enumerate(long[:len(long) // 4], 1)}

    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], "doc_id long, text string, score string, bucket string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    scored = importance.score_documents(docs, target, max_words, buckets, seed)
    found = {r.doc_id: r for r in importance.rank_draw(scored, 25, 6).collect()}
    assert {i: (r.n_features, r.weight, r.score) for i, r in found.items()} == expected
    assert {i: r.rank for i, r in found.items() if r["rank"]} == drawn
    assert found[1].bucket == "b" and found[1].text is None


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    none = docs.where("false")
    assert importance.resample(none, docs).count() == 0
    found = importance.resample(docs, none.select("text"), percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
    assert len({r.score for r in found if r.doc_id == 1}) == 1
