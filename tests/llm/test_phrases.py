"""Phrases compared with a plain count of all word runs, with and without room for all ranks."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from friendgraph.llm import phrases


def plain(rows, max_words, min_count, cover, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= cover * count[p[i:i + n]]}
        rows = []
        for p, a in often.items():
            if p not in covered:
                score, cut = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        found += [(lang, i, r[2].decode(), -r[1], r[3], r[4], total[lang], -r[0])
                  for i, r in enumerate(sorted(rows)[:best], 1)]
    return sorted(found)


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "A\u0000b", "x y", "The"]
    rows = [(rng.choice(["en", "de", None, "und"]),
             "".join(rng.choice(words[:int(rng.random() ** 2 * 63) + 1]) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n"])
                     for _ in range(rng.randrange(150)))) for _ in range(120)]
    return [*rows, ("en", None), ("en", ""), ("fr", " .,\n"), ("de", "la la " * 40_000), *[("en", "New York City")] * 30]


@pytest.mark.parametrize("tables", [{}, {"most_words": 20, "most_phrases": 30}])
@pytest.mark.parametrize("max_words", [2, 4])
def test_phrases_match_a_plain_count(spark, tables, max_words):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    found = phrases.collocations(docs.repartition(3), max_words, min_count=6, cover_percent=60, best=50, **tables)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, max_words, 6, 60, 50)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_dense_and_sparse_tiles_give_the_same_counts():
    rng = np.random.default_rng(1)
    left, right = np.minimum(rng.zipf(1.3, (2, 400_000)), 5_000).astype(np.int64)
    found = {(a, b): n for a, b, n in zip(*(c.tolist() for c in phrases.count_keys(left, right)), strict=True)}
    assert found == Counter(zip(left.tolist(), right.tolist(), strict=True))


def test_scores_are_exact_beyond_64_bits(spark):
    a, first, second = 987_654_321_012, 999_999_999_999, 999_888_777_666
    counts = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, first), ("en", "y", 1, second)],
                                   "lang string, phrase string, size int, n long")
    row = phrases.score_phrases(counts).first()
    assert (row.score, row.n) == (1_000_000 * a * a // (first * second), first + second)
