"""Operators on small rows made up for the tests, compared with plain Python versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from friendgraph.llm import (chat_format, components, html_text, language_id, line_dedup, mixing, ngram_join,
                             ngram_scores, packing, vector_dedup, vector_search)
from friendgraph.llm.spread import in_written_order, written
from tests.conftest import scale_dir

DOCS = "doc_id long, text string, lang string, source string, at string, key string"
LICENCE = "All rights reserved by nobody."


def documents(spark, texts, ids=None):
    """Rows with the given texts, a null source and two columns that operators also use inside."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, f"s{i % 2}" if i else None, "x", "y") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(f"w{i % 700}" for i in range(60_000))
    return documents(spark, [None, "", "  \n\n ", f"{LICENCE}\nfirst", f" {LICENCE.upper()}\t\nsecond\n", "one two", "ONE two",
                             long, long + " end", "12 34", "same text here", "same text here"],
                     [0, 1, 2, 3, 4, 5, 6, 7, 8, None, 10, 10])


def test_shared_lines_stay_in_the_first_document(odd):
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(odd).collect()}
    assert got[3].text == f"{LICENCE}\nfirst" and got[4].text == "second\n"
    assert (got[4].n_lines, got[4].n_dropped, got[4].at) == (3, 1, "x")
    assert (got[0].text, got[0].n_lines, got[2].text) == ("", 1, "  \n\n ")
    assert got[10].text == "same text here"  # rows of one document
    assert line_dedup.drop_shared_lines(odd, min_docs=3).agg(F.sum("n_dropped")).first()[0] == 0


def test_lines_are_cut_without_a_copy_of_the_texts_in_python(spark):
    lines = [f"line number {i}" for i in range(20_000)]
    texts = ["\n".join(lines[::2]), "\n".join(lines) + "\n\n", lines[0], None]
    found = line_dedup.drop_shared_lines(documents(spark, texts))
    assert [r.text for r in found.orderBy("doc_id").collect()] == [texts[0], "\n".join(lines[1::2]) + "\n\n", "", ""]
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()


def test_similar_documents_are_grouped(odd):
    got = sorted((tuple(r) for r in ngram_join.join_similar(odd).collect()), key=repr)
    assert [x for x in got if x[0] in (0, 1, 2)] == [(0, 0, 0), (1, 0, 1), (2, 0, 2)]
    assert [x[2] for x in got if x[0] in (5, 6, 7, 8)] == [5, 5, 7, 7]
    assert [x[2] for x in got if x[0] is None] == [None]


def test_joins_find_every_link_between_edited_copies(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(6):
        base = [f"w{rng.randrange(10_000)}" for _ in range(120)]
        for _ in range(8):
            texts.append(" ".join(w if rng.random() > 0.02 else f"x{rng.randrange(10_000)}" for w in base))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: r.component_id for r in ngram_join.join_similar(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(1, i) for i in range(2, 12)] + [(5, 5)]
    got = {tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 20) for i in range(21, 61)} | {(i, 1) for i in range(2, 12)}


def test_every_token_lies_in_one_piece(odd):
    definition = packing.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack(odd, definition, window=64, with_ids=True).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id != 10:
            texts[r.doc_id] = texts.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    for r in odd.where("doc_id != 10 or doc_id is null").collect():
        assert texts[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID]
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64


def test_sequences_follow_the_written_mix(spark):
    texts = [" ".join(["word"] * (5 + 7 * i % 50)) for i in range(400)]
    places = {r.place: r.text for r in in_written_order(written(documents(spark, texts).orderBy("text")), "place").collect()}
    assert [places[i] for i in range(400)] == sorted(texts)

    ordered = spark.range(400).selectExpr("id % 200 doc_id", "repeat('word ', int(5 + 7 * (id % 200) % 50)) text", "id at")
    rows = packing.pack_in_order(ordered, packing.read_definition(), "at", window=64, stretch_windows=16).collect()
    end, held = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
        held.setdefault(r.doc_id, []).append(r.sequence_id)
    assert max(end.values()) <= 64 and sorted(end) == list(range(len(end)))
    assert sum(end.values()) > 0.9 * 64 * len(end)
    half = len(end) / 2
    assert all(len(x) == 2 and abs(x[1] - x[0] - half) < 20 for x in held.values())
    assert packing.pack_in_order(ordered.limit(0), packing.read_definition(), "at").count() == 0


def test_fillings_reach_the_best_sum():
    assert packing.best_filling(10, {7: 1, 4: 2, 3: 1}) == {7: 1, 3: 1}
    assert packing.best_filling(9, {4: 3, 6: 1}) == {4: 2}
    used = list(packing.fillings({5: 3, 3: 4, 2: 1}, 8))
    assert sum(n * t for f, t in used for n in f.values()) == 8
    assert all(sum(k * n for k, n in f.items()) <= 8 for f, _ in used)


def test_no_source_strays_a_block_from_its_share():
    weights = [5_000, 3_000, 1_300, 699, 1]  # of 10,000
    slots = mixing.schedule(weights, [3 * w for w in weights])
    order = {slot: at for at, own in enumerate(slots) for slot in own}
    assert sorted(order) == list(range(30_000))
    given = [0] * 5
    for slot in range(30_000):
        given[order[slot]] += 1
        assert all(abs(10_000 * n - (slot + 1) * w) < 10_000 for n, w in zip(given, weights, strict=True))


def test_a_tiny_source_comes_as_often_as_its_weight_asks(spark):
    docs = spark.range(2_001).selectExpr("id doc_id", "if(id = 0, 'tiny', 'huge') source",
                                         "repeat('x', if(id = 0, 99, 9999)) text")
    rows = mixing.mix(docs, block_chars=10_000).select("source", "position").collect()
    tiny = sorted(r.position for r in rows if r.source == "tiny")
    assert len(tiny) == 4  # (2e7 / 100) ** 0.1 = 3.4 passes
    assert len(rows) == 2_004 and min(b - a for a, b in zip(tiny, tiny[1:])) > 200


def test_the_mix_leaves_no_document_out(spark, odd):
    rows = mixing.mix(odd, block_chars=50).collect()
    assert sum(r.epoch == 0 for r in rows) == 12
    assert mixing.mix(odd.limit(0)).count() == 0


def test_chats_read_back_as_they_were(spark):
    rng = random.Random(5)
    turns = [(c, t, ["system", "user", "assistant"][0 if t == 0 and c % 2 else 1 + t % 2],
              rng.choice([None, "", "<|end|>", "<~|", "a <", "| é\n"]) if t % 3 else "word " * rng.randrange(400), "extra")
             for c in range(6) for t in range(12)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, at string")
    windows = chat_format.format_conversations(table, budget=600, history=100)
    assert windows.count() > 12
    for r in chat_format.read_back(windows).collect():
        own = [(role, text or "") for c, _, role, text, _ in turns if c == r.conv_id]
        assert r.turns == "".join(f"{role}\n{text}\n" for role, text in own)
        assert r.loss_text == "".join(text for role, text in own if role == "assistant")


def test_main_text_of_an_article():
    page = ("<title>T</title><nav><a>Home</a></nav><div class='cookie-notice'>We use</div><article><h1>A &amp; B</h1>"
            "<p>One\n <b>two</b><br>three<div class=ad>Buy</div><p>four<section id='comments'>Nice!</section></article><footer>c")
    assert html_text.main_text(page, set()) == "A & B One two three four"
    assert html_text.main_text("<div class=ad>open <article>kept", set()) == "kept"
    assert html_text.main_text("a < b <p title='x>y'>c", set()) == "a < b c"


def test_branches_that_repeat_across_a_site_are_removed(spark):
    pages = [(i, f"http://site.example/{i}", f"<div class=top>Same words</div><div class=body><p>Own {i} text</p></div>", "x")
             for i in range(8)] + [(8, None, "<div class=top>Same words</div>", "x"), (9, "http://site.example/9", None, "x")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    assert got[3] == ("Own 3 text", 10) and got[8] == ("Same words", 10) and got[9] == ("", 0)


def test_main_elements_are_not_the_only_text(spark):
    """Pages made up for the test: comments and teasers are articles, and a box without a name repeats inside main."""
    comments = "<div id=comments><article class=comment>Nice!</article></div>"
    assert html_text.main_text(f"<div class=body>The body</div>{comments}", set()) == "The body"
    pages = [(i, f"http://a.example/{i}", f"<div class=body>Own text number {i}</div><article class=card>Read on</article>{comments}")
             for i in range(6)]
    pages += [(10 + i, f"http://b.example/{i}", f"<main><div>Join our list</div><div>Own text number {i}</div></main>")
              for i in range(6)]
    pages += [(20 + i, f"http://c.example/?page={i}", f"<article>One article, six addresses</article><div>{i}</div>")
              for i in range(6)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert (got[3], got[13], got[23]) == ("Own text number 3", "Own text number 3", "One article, six addresses 3")


def test_gradients_of_the_byte_tagger():
    tagger = language_id.ByteTagger(["a", "b"], hidden=3)
    tagger.weights = {k: v.astype("f8") for k, v in tagger.weights.items()}
    words, labels = np.array([[97, 98, 99], [120, 98, 99]], "u1"), np.array([0, 1])
    for name, gradient in tagger.gradients(words, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        loss = []
        for step in (1e-4, -2e-4):
            tagger.weights[name][at] += step
            loss.append(-np.log(tagger.probabilities(words)[:, np.arange(2), labels]).mean())
        tagger.weights[name][at] += 1e-4
        assert gradient[at] == pytest.approx((loss[0] - loss[1]) / 2e-4, rel=1e-4)


def test_held_out_documents_get_their_language(spark, odd):
    docs = spark.read.parquet(os.path.join(scale_dir("sf0.01"), "documents.parquet"))
    tagger = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs.where(language_id.held_out() & F.col("lang").isNotNull()), tagger)
    assert found.where("lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    got = {r.doc_id: r.lang_pred for r in language_id.identify(odd, tagger).collect()}
    assert got[0] == got[1] == got[2] == got[None] == "und" != got[5]
    assert language_id.identify(odd, language_id.train(odd)).where("lang_pred != 'und'").count() == 0


def test_scores_follow_the_counts(spark):
    texts = ["a b a b", "a b", None, "c"]
    got = {r.doc_id: r for r in ngram_scores.score_documents(documents(spark, texts), packing.read_definition()).collect()}
    # Tokens: a, " b", " a", " b" | a, " b" | c; the pair (a, " b") occurs twice, the other pairs once.
    second = [0.4 * 1 / 7, 0.4 * 3 / 7]
    assert got[0].log_score == pytest.approx(np.log([2 / 7, 2 / 2, *second]).sum())
    assert got[1].log_score == pytest.approx(np.log(2 / 7))
    assert (got[2].n_tokens, got[2].log_score, got[2].mean_log_score) == (0, 0, None)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, key string")


def test_search_and_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 32))
    own = np.vstack([base, base + 0.05 * rng.standard_normal((40, 32)), rng.standard_normal((300, 32))]).astype("f4")
    bad = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] + [1.0] * 31), (None, [1.0] * 32)]
    table = vectors(spark, [(i, v.tolist()) for i, v in enumerate(own)] + bad).union(vectors(spark, [(0, own[0].tolist())]))
    unit = own.astype("f8") / np.linalg.norm(own.astype("f8"), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in vector_dedup.link_vectors(table).collect()}
    assert [got[i].n_links for i in range(len(own))] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(80)] == [i % 40 for i in range(80)]
    assert all(got[i].n_links == 0 and got[i].kept for i in (1000, 1001, 1002, 1003, None))

    whole = np.floor(own.astype("f8") * 256)
    terms = table.where("vec_id < 1000").select("vec_id", vector_search.whole_terms().alias("terms"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.search(terms, F.col("vec_id") % 50 == 0, 5).collect()}
    for q in range(0, len(own), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(own)), -scores)) if i != q][:5]
        assert [found[q, n + 1] for n in range(5)] == [(i, int(scores[i])) for i in best]


def test_empty_tables_give_empty_results(spark, odd):
    none, definition = odd.limit(0), packing.read_definition()
    for df in (line_dedup.drop_shared_lines(none), ngram_join.join_similar(none), packing.pack(none, definition),
               ngram_scores.score_documents(none, definition), vector_dedup.link_vectors(vectors(spark, [])),
               vector_search.search(vectors(spark, []).select("vec_id", F.col("embedding").alias("terms")), F.lit(True))):
        assert df.count() == 0
