"""Tell a document's language with a small recurrent network over bytes.

A bidirectional gated recurrent network reads the UTF-8 bytes of each word and
gives every byte position a probability per language.  A document's
probability is the mean over all its positions.  The network's state starts
anew with each word, so a task labels each distinct word once and looks
repeated ones up; the text is still used whole.

The network is trained with numpy, by backpropagation through time, on a
bounded sample: the words of ``DOCS_PER_LANGUAGE`` labelled documents per
language, of which at most ``SAMPLE_WORDS`` different ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.llm.spread import read_table

DOCS_PER_LANGUAGE, SAMPLE_WORDS = 400, 100_000
WORD_CHARS = 16
#: Longer runs of letters are read in stretches of this many characters.
WORDS = re.compile(rf"[^\W\d_]{{1,{WORD_CHARS}}}")
#: Distinct words a task remembers, and characters of text it works on at a time.
KNOWN_WORDS, STRETCH = 400_000, 2_000_000
#: Words the network reads together.  Its states of 1,024 words take about 20 MB.
WORDS_AT_ONCE = 1024
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class ByteTagger:
    """Language probabilities for every byte of words that have the same length."""

    def __init__(self, languages: list[str], hidden: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        shapes = {"out": (2 * hidden, len(languages)), "bias": (len(languages),)}
        for way in "fb":
            shapes |= {f"byte_{way}": (256, 3 * hidden), f"state_{way}": (hidden, 3 * hidden)}
        self.weights = {k: (rng.standard_normal(s) * (0.0 if k == "bias" else 0.25)).astype("f4")
                        for k, s in shapes.items()}

    @classmethod
    def trained(cls, languages: list[str], weights: dict[str, np.ndarray]) -> ByteTagger:
        tagger = cls(languages, len(weights["state_f"]))
        tagger.weights = weights
        return tagger

    def _read(self, words: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each byte (length, words, hidden), and what the way back needs."""
        n, (table, recur) = self.hidden, (self.weights[f"byte_{way}"], self.weights[f"state_{way}"])
        h, states, kept = np.zeros((len(words), n), "f4"), [], []
        for byte in words.T:
            x, u = table[byte], h @ recur
            gates = _sigmoid(x[:, :2 * n] + u[:, :2 * n])
            reset, keep = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n:] + reset * u[:, 2 * n:])
            kept.append((byte, h, reset, keep, new, u[:, 2 * n:]))
            h = new + keep * (h - new)
            states.append(h)
        return np.stack(states), kept

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """For words as rows of bytes: probabilities by position, word and language."""
        return self._forward(words)[0]

    def _forward(self, words: np.ndarray):
        ahead, kept = self._read(words, "f")
        back, kept_back = self._read(words[:, ::-1], "b")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        logits = states @ self.weights["out"] + self.weights["bias"]
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        return p / p.sum(axis=2, keepdims=True), states, kept, kept_back

    def _unread(self, kept: list, d_states: np.ndarray, way: str, grads: dict) -> None:
        n, recur = self.hidden, self.weights[f"state_{way}"]
        d_table, d_recur, carry = np.zeros_like(self.weights[f"byte_{way}"]), np.zeros_like(recur), 0.0
        for (byte, h, reset, keep, new, u_new), d_state in zip(reversed(kept), d_states[::-1], strict=True):
            d = d_state + carry
            d_new = d * (1 - keep) * (1 - new * new)
            d_keep = d * (h - new) * keep * (1 - keep)
            d_reset = d_new * u_new * reset * (1 - reset)
            d_u = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
            np.add.at(d_table, byte, np.concatenate([d_reset, d_keep, d_new], axis=1))
            d_recur += h.T @ d_u
            carry = d * keep + d_u @ recur.T
        grads[f"byte_{way}"], grads[f"state_{way}"] = d_table, d_recur

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, each labelled with its word's language."""
        p, states, kept, kept_back = self._forward(words)
        d = p.copy()
        d[:, np.arange(len(words)), labels] -= 1
        d /= words.size
        flat = d.reshape(-1, d.shape[2])
        grads = {"out": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(0)}
        d_states = d @ self.weights["out"].T
        self._unread(kept, d_states[:, :, :self.hidden], "f", grads)
        self._unread(kept_back, d_states[::-1, :, self.hidden:], "b", grads)
        return grads

    def fit(self, samples: list[tuple[str, str, int]], steps: int = 600, batch: int = 256,
            rate: float = 0.01, seed: int = 2) -> ByteTagger:
        """Train on (language, word, count) rows, every language with the same weight."""
        rng, at = np.random.default_rng(seed), {x: i for i, x in enumerate(self.languages)}
        totals = np.zeros(len(at))
        by_length: dict[int, list] = {}
        for language, word, count in samples:
            totals[at[language]] += count
            by_length.setdefault(len(word.encode()), []).append((word.encode(), at[language], count))
        groups = []
        for rows in by_length.values():
            labels = np.array([r[1] for r in rows])
            weight = np.array([r[2] for r in rows]) / totals[labels]
            words = np.frombuffer(b"".join(r[0] for r in rows), "u1").reshape(len(rows), -1)
            groups.append((words, labels, np.cumsum(weight) / weight.sum(), weight.sum() * words.shape[1]))
        chance = np.array([g[3] for g in groups])
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            words, labels, odds, _ = groups[rng.choice(len(groups), p=chance / chance.sum())]
            rows = np.minimum(np.searchsorted(odds, rng.random(batch)), len(words) - 1)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(words[rows], labels[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (now * mean[k] / (1 - 0.9**step)
                                    / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype("f4")
        return self


class DocumentPooler:
    """Mean probability per language over all positions of whole texts."""

    def __init__(self, tagger: ByteTagger):
        self.tagger, self.known = tagger, {}
        self.sums = np.zeros((0, len(tagger.languages) + 1))

    def _learn(self, words: list[str]) -> None:
        """Remember each word's summed probabilities and its number of positions."""
        if len(self.known) + len(words) > KNOWN_WORDS:
            self.known, self.sums = {}, self.sums[:0]
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word.encode()), []).append(word)
        found = [self.sums]
        for length, same in by_length.items():
            for start in range(0, len(same), WORDS_AT_ONCE):
                some = same[start:start + WORDS_AT_ONCE]
                rows = np.frombuffer("".join(some).encode(), "u1").reshape(len(some), length)
                sums = self.tagger.probabilities(rows).sum(axis=0)
                found.append(np.column_stack([sums, np.full(len(some), length)]))
                self.known.update(zip(some, range(len(self.known), len(self.known) + len(some)), strict=True))
        self.sums = np.concatenate(found)

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray | None]:
        """For each text its probabilities, or None where it has no letter."""
        words = [WORDS.findall(t.lower()) for t in texts]
        distinct = set().union(*words)
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            new = list(distinct)
        if new:
            self._learn(sorted(new))
        for own in words:
            if any(c.isalpha() for word in own for c in word):  # signs such as ½ and ² count as parts of words
                total = self.sums[np.fromiter(map(self.known.__getitem__, own), "i8", len(own))].sum(axis=0)
                yield total[:-1] / total[-1]
            else:
                yield None


def train(labelled: DataFrame) -> ByteTagger | None:
    """A tagger for the languages in ``lang``, from ``doc_id``, ``text`` and ``lang``; None without words to learn from."""
    order = F.xxhash64("doc_id", "text")
    some = (labelled.where("lang is not null and text is not null")
            .withColumn("__nth", F.row_number().over(Window.partitionBy("lang").orderBy(order)))
            .where(F.col("__nth") <= DOCS_PER_LANGUAGE))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{WORD_CHARS}}})"), F.lit(1)))
    counts = some.select("lang", word.alias("word")).groupBy("lang", "word").count()
    sample = counts.orderBy(F.xxhash64("word", "lang")).limit(SAMPLE_WORDS).collect()
    rows = sorted((r["lang"], r["word"], r["count"]) for r in sample)
    return ByteTagger(sorted({r[0] for r in rows})).fit(rows) if rows else None


def identify(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    Only ``text`` is read.  A null text or one without a letter is ``und``
    with score 0, as is every text when there is no tagger.  Between languages
    of the same probability the first by name wins.  Texts of any length are
    used whole.  All other columns pass through; columns named ``lang_pred``
    or ``score`` are replaced.
    """
    # The languages and some tens of thousands of numbers.
    shared = docs.sparkSession.sparkContext.broadcast(tagger and (tagger.languages, tagger.weights))

    @F.arrow_udf("lang_pred string, score double")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pool = shared.value and DocumentPooler(ByteTagger.trained(*shared.value))
        for batch in batches:
            names, scores, texts, size = [], [], [], 0

            def flush() -> None:
                for p in pool(texts) if pool else [None] * len(texts):
                    best = None if p is None else int(p.argmax())
                    names.append(UNDETERMINED if p is None else pool.tagger.languages[best])
                    scores.append(0.0 if p is None else min(1.0, float(p[best])))
                texts.clear()

            for text in batch:
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > STRETCH:
                    flush()
                    size = 0
            flush()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    # Spark repeats a deterministic function in each filter on its result, which would label every text once more.
    found = docs.drop("lang_pred", "score").withColumn("__found", label.asNondeterministic()(F.col("text")))
    return found.select("*", "__found.lang_pred", "__found.score").drop("__found")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, never learned from: those with ``crc32(doc_id) mod 3 = 1``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a tagger that has not seen the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    tagger = train(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), tagger).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
