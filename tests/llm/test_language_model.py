"""Likelihoods: exact for words and pairs, better than single words on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from kopek.llm import language_model

SCHEMA = "doc_id long, text string, score int"


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


@pytest.mark.parametrize("scored", [1 << 18, 500, 0])
def test_scores_are_exact(spark, monkeypatch, scored):
    monkeypatch.setattr(language_model, "_SCORED", scored)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "B", "b", "é", "É", "rare%d" % i], [9, 5, 5, 2, 1, 1],
                                  k=rng.randint(0, 30))) for i in range(200)]
    rows = [(i, t, 1) for i, t in enumerate([*texts, None, "", "unseen words only", "a " * 5000])]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_model.train(docs.where("doc_id < 202"))
    counts = Counter(t for _, text, _ in rows[:202] for t in tokens(text))
    pairs = Counter(p for _, text, _ in rows[:202] for p in pairwise([None, *tokens(text)]))
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.vocabulary) == (n, v)
    got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        have, row = tokens(text), got[doc_id]
        assert (row.n_tokens, row.n_known) == (len(have), sum(counts[t] > 0 for t in have))
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in have))
        single = {t: (counts[t] + 1) / (n + v + 1) for t in have}
        assert row.score == pytest.approx(sum(
            math.log10((pairs[a, b] + 1000 * single[b]) / (counts[a] + 1000))
            for a, b in pairwise([None, *have])))


def test_word_order_is_learned(spark):
    rng = random.Random(5)
    follow = {w: rng.choices(range(50), k=3) for w in range(50)}

    def text(n=200):
        word, out = rng.randrange(50), []
        for _ in range(n):
            out.append(f"w{word}")
            word = rng.choice(follow[word])
        return " ".join(out)

    docs = spark.createDataFrame([(i, text(), 1) for i in range(600)], SCHEMA)
    model = language_model.train(docs.where("doc_id >= 50"))
    got = language_model.score(docs.where("doc_id < 50"), model).collect()
    assert all(r.score > r.base_score + 20 for r in got)


def test_counts_are_read_back(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(300) if i % (j + 1) == 0), 1)
                                  for i in range(1, 2000)], SCHEMA)
    model = language_model.train(docs)
    expected = Counter()
    for row in docs.collect():
        words = language_model.word_grams(row.text)
        expected.update([*words.tolist(), *language_model.pair_grams(words).tolist()])
    assert 1 in expected.values()  # n-grams seen once are kept as well
    assert {r.gram: r.n for r in model.counts().collect()} == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = language_model.train(none)
    assert language_model.score(none, model).count() == 0
    [row] = language_model.score(spark.createDataFrame([(1, "a b", 1)], SCHEMA),
                                 model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
