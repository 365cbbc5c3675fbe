"""Toxicity on held-out texts of made-up words; the insults in them are invented for the test."""

from __future__ import annotations

import random

import pytest

from kopek.llm import toxicity

INSULTS = ["grobnik", "snarvel", "plimdork", "wuzzock"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sounds = ["ka", "to", "mi", "ru", "le", "shan", "or", "ti", "ven", "dal"]

    def text(toxic):
        words = ["".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(rng.randint(30, 300))]
        for _ in range(rng.randint(3, 6) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        return " ".join(words)

    return [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]


def test_held_out_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.selectExpr("doc_id", "score AS toxic")
    model = toxicity.train(docs, labels.where("doc_id < 1200"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held = [(got[i] >= 0.5, bool(toxic)) for i, _, toxic in rows if i >= 1200]
    caught = sum(a and b for a, b in held) / sum(b for _, b in held)
    assert caught >= 0.9 and sum(a and not b for a, b in held) <= 0.01 * len(held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, rows[1][1] * 300), (4, "\n"), (4, "\n")],
                                "doc_id long, text string")
    scores = [r.score for r in toxicity.score_toxicity(odd, model).collect()]
    assert len(scores) == 5 and all(0 <= score < 0.5 for score in scores)


def test_without_labels_of_both_kinds(spark, rows):
    docs = spark.createDataFrame(rows[1:4], "doc_id long, text string, toxic int")
    for labels in (docs.where("toxic = 0"), docs.where("toxic = 1")):
        model = toxicity.train(docs, labels)
        assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_windows_hold_the_whole_text():
    text = " ".join(f"word{i}" for i in range(1001))
    assert b" ".join(toxicity.windows(text)).split() == [w.encode() for w in text.replace("wor", "WOR").split()]
