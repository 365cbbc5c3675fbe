"""Language identification on small made-up languages."""

from __future__ import annotations

import random

from kopek.llm import language

SYLLABLES = {"north": ["ka", "to", "mi", "ru"], "south": ["oul", "eau", "çen", "té"],
             "west": ["str", "ung", "lich", "öp"]}


def make(lang, rng, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
                    for _ in range(n))


def test_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, make(lang, rng), lang) for i, lang in enumerate(sorted(SYLLABLES) * 40)]
    odd = [(900, None, "north"), (901, "", None), (902, "12 34 !?", None),
           (903, make("west", rng, 50_000), None), (904, make("south", rng), None)]
    schema = "doc_id long, text string, lang string"
    model = language.train(spark.createDataFrame(rows + odd, schema))
    fresh = [(1000 + i, make(lang, rng, 12), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)]
    got = {r.doc_id: r for r in
           language.identify(spark.createDataFrame(fresh + odd, schema), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in fresh)
    assert [got[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "west", "south"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels(spark):
    rows = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = language.train(rows)
    assert [tuple(r) for r in language.identify(rows, model).collect()] == [(1, "und", 0.0)]
    assert language.identify(rows.limit(0), model).count() == 0


def test_blocks_do_not_change_the_ngrams(monkeypatch):
    text = "été " * 50
    whole = sorted(b for part in language.ngram_buckets(text) for b in part)
    monkeypatch.setattr(language, "_BLOCK", 7)
    assert sorted(b for part in language.ngram_buckets(text) for b in part) == whole
