"""Licence scans against plain searches of word runs."""

from __future__ import annotations

import random
import re

from kopek.llm.licenses import PHRASES, TEMPLATES, Automaton, find_licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def places(text, phrases):
    have = words(text)
    return sorted((i, label) for phrase, label in phrases.items()
                  for i in range(len(have)) if have[i:i + len(words(phrase))] == words(phrase))


def test_names_agree_with_plain_search():
    rng = random.Random(2)
    phrases = {"a b": "ab", "b": "b", "a b a": "aba", "c c": "cc", "b a b a": "baba"}
    automaton = Automaton(phrases, {"t": "a b c a b a c", "u": "b a b c c a"}, run=3)
    for _ in range(2000):
        text = " ".join(rng.choices(["a", "B", "c", "x"], [5, 5, 3, 1], k=rng.randint(0, 40)))
        scan = automaton.scan(text)
        assert sorted(scan.phrases) == places(text, phrases)
        assert scan.n_words == len(words(text))


def test_spans_of_changed_notices():
    automaton = Automaton(PHRASES, TEMPLATES)
    for label, text in TEMPLATES.items():
        [(found, first, end, cover)] = automaton.scan(f"Some words. {text} More words.").spans
        assert (found, first, end, cover) == (label, 2, 2 + len(words(text)), 1.0)
    changed = TEMPLATES["mit-text"].replace("any person", "everyone").replace("merge", "join")
    [(label, _, _, cover)] = automaton.scan(changed).spans
    assert label == "mit-text" and 0.8 < cover < 1
    assert not automaton.scan("This program is free software. Nothing else is said.").spans


def test_documents(spark):
    rows = [(1, "Released under the MIT License. É"), (2, None), (3, ""), (3, ""), (4, "CC BY-NC 4.0 " * 5000)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, spans string")
    got = sorted((r.doc_id, r.n_words, [tuple(p) for p in r.phrases]) for r in find_licenses(docs).collect())
    assert got == sorted((i, len(words(t)), places(t, PHRASES)) for i, t in rows)
    assert find_licenses(docs.limit(0)).count() == 0
