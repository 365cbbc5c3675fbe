"""Quality measures against plain definitions, and the promise of the cutoffs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from kopek.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    inside = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_measures():
    rng = random.Random(1)
    texts = [None, "", "\n \n", "a b", "é" * 50, "x " * 9, "a b # <c>\n" * 3]
    texts += [" ".join(rng.choices("abc\n", k=rng.randint(1, 80))) for _ in range(300)]
    for text in texts:
        assert quality.measure(text)[:5] == plain(text)


def test_binomial_tail():
    for n, k, rate in ((10, 0, 0.1), (50, 7, 0.2), (400, 3, 0.01), (5, 5, 0.3)):
        exact = sum(math.comb(n, i) * rate ** i * (1 - rate) ** (n - i) for i in range(k + 1))
        assert math.isclose(quality.binomial_tail(k, n, rate), exact, rel_tol=1e-9)


def test_cutoff_keeps_its_promise():
    """Over many drawn holdouts, cutoffs whose true loss is too high are chosen rarely."""
    rng = np.random.default_rng(4)
    loss = np.linspace(0.08, 0, 11)  # share of good documents at or above each level
    broken = 0
    for _ in range(300):
        levels = np.searchsorted(-loss, -rng.random(2000) * 1.0, side="left")
        good = np.bincount(np.clip(levels - 1, 0, 10), minlength=11)
        cut = quality.choose_cutoff(good, np.full(11, 1000), 0.02, 0.05)
        broken += cut is not None and loss[cut] > 0.02
    assert broken <= 300 * 0.05


def test_documents(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    fine = lambda: " ".join(word() for _ in range(40))
    bad = lambda: "!! ".join(word().upper() for _ in range(40))
    rows = [(i, bad() if i % 5 == 0 else fine(), "en", "x") for i in range(4000)]
    rows += [(9001, None, "en", "x"), (9002, "", None, "x"), (9003, fine(), None, "x"),
             (9004, bad(), "unseen", "x"), (9005, "too short", "en", None), (9006, fine(), "en", "x"),
             (9006, fine(), "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, stats string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 3000)] + [(3001, None)],
                                   "doc_id long, quality int")
    left = quality.keep_good(docs, labels)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(4000) if i % 5] + [
        9003, 9004, 9006, 9006]
    # Too few labels to prove anything: only the base rules act.
    few = quality.keep_good(docs, labels.where("doc_id < 50"))
    assert few.count() == 4000 + 4
    assert quality.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_small_languages_are_judged_together(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    text = lambda good: " ".join(word() if good else word().upper() + "!!" for _ in range(40))
    rows = [(i, text(i % 4), f"language {i % 3}") for i in range(900)]  # 225 good ones in each
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")
    assert sorted(r.doc_id for r in quality.keep_good(docs, labels).collect()) == [
        i for i in range(900) if i % 4]
