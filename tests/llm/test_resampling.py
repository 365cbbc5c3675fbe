"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from kopek.llm import resampling

SCHEMA = "doc_id long, text string, score int"


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def features(text, order):
    have = words(text)
    return [" ".join(have[i:i + n]) for n in range(1, order + 1) for i in range(len(have) - n + 1)]


def expected(rows, target, order, buckets, least):
    bucket = lambda feature: crc32(feature.encode()) % buckets
    s = Counter(bucket(f) for _, text, _ in rows for f in features(text, order))
    t = Counter(bucket(f) for _, text, _ in target for f in features(text, order))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    out = {}
    for doc_id, text, _ in rows:
        have = features(text, order)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
                     for b in map(bucket, have))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(words(text)), len(have), weight, score, None]
    able = sorted((d for d, x in out.items() if x[0] >= least), key=lambda d: (-out[d][3], d))
    for rank, doc_id in enumerate(able[:10 * len(able) // 100], 1):
        out[doc_id][4] = rank
    return out


@pytest.mark.parametrize("order", [1, 3])
def test_scores_and_ranks(spark, monkeypatch, order):
    monkeypatch.setattr(resampling, "_BLOCK", 500)
    rng = random.Random(order)
    pool = ["a", "B", "É", "über", "x1", "long" * 30, "the", "日本", "mix-ed", "tab\tbed"]
    rows = [(i, " ".join(rng.choices(pool, k=rng.randint(0, 60))), 1) for i in range(300)]
    rows += [(900, None, 1), (901, "", 1), (902, " \n--", 1), (903, "a b " * 20_000, 1)]
    target = [(i, " ".join(rng.choices(pool[:4], k=20)), 1) for i in range(30)] + [(99, None, 1)]
    got = resampling.importance_scores(spark.createDataFrame(rows, SCHEMA),
                                       spark.createDataFrame(target, SCHEMA), order, 97)
    assert ({r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()}
            == expected(rows, target, order, 97, 20))


def test_checksum_of_a_stretch_from_two_running_ones():
    text = bytes(range(256)) * 40
    a, b = np.array([0, 5, 100, 9999]), np.array([0, 9000, 101, 10_000])
    running = np.array([[crc32(text[:n]) for n in side] for side in (a, b)], np.uint32)
    assert ((running[1] ^ resampling.shift(running[0], b - a)).tolist()
            == [crc32(text[i:j]) for i, j in zip(a, b, strict=True)])


def test_drawn_documents_resemble_the_target(spark):
    rng = random.Random(2)
    text = lambda pool: " ".join(rng.choices(pool, k=40))
    red, blue = [f"r{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    docs = spark.createDataFrame([(i, text(blue if i % 10 else red), i) for i in range(1000)],
                                 "id long, text string, rank int")
    target = spark.createDataFrame([(text(red),) for _ in range(20)], "text string")
    drawn = resampling.resample(docs, target, id_col="id")
    assert drawn.columns == docs.columns
    assert {r.id % 10 for r in drawn.collect()} == {0} and drawn.count() == 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.importance_scores(none, none).count() == 0
    [row] = resampling.importance_scores(spark.createDataFrame([(1, "a", 1)], SCHEMA), none).collect()
    assert (row.n_features, row["rank"]) == (1, None)
