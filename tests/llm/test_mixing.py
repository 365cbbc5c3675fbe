"""Mixing against the plain division of words among sources."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kopek.llm import mixing


def divide(sizes, weights=(3, 1, 2), share=1.5, epochs=2):
    """Hand out words by weight; give what is above a source's limit to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(full.values())
        goal = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if goal[s] > epochs * sizes[s]]
        if not over:
            return full | goal
        full |= {s: epochs * sizes[s] for s in over}


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_samples(spark, seed):
    rng = random.Random(seed)
    names = ["b", "a", None, "Z", "é", "d"]
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choices(names, [9, 1, 3, 1, 1, 1])[0], 1)
            for i in range(3000)]
    rows += [(9000, None, "a", 1), (9001, "", "only empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want, taken = divide(sizes), defaultdict(int)
    source = {row[0]: row[2] for row in rows}
    got = mixing.mix_counts(docs, seed=seed).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)
    mixed = mixing.mix(docs, seed=seed)
    assert mixed.columns == docs.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id] += 1
    assert all(copies[r.doc_id] * r["size"] == r.taken for r in got)


def test_better_documents_come_first(spark):
    rows = [(i, "w " * 10 + ("#" if i % 2 else "x"), "s") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_counts(docs, share=0.5).collect()
    clean = sum(r.taken > 0 for r in found if r.doc_id % 2 == 0)
    assert clean > 1.2 * sum(r.taken > 0 for r in found if r.doc_id % 2)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).count() == mixing.mix_counts(docs).count() == 0


@pytest.mark.parametrize("weight", [0.05, 1.0])
def test_draws_spread_over_the_ranges(spark, weight):
    at = mixing._draw(F.col("id"), F.lit(weight), 1)
    sizes = spark.range(20_000).groupBy(F.floor(at * mixing.BINS)).count()
    assert sizes.agg({"count": "max"}).first()[0] < 100
