"""SimHash groups against all pairs, on small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kopek.llm.simhash import (fingerprint, keep_one, linked_fingerprints, near_duplicates,
                               near_links, parts_to_agree)

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, max_bits):
    """Smallest member of each value's group, by comparing all pairs again and again."""
    smallest, changed = {v: v for v in values}, True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and smallest[a] > smallest[b]:
                    smallest[a], changed = smallest[b], True
    return smallest


def clusters(rng, n):
    out = set()
    while len(out) < n:
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            out.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
    return sorted(out)


def test_fingerprint_agrees_with_its_definition():
    for text in (None, "", " \t", "One", "a b c", "É é A a b B c d e f g", "x y " * 40, "a b c"):
        assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("seed", range(4))
def test_links_join_the_same_groups_as_all_pairs(seed):
    values = clusters(random.Random(seed), 300)
    rank = lambda v: v ^ v >> 1 ^ 0  # any order gives right results
    ordered = sorted(values, key=rank)
    root = list(range(len(ordered)))
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in near_links(np.array(ordered, np.uint64), 4).tolist():
        root[find(a)] = find(b)
    want = components(values, 4)
    got = {}
    for i, value in enumerate(ordered):
        got.setdefault(find(i), []).append(value)
    assert all(want[v] == min(group) for group in got.values() for v in group)


def test_distributed_links_with_split_keys(spark):
    values = clusters(random.Random(9), 250)
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values],
                                 "fingerprint long")
    want = components(values, 4)
    for group, agree in [(50_000, None), (4, 1), (50_000, 2), (4, 3), (50_000, 4)]:
        smallest, changed = {v: v for v in values}, True
        links = [(r.a % (1 << 64), r.b % (1 << 64))
                 for r in linked_fingerprints(rows, 4, group, agree).collect()]
        while changed:
            changed = False
            for a, b in links:
                low = min(smallest[a], smallest[b])
                changed |= smallest[a] != low or smallest[b] != low
                smallest[a] = smallest[b] = low
        assert smallest == want


def test_keys_grow_with_the_fingerprints():
    chosen = [parts_to_agree(10 ** digits, 4) for digits in range(13)]
    assert chosen[0] == 1 and chosen[-1] == 4 and chosen == sorted(chosen)
    for digits, agree in enumerate(chosen[:-1]):
        assert 10 ** digits / 2 ** (64 * agree // (4 + agree)) < 1000


def test_documents(spark):
    rng = random.Random(2)
    base = " ".join(str(rng.randint(0, 10 ** 6)) for _ in range(400))
    docs = [(5, base), (3, base.upper() + " more"), (9, "another text of six words"), (4, None),
            (7, ""), (7, ""), (11, "  "), (2, "one two"), (2, "one two"), (2, "something else")]
    frame = spark.createDataFrame([(*d, "own") for d in docs], SCHEMA)
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(frame).collect()]
    prints = {text: plain_fingerprint(text) for _, text in docs}
    want = components(sorted(set(prints.values())), 4)
    first = {}
    for doc_id, text in docs:
        key = want[prints[text]]
        first[key] = min(first.get(key, doc_id), doc_id)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    assert sorted(got) == sorted((d, signed(prints[t]), first[want[prints[t]]]) for d, t in docs)
    left = keep_one(frame)
    assert left.columns == frame.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [
        (2, "one two"), (2, "something else"), (3, docs[1][1]), (4, None),
        (9, "another text of six words")]
    assert keep_one(frame.limit(0)).count() == 0
