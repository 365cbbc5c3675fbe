"""Benchmark passages: every place found agrees with a plain search of the words."""

from __future__ import annotations

import random
import re

from kopek.llm.decontamination import decontaminate, find_passages

DOCS = "doc_id long, text string, items string"
ITEMS = "item_id long, text string"


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(docs, items, window):
    out = {}
    for doc_id, text, _ in docs:
        have, hit, found = words(text), set(), set()
        for item_id, item in items:
            want = words(item)
            parts = ([want[i:i + window] for i in range(len(want) - window + 1)]
                     or ([want] if want else []))
            for part in parts:
                for at in range(len(have) - len(part) + 1):
                    if have[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(str(item_id))
        out[doc_id] = (len(have), len(hit), sorted(found))
    return out


def test_agrees_with_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "c", "d", "É", "é", "x1"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(50, ""), (51, None), (3, "q Q")]
    docs = [(i, text(rng.randint(0, 60)), "own column") for i in range(40)]
    docs += [(100, None, None), (101, "", None), (102, "?!", None), (103, "Q, q! " * 3000, None),
             (104, "q  Q", "x"), (104, "q  Q", "x")]
    for window, block in ((4, 200_000), (4, 5), (6, 200_000)):
        found = find_passages(spark.createDataFrame(docs, DOCS),
                              spark.createDataFrame(items, ITEMS), window=window, shingle=3,
                              block=block)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
        assert got == expected(docs, items, window)


def test_decontaminated_documents_keep_rows_and_columns(spark):
    docs = [(1, "one two three four", "a"), (2, "nothing here", "b"), (2, "nothing here", "b"),
            (2, "see one two three", "c"), (3, None, None), (None, "text without id", "d")]
    items = spark.createDataFrame([(9, "One, two, three!")], ITEMS)
    left = decontaminate(spark.createDataFrame(docs, "doc_id long, text string, text_hash string"),
                         items)
    assert left.columns == ["doc_id", "text", "text_hash"]
    assert sorted(map(str, (tuple(r) for r in left.collect()))) == sorted(
        map(str, [docs[1], docs[2], docs[4], docs[5]]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "")], DOCS)
    none, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert [(r.n_words, r.n_hit) for r in find_passages(docs, no_items).collect()] == [(2, 0)]
    assert find_passages(none, no_items).count() == 0
    assert decontaminate(none, no_items).count() == 0
