"""Repeated passages planted in random texts are found, and nothing else is."""

from __future__ import annotations

import random

from kopek.llm import substrings

SCHEMA = "doc_id long, text string, start string"


def make(rng, n):
    return " ".join("".join(rng.choices("abcdéfgh", k=rng.randint(1, 9))) for _ in range(n))


def test_chunks_cover_the_text_and_survive_insertions():
    rng = random.Random(1)
    for text in ("", "a", "é", "a" * 5000, "漢" * 900, make(rng, 900)):
        raw = text.encode()
        ends = substrings.cuts(raw).tolist()
        assert ends == sorted(set(ends)) and (ends or [0])[-1] == len(raw)
        parts = [raw[a:b].decode() for a, b in zip([0, *ends], ends, strict=False)]
        assert "".join(parts) == text
        assert all(len(p.encode()) <= substrings.LONGEST + 3 for p in parts)
    chunks = lambda t: {t.encode()[a:b] for a, b in
                        zip([0, *substrings.cuts(t.encode())], substrings.cuts(t.encode()))}
    moved = "some words in front " + text
    assert len(chunks(text) - chunks(moved)) <= 3


def test_blocks_do_not_change_the_cuts(monkeypatch):
    raw = make(random.Random(2), 3000).encode()
    whole = substrings.cuts(raw).tolist()
    monkeypatch.setattr(substrings, "_BLOCK", 100)
    assert substrings.cuts(raw).tolist() == whole


def test_planted_passages(spark):
    rng = random.Random(3)
    passages = [make(rng, 60) for _ in range(20)]
    rows, holders = [], {}
    for i in range(400):
        text = [make(rng, rng.randint(0, 150)), "A short common line.", make(rng, 50)]
        if i % 4 == 0:
            holders[i] = passages[i // 4 % 20]
            text.insert(rng.randint(0, 3), holders[i])
        rows.append((i, "\n".join(text), "own"))
    rows += [(1000, None, "x"), (1001, "", "x"), (None, rows[0][1], "x"), (1002, make(rng, 80) * 3, "x"),
             (399, rows[399][1], "own")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = substrings.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(holders)
    for r in found:
        part = rows[r.doc_id][1].encode()[r.start:r.start + r["size"]].decode()
        assert part.strip() in f"A short common line.\n{holders[r.doc_id]}\nA short common line."
        assert r.removed == (r.doc_id >= 80) and r.first_doc_id <= r.doc_id % 80
    left = substrings.remove_repeats(docs.where("doc_id < 399 or doc_id > 999"))
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert len(texts) == 402 and texts[1000] is None and texts[1001] == ""
    for i in range(399):
        if i in holders and i >= 80:
            assert holders[i] not in texts[i] and len(texts[i]) < len(rows[i][1]) - 100
        else:
            assert texts[i] == rows[i][1]
    assert substrings.repeated_passages(docs.limit(0)).count() == 0


def test_short_pieces_of_several_documents_are_no_passage(spark):
    text = make(random.Random(6), 150).replace("é", "e")[:600]
    pieces = [(i, text[i * 50:i * 50 + 100], "") for i in range(12)]
    assert all(len(piece.encode()) < 120 for _, piece, _ in pieces)
    docs = spark.createDataFrame([*pieces, (100, text, "")], SCHEMA)
    assert substrings.repeated_passages(docs).count() == 0
    assert substrings.remove_repeats(docs).where("doc_id = 100").first().text == text


def test_first_holder_is_found_despite_an_earlier_short_match(spark):
    rng = random.Random(7)
    own = [make(rng, 60) for _ in range(3)]
    passage = make(rng, 60).replace("é", "e")[:220]
    rows = [(1, f"{own[0]} {passage[70:150]}", ""), (2, f"{own[1]} {passage} {own[0][:50]}", ""),
            (3, f"{passage} {own[2]}", "")]
    found = substrings.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.removed) for r in found) == [(2, 2, False),
                                                                           (3, 2, True)]


def test_passages_of_twice_the_least_size_are_found(spark):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choices("abcdefghijklmnopqrst     ", k=n))
    rows = []
    for pair in range(300):
        passage = text(240)
        rows += [(2 * pair + i, text(rng.randint(100, 900)) + passage + text(rng.randint(100, 900)))
                 for i in range(2)]
    found = substrings.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len({r.doc_id for r in found.collect()}) >= 0.9 * len(rows)
