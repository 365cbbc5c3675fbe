"""Token alignment against a plain walk over both tokenizers' own output."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kopek.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def ends(ids, tokens):
    at = 0
    return [at := at + len(tokens[i]) for i in ids]


def expected(text, a, b, bytes_a, bytes_b):
    """(ids of A, ids of B) of every group."""
    if not text:
        return []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    raw = (" " + text).encode()
    if any(b"".join(tokens[i] for i in ids) != raw
           for ids, tokens in ((ids_a, bytes_a), (ids_b, bytes_b))):
        return []
    ends_a, ends_b = ends(ids_a, bytes_a), ends(ids_b, bytes_b)
    groups, before = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(tuple([i for i, e in zip(ids, at, strict=True) if before < e <= end]
                            for ids, at in ((ids_a, ends_a), (ids_b, ends_b))))
        before = end
    return groups


@pytest.mark.parametrize("size", [1 << 19, 64])
def test_groups_and_links(spark, monkeypatch, size):
    monkeypatch.setattr(alignment, "_TEXT", size)
    monkeypatch.setattr(alignment, "_JOINED", size)
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_tokens(A), alignment.piece_tokens(B)
    rng = random.Random(3)
    parts = [" ", "  ", "the", "Straße", "日本語", "\n", "ing", "</s>", "<|endoftext|>", "\0", "'s", "12", "😀", "\t"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(300)]
    texts += [None, "", " ", "a▁b", "x" * 3000, "word " * 2000, "tail  ", *texts[:20]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, links string")
    aligned = alignment.stored(alignment.align(docs, A, B))
    support = {r.doc_id: r for r in alignment.link_support(aligned).collect()}
    groups = [expected(text, a, b, bytes_a, bytes_b) for text in texts]
    links = Counter((x[-1], y[-1]) for found in groups for x, y in found)
    best = Counter()
    for (_, token), n in links.items():
        best[token] = max(best[token], n)
    got = {r.doc_id: r for r in aligned.collect()}
    assert len(got) == len(support) == len(texts)
    for i, wanted in enumerate(groups):
        row, own = got[i], [(x[-1], y[-1]) for x, y in wanted]
        assert (row.n_a, row.n_b, row.n_groups) == (
            sum(len(x) for x, _ in wanted), sum(len(y) for _, y in wanted), len(wanted))
        assert row.groups == ";".join(
            ",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in wanted)
        assert [(link >> 32, link & 0xFFFFFFFF) for link in row.links] == own
        assert (support[i].n_links, support[i].n_best, support[i].count_sum) == (
            len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own))


def test_links_of_long_documents_are_counted_in_slices(spark, monkeypatch):
    monkeypatch.setattr(alignment, "_LINKS", 4)
    rows = [(1, list(range(11))), (2, []), (3, [5] * 8), (4, [7])]
    aligned = spark.createDataFrame(rows, "doc_id long, links array<long>").coalesce(1)
    slices = alignment.in_slices(aligned).collect()
    assert max(len(row.links) for row in slices) == 4
    assert [row.doc_id for row in slices if row.last] == [1, 2, 3, 4]
    assert [(i, [x for row in slices if row.doc_id == i for x in row.links]) for i, _ in rows] == rows
    counts = {r.doc_id: (r.n_links, r.count_sum) for r in alignment.link_support(aligned).collect()}
    assert counts == {1: (11, 9 + 9 + 2), 2: (0, 0), 3: (8, 72), 4: (1, 2)}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_support(alignment.stored(alignment.align(none, A, B))).count() == 0


@pytest.mark.parametrize("memory", [0, 3000, 1 << 27])
def test_known_words_are_not_encoded_again(monkeypatch, memory):
    monkeypatch.setattr(alignment, "_MEMORY", memory)
    encoded, tokens = [], alignment.Side.tokens
    monkeypatch.setattr(alignment.Side, "tokens",
                        lambda side, text, raw: encoded.append(text) or tokens(side, text, raw))
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_tokens(A), alignment.piece_tokens(B)
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\n\n", "\t", " ", " ", "\x1c", "a▁b", "the", "Straße", "</s>", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(2000)]
    aligner = alignment.Aligner(alignment.byte_level_side(A), alignment.piece_side(B))
    for again in (False, True):
        encoded.clear()
        for at in range(0, len(texts), 7):
            got = aligner.align(texts[at:at + 7])["groups"].to_pylist()
            assert got == [";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y))
                                    for x, y in expected(text, a, b, bytes_a, bytes_b))
                           for text in texts[at:at + 7]]
        assert bool(encoded) == (not again or memory < 1 << 27)
