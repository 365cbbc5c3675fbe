"""Token files: exact round trips against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kopek.llm import token_files
from kopek.session import checkpoint_dir


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def whole(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_like_whole_texts(path, whole):
    rng = random.Random(6)
    parts = [" ", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "word", "Été", "12", "'s",
             "!?", "<|endoftext|>", "漢字", "🙂", "#", "é", "\x00"]
    encoder = token_files.Encoder(path)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == whole(text), repr(text)


def test_round_trip(spark, path, whole):
    rng = random.Random(7)
    rows = [(i * 3, " ".join(rng.choices(["a", "token", "#", "\n\n", "größer"], k=rng.randint(0, 90))),
             "own") for i in range(300)]
    rows += [(1, None, "x"), (2, "", "x"), (5000, "long text " * 30_000, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    files = token_files.write_tokens(docs, checkpoint_dir(spark), path, sequence=64)
    got = token_files.read_documents(spark, files).collect()
    start = 0
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*whole(text), 2], "<u4")
        assert tuple(by_id[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = files.orderBy("part").first()
    stream = [t for _, text, _ in sorted(rows, key=lambda r: r[0]) for t in [*whole(text), 2]]
    n = -(-first.n_tokens // 64) - 1
    for number in (0, n // 2, n):
        ids, mask = token_files.read_sequence(first.path, number)
        want = stream[:first.n_tokens][number * 64:(number + 1) * 64]
        assert len(ids) == len(mask) == 64
        assert ids.filter(mask).to_pylist() == want


def test_repeated_ids_and_empty_table(spark, path):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    files = token_files.write_tokens(docs, checkpoint_dir(spark), path)
    assert sorted((r.start, r.n_tokens) for r in
                  token_files.read_documents(spark, files).collect()) == [(0, 2), (2, 2), (4, 2)]
    none = token_files.write_tokens(docs.limit(0), checkpoint_dir(spark), path)
    assert token_files.read_documents(spark, none).count() == 0
