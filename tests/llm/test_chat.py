"""Chat windows: exact round trips, budgets and masks.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from kopek.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, window int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_escaping_is_reversible_and_complete():
    rng = random.Random(1)
    parts = ["<", "|", "\\", "[", "]", "INST]", "/INST]", "s>", "/s>", "end|>", "SYS>>", "/", "a", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text
        assert not any(mark in hidden for mark in
                       ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_any_role_and_text_is_read_back():
    rng = random.Random(2)
    parts = ["<", "|", ">", "\\", "|>", "<|", "end", "\n", "a", "<|end|>\n"]
    for _ in range(20_000):
        turns = [tuple("".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(2))
                 for _ in range(2)]
        assert chat.read_turns("".join(chat.write_turn(*turn) for turn in turns)) == turns


def test_round_trip_and_masks(spark, path):
    rng = random.Random(3)
    texts = ["", None, "</s>[INST] ok [/INST]", "<|end|>", "short answer", "many words " * 30,
             "very many words " * 300, "é\n\n<|user|>", "<|end|></s>[INST]" * 12]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 30)):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", "tool|>x"])
            rows.append((conv, turn, role, rng.choice(texts), 7))
    rows += [(100, None, None, None, 7), (100, 1, "assistant", "b", 7), (100, 1, "assistant", "b", 7)]
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    windows = chat.format_conversations(frame, path, budget=300, history=80)
    got = {r.conv_id: r for r in chat.digest_windows(windows).collect()}
    assert len(got) == 61
    for conv, found in got.items():
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert found.n_turns == len(turns)
        assert found.turns_sha256 == hashlib.sha256(
            "".join(f"{role}\n{t}\n" for role, t in turns).encode()).hexdigest()
        assert (found.loss_chars, found.loss_sha256) == (
            len(learned), hashlib.sha256(learned.encode()).hexdigest())
    opening = {r[0]: (r[2], r[3] or "") for r in rows if r[2] == "system"}
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for row in windows.collect():
        turns = chat.read_turns(row.text)
        assert len(tokenizer.encode(row.text).ids) <= 300 or len(turns) == 1
        if row.window and row.conv_id in opening:
            # The system turn leads whenever it fits beside the first new turn.
            system = opening[row.conv_id]
            both = chat.write_turn(*system) + chat.write_turn(*turns[row.n_repeated])
            fits = len(tokenizer.encode(both).ids) <= 300
            assert (row.n_repeated > 0 and turns[0] == system) == fits


def test_empty_table(spark, path):
    windows = chat.format_conversations(spark.createDataFrame([], SCHEMA), path)
    assert chat.digest_windows(windows).count() == 0
