"""Chat conversations as training texts of limited length, with a loss mask.

A conversation becomes one or more windows of whole turns.  Running totals of
the turns' tokens decide where one ends: it takes turns until the next would
exceed the budget.  The following window starts with the system turn, if the
conversation opens with one, and repeats the latest turns that fit the history
budget; then come new turns.  The loss covers what the assistant says in new
turns only, so that every answer is learned once.  A single turn above the
budget gets a window of its own, whole.

A turn is written ``<|role|>text<|end|>`` and a line break.  Control strings inside
roles and texts, of this template and of others in use, get a backslash behind
their first character; taking one away gives the text back exactly.

A turn costs the tokens of its written form.  Between ``>`` and ``<`` the line break
is a token of its own, so no token spans two turns and a window costs what its
turns do.  Tokens are counted where the turns lie, so that a very long conversation
shares that work among tasks.  It is then read as a stream of sorted turns; what a task
holds of it is one window.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.llm.token_files import encoder

#: Control strings: first character, and what may follow it.
_CONTROL = r"([<\[])({})(\||/?s>|/?INST\]|/?SYS>>|</?SYS>>)"
_PLAIN, _ESCAPED = re.compile(_CONTROL.format(r"\\*")), re.compile(_CONTROL.format(r"\\+"))
#: What ends a role, which only roles have to hide.
_CLOSE, _HIDDEN_CLOSE = re.compile(r"\|(\\*)>"), re.compile(r"\|\\(\\*)>")
_TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>\n", re.DOTALL)
_WINDOW = ("window int, text string, n_repeated int, "
           "loss array<struct<start: int, stop: int>>")


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _ESCAPED.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _opening(role: str) -> str:
    return f"<|{_CLOSE.sub(r'|\\\1>', escape(role))}|>"


def write_turn(role: str, text: str) -> str:
    """A turn as it stands in a window."""
    return f"{_opening(role)}{escape(text)}<|end|>\n"


@dataclass
class _Turn:
    role: str
    text: str
    tokens: int


@dataclass
class _Conversation:
    """Turns of the window in the making, the first ``repeated`` of them old."""

    budget: int
    history: int
    turns: list[_Turn] = field(default_factory=list)
    repeated: int = 0
    total: int = 0
    number: int = 0
    system: _Turn | None = None
    begun: bool = False

    def add(self, turn: _Turn) -> dict | None:
        """Take a turn; the window before it, if that is full now."""
        full = None
        if len(self.turns) > self.repeated and self.total + turn.tokens > self.budget:
            full = self.window()
            self._repeat(turn.tokens)
        if not self.begun and turn.role == "system":
            self.system = turn
        self.begun = True
        self.turns.append(turn)
        self.total += turn.tokens
        return full

    def _repeat(self, coming: int) -> None:
        """Begin the next window with the system turn and as much history as fits."""
        kept, room = [], self.budget - coming
        if self.system and self.system.tokens <= room:
            kept, room = [self.system], room - self.system.tokens
        recent, room = [], min(room, self.history)
        for turn in reversed(self.turns):
            if turn.tokens > room or turn is self.system:
                break
            recent.append(turn)
            room -= turn.tokens
        self.turns = kept + recent[::-1]
        self.repeated, self.total = len(self.turns), sum(t.tokens for t in self.turns)
        self.number += 1

    def window(self) -> dict:
        parts, loss, at = [], [], 0
        for i, turn in enumerate(self.turns):
            parts.append(write_turn(turn.role, turn.text))
            if i >= self.repeated and turn.role == "assistant":
                start = at + len(_opening(turn.role))
                loss.append({"start": start, "stop": at + len(parts[-1]) - len("<|end|>\n")})
            at += len(parts[-1])
        return {"window": self.number, "text": "".join(parts), "n_repeated": self.repeated,
                "loss": loss}


_WINDOW_FIELDS = [("window", pa.int32()), ("text", pa.string()), ("n_repeated", pa.int32()),
                  ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]


def format_conversations(conversations: DataFrame, tokenizer: str, budget: int = 2048,
                         history: int = 512, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated``, ``loss``.

    ``n_repeated`` counts the old turns at the window's start; ``loss`` lists
    the ranges of characters to learn.  ``tokenizer`` is a tokenizer file that
    all executors have.  Turns are ordered by number (NULL first), then role
    and text; repeated turns all count.  A NULL role or text is empty.  Other
    columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer).count
        for batch in batches:
            tokens = [count(write_turn(role.as_py(), text.as_py())) for role, text in
                      zip(batch.column("role"), batch.column("text"), strict=True)]
            yield batch.append_column("tokens", pa.array(tokens, pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_, id_type = None, None, None

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"conv_id": conv} | window for conv, window in found],
                schema=pa.schema([("conv_id", id_type), *_WINDOW_FIELDS]))

        for batch in batches:
            found, id_type = [], batch.column(0).type
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_ is None or conv != now:
                    if open_ is not None:
                        found.append((now, open_.window()))
                    now, open_ = conv, _Conversation(budget, history)
                full = open_.add(_Turn(*turn))
                if full:
                    found.append((conv, full))
            if found:
                yield rows(found)
        if open_ is not None:
            yield rows([(now, open_.window())])

    turns = conversations.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                                 F.coalesce(role_col, F.lit("")).alias("role"),
                                 F.coalesce(text_col, F.lit("")).alias("text"))
    kind, order = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    return (turns.mapInArrow(measure, f"conv_id {kind}, turn {order}, role string, text string, "
                                      "tokens long")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text", "tokens")
            .mapInArrow(run, f"conv_id {kind}, {_WINDOW}"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a window."""
    return [(unescape(_HIDDEN_CLOSE.sub(r"|\1>", role)), unescape(said))
            for role, said in _TURN.findall(text)]


@dataclass
class _Digest:
    """Running digests of a conversation's turns and of what is learned from it."""

    turns: int = 0
    said: Callable = field(default_factory=hashlib.sha256)
    learned: Callable = field(default_factory=hashlib.sha256)
    learned_chars: int = 0
    chars: int = 0

    def add(self, text: str, repeated: int, loss: list[dict]) -> None:
        for role, said in read_turns(text)[repeated:]:
            self.turns += 1
            self.said.update(f"{role}\n{said}\n".encode())
        for part in loss:
            target = unescape(text[part["start"]:part["stop"]])
            self.learned.update(target.encode())
            self.learned_chars += len(target)
        self.chars += len(text)


def digest_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold, to compare with the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text
    and newline per turn, each turn once), ``loss_chars`` and ``loss_sha256``
    (of all text under the loss mask) and ``formatted_chars``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_, id_type = None, None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([now], id_type), pa.array([open_.turns]),
                 pa.array([open_.said.hexdigest()]), pa.array([open_.learned_chars]),
                 pa.array([open_.learned.hexdigest()]), pa.array([open_.chars])],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                       "formatted_chars"])

        for batch in batches:
            id_type = batch.column(0).type
            for conv, *window in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_ is None or conv != now:
                    if open_ is not None:
                        yield row()
                    now, open_ = conv, _Digest()
                open_.add(*window)
        if open_ is not None:
            yield row()

    kind = windows.schema["conv_id"].dataType.simpleString()
    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .select("conv_id", "text", "n_repeated", "loss")
            .mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, "
                             "loss_chars long, loss_sha256 string, formatted_chars long"))
