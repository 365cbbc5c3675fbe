"""Aligning the tokens that two tokenizers make of the same text.

Side A is a byte-level BPE, side B a SentencePiece model; both see the text behind
a space.  Every token covers a range of bytes.  For the start of each token, an
as-of join finds the other side's token that covers it; both directions together
are all overlaps.  Where two overlapping tokens end at the same byte, a group
ends: the same bytes, split differently by either side.

The last tokens of a group are linked.  One's bytes end with the other's, so there
are never more different links than the vocabularies' tokens have bytes, however large
the corpus: counts of links are small enough for every worker.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kopek.session import checkpoint_dir

#: Characters of text aligned together, and of new pieces joined for the tokenizers.
_TEXT, _JOINED = 1 << 18, 1 << 14
#: Bytes of aligned pieces that a worker remembers, and what one takes besides its strings.
_MEMORY, _ENTRY = 1 << 26, 250
#: Links of a document that are counted together.
_LINKS = 256


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE file, by id.

    Such files write printable bytes as themselves and the others as the
    characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    tokens = {id_: bytes(map(byte.__getitem__, token))
              for token, id_ in spec["model"]["vocab"].items() if set(token) <= byte.keys()}
    tokens |= {added["id"]: added["content"].encode() for added in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def piece_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a SentencePiece model, by id."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]


class Side:
    """A tokenizer, its tokens' bytes, and their ids written with what may follow them."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes], last: str) -> None:
        self._encode, self._bytes = encode, tokens
        self.size = np.array(list(map(len, tokens)))
        self.written = [f"{i}{mark}" for mark in (",", last) for i in range(len(tokens))]

    def tokens(self, text: str, raw: bytes) -> np.ndarray | None:
        """Ids of a text that begins with a space; None if their bytes aren't those of the text."""
        ids = self._encode(text)
        return np.array(ids, np.int64) if b"".join(map(self._bytes.__getitem__, ids)) == raw else None


def byte_level_side(path: str) -> Side:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are plain text
    return Side(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                byte_level_tokens(path), "|")


def piece_side(path: str) -> Side:
    model = SentencePieceProcessor(model_file=path)
    # The model adds the space in front itself.
    return Side(lambda text: model.encode(text[1:], num_threads=1), piece_tokens(path), ";")


def overlaps(start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens, one of each side, that share bytes.

    Both sides are given by the tokens' first bytes, in order, and cover the same bytes.
    """
    covering = np.searchsorted(start_b, start_a, "right") - 1
    covered = np.searchsorted(start_a, start_b, "right") - 1
    # Tokens that start together are found in both directions.
    apart = np.flatnonzero(start_a[covered] != start_b)
    return (np.concatenate([np.arange(len(start_a)), covered[apart]]),
            np.concatenate([covering, apart]))


class _Numbers(dict[str, int]):
    """Numbers texts in the order in which they are first asked for."""

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        return number


def _runs(pieces: list[str]) -> Iterator[list[str]]:
    """Pieces that can be encoded together, put behind each other with spaces between."""
    run, size = [], 0
    for piece in pieces:
        if run and (size > _JOINED or piece[0].isspace() or run[-1][-1] == " "):
            yield run
            run, size = [], 0
        run.append(piece)
        size += len(piece)
    if run:
        yield run


class Aligner:
    """Aligns texts piece by piece, with a memory of the pieces it has seen.

    Neither side has a token with a space behind another character, if that space
    is followed by anything else than white space.  So a text can be cut before
    such spaces: both sides have a token's end there, and no group goes across.
    """

    _CUT, _UNCUT = re.compile(r"(?<=[^ ]) (?=\S)"), re.compile(r" \s")

    def __init__(self, a: Side, b: Side) -> None:
        self._sides, self._room = (a, b), _MEMORY
        self._known, self._groups = _Numbers(), []
        #: Per piece its tokens on both sides and its groups; the links of all pieces in a row.
        self._counts, self._links = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)

    def _pieces(self, text: str) -> list[int]:
        """Numbers of a text's pieces, each of which stands behind a space."""
        every = not self._UNCUT.search(f" {text} ")
        return list(map(self._known.__getitem__, text.split(" ") if every else self._CUT.split(text)))

    def _tokens(self, pieces: list[str]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        """Bytes of each piece, and all their ids on both sides; none where a side can't spell it."""
        text = " ".join(["", *pieces])
        raw = text.encode()
        ids = [side.tokens(text, raw) for side in self._sides]
        if all(x is not None for x in ids):
            yield [len(piece.encode()) + 1 for piece in pieces], ids
        elif len(pieces) == 1:
            yield [0], [np.zeros(0, np.int64)] * 2
        else:
            half = len(pieces) // 2
            yield from self._tokens(pieces[:half])
            yield from self._tokens(pieces[half:])

    def _align_pieces(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups of each piece as text, its counts, and the links of all."""
        sizes, ids = zip(*(found for run in _runs(pieces) for found in self._tokens(run)), strict=True)
        ids = [np.concatenate(x) for x in zip(*ids, strict=True)]
        ends = [np.cumsum(side.size[own]) for side, own in zip(self._sides, ids, strict=True)]
        last = overlaps(*(end - side.size[own] for side, own, end in
                          zip(self._sides, ids, ends, strict=True)))
        # A group ends where two tokens that share bytes end together.
        together = np.flatnonzero(ends[0][last[0]] == ends[1][last[1]])
        together = together[np.argsort(last[0][together])]
        last = [x[together] for x in last]
        # Token by token, each group's A side and then its B side.
        before = [np.arange(len(own)) for own in ids]
        places = (before[0] + np.concatenate([[0], last[1] + 1])[np.searchsorted(last[0], before[0])],
                  before[1] + (last[0] + 1)[np.searchsorted(last[1], before[1])])
        written = np.empty(sum(map(len, ids)), object)
        for own, place, at, side in zip(ids, places, last, self._sides, strict=True):
            own = own.copy()
            own[at] += len(side.size)
            written[place] = list(map(side.written.__getitem__, own.tolist()))
        written = written.tolist()
        piece_ends = np.cumsum(np.concatenate(sizes))
        until = np.stack([np.searchsorted(x, piece_ends, "right")
                          for x in (*ends, ends[0][last[0]])], axis=1)
        tokens = [0, *(until[:, 0] + until[:, 1]).tolist()]
        return (["".join(written[i:j])[:-1] for i, j in pairwise(tokens)],
                np.diff(until, axis=0, prepend=0), ids[0][last[0]] << 32 | ids[1][last[1]])

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of every text."""
        before = len(self._known)
        found = [self._pieces(text) if text else [] for text in texts]
        groups, counts, links = self._groups, self._counts, self._links
        new = list(islice(reversed(self._known), len(self._known) - before))[::-1]
        if new:
            added = self._align_pieces(new)
            groups += added[0]
            counts, links = np.concatenate([counts, added[1]]), np.concatenate([links, added[2]])
        unspelled = set(np.flatnonzero(counts[:, 2] == 0).tolist())
        if unspelled:
            found = [pieces if unspelled.isdisjoint(pieces) else [] for pieces in found]
        until = np.cumsum([0, *map(len, found)])
        pieces = np.fromiter(chain.from_iterable(found), np.int64, until[-1])
        own = counts[pieces]
        total = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(own, axis=0)])
        n_a, n_b, n_groups = np.diff(total[until], axis=0).T
        # A link's place among all: its piece's first one, and as many as it is behind that.
        first = (np.cumsum(counts[:, 2]) - counts[:, 2])[pieces] - total[:-1, 2]
        place = np.repeat(first, own[:, 2]) + np.arange(total[-1, 2])
        aligned = {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
                   "groups": pa.array([";".join(map(groups.__getitem__, x)) for x in found],
                                      pa.string()),
                   "links": pa.ListArray.from_arrays(pa.array(total[until, 2], pa.int32()),
                                                     pa.array(links[place]))}
        if new:
            size = sum(map(len, chain(new, added[0]))) + added[2].nbytes + _ENTRY * len(new)
            if size <= self._room:
                self._counts, self._links, self._room = counts, links, self._room - size
            else:
                del groups[before:]
                for piece in new:
                    del self._known[piece]
        return aligned


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner, which keeps its memory from task to task."""
    # Every core has a task of its own; threads of the tokenizer would compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_level_side(path_a), piece_side(path_b))


def align(documents: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """How the tokens of both sides group in every whole text.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups``
    (ids of the A and the B side: ``a1,a2|b1;a3|b2,b3``) and ``links`` (the last
    tokens of each group, A's id times 2**32 plus B's).  Names of special tokens in a
    text are plain text.

    NULL and empty texts have no tokens, and neither has a text that a tokenizer
    can't spell, such as one with U+2581, which stands for a space there.
    Repeated rows stay repeated; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_a, tokenizer_b)
        for batch in batches:
            first, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > _TEXT or i == batch.num_rows:
                    yield pa.RecordBatch.from_pydict(
                        {"doc_id": batch.column(0).slice(first, len(texts)), **aligner.align(texts)})
                    first, texts, size = i, [], 0

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, "
                                "links array<long>")


def in_slices(aligned: DataFrame) -> DataFrame:
    """``aligned`` with a row for each slice of a document's links; ``last`` marks its last one.

    Workers get a fixed number of rows at a time, and so not more for long documents.
    """
    rest = [F.col(f"`{name}`") for name in aligned.columns if name != "links"]
    first = F.sequence(F.lit(0), F.greatest(F.size("links") - 1, F.lit(0)), F.lit(_LINKS))
    return (aligned.select(*rest, "links", F.explode(first).alias("_first"))
            .select(*rest, F.slice("links", F.col("_first") + 1, _LINKS).alias("links"),
                    (F.col("_first") + _LINKS >= F.size("links")).alias("last")))


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with what the whole corpus says about each document's links.

    In place of ``links`` come ``n_links``, their number, ``n_best``, those that
    are the most frequent ones of their B token (ties included), and
    ``count_sum``, how often they occur in all documents, added up.
    ``aligned`` is read twice and should be stored.
    """
    counts = (aligned.select(F.explode("links").alias("link")).groupBy("link").count()
              .toPandas().sort_values("link"))
    most = counts.groupby(counts["link"] & 0xFFFFFFFF)["count"].transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (counts["link"].to_numpy(), counts["count"].to_numpy(), (counts["count"] == most).to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        # Totals of all slices so far, and those up to the last whole document.
        total = before = np.zeros((1, 3), np.int64)
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(known, links.flatten().to_numpy())
            sums = np.zeros((len(at) + 1, 3), np.int64)
            np.cumsum(np.stack([np.ones_like(at), best[at], count[at]], axis=1), axis=0, out=sums[1:])
            ends = np.cumsum(links.value_lengths().to_numpy())
            last = batch.column("last")
            until = np.concatenate([before, total + sums[ends[last.to_numpy(zero_copy_only=False)]]])
            total, before = total + sums[-1:], until[-1:]
            rest = batch.drop_columns(["links", "last"]).filter(last)
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *map(pa.array, np.diff(until, axis=0).T)],
                names=[*rest.schema.names, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in aligned.drop("links").schema)
    return in_slices(aligned).mapInArrow(run, f"{schema}, n_links long, n_best long, count_sum long")


def stored(aligned: DataFrame) -> DataFrame:
    """``aligned`` written to a new table in the session's shared folder."""
    spark = aligned.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/alignment-{uuid.uuid4().hex}"
    aligned.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
