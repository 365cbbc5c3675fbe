"""Tokenised corpora as Arrow files of equal-length sequences.

The documents' token ids, each document closed by an end id, form one stream in
order of document id.  Every task writes a contiguous piece of it to a file of
its own: an Arrow IPC file whose rows are fixed-size lists, ``ids`` (16 or 32
bits each, as the vocabulary needs) and ``mask`` (a bit each: true for a token,
false for the padding behind the file's last one).  Rows have equal length and
aren't compressed, so a reader that maps the file into memory gets any sequence
without copying or decoding.  Beside each file lies
``<name>.documents.arrow`` with every document's id, first token and length.

File names carry the attempt that wrote them, and the returned list names only
files of successful attempts: a repeated task can't damage what another wrote.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kopek.session import checkpoint_dir

END = 2
SEQUENCE = 1024
#: Sequences per Arrow batch.
BATCH = 256
#: Bytes of encoded pieces that a worker remembers, and what one takes besides its text.
MEMORY, _ENTRY = 1 << 26, 190


class Encoder:
    """Byte-level BPE with a memory of the pieces it has seen.

    The tokenizer never joins characters across a space that is followed by
    anything else than white space, so a text can be cut before such spaces
    and each distinct piece encoded once.
    """

    _CUT = re.compile(r" (?=\S)")

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are plain text
        names = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        self._start_memory(["Ġ" == (name or "")[:1] for name in names])

    def _start_memory(self, opens: list[bool]) -> None:
        """``opens`` says for each token whether it begins with a space."""
        self.type = np.dtype("<u2" if len(opens) <= 1 << 16 else "<u4")
        self._opens, self._room = np.array(opens), MEMORY
        self._known: dict[str, bytes] = {}

    def _plain(self, text: str) -> np.ndarray:
        [found] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, self.type)

    def _each(self, pieces: list[str]) -> list[bytes]:
        """Token ids of every piece behind a space, encoded together where none has another."""
        ids = self._plain(" ".join(["", *pieces]))
        starts = np.flatnonzero(self._opens[ids]) * self.type.itemsize
        if len(starts) != len(pieces) or any(" " in piece for piece in pieces):
            return [self._plain(" " + piece).tobytes() for piece in pieces]
        raw, starts = ids.tobytes(), [*starts.tolist(), ids.nbytes]
        return [raw[i:j] for i, j in pairwise(starts)]

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian integers of ``type``; none for NULL."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        found = list(map(self._known.get, rest))
        if None in found:
            new = {piece for piece, ids in zip(rest, found, strict=True) if ids is None}
            if any(not piece or piece[0].isspace() for piece in new):
                # Not every space may be cut at; such pieces are never remembered.
                first, *rest = self._CUT.split(text)
                new = {piece for piece in rest if piece not in self._known}
            new = list(new)
            fresh = dict(zip(new, self._each(new), strict=True)) if new else {}
            found = [self._known.get(piece) or fresh[piece] for piece in rest]
            if self._room > 0:
                self._known.update(fresh)
                self._room -= sum(map(len, new)) + _ENTRY * len(new)
        return b"".join([self._plain(first).tobytes(), *found])

    def count(self, text: str | None) -> int:
        """Number of tokens of a text."""
        return len(self.encode(text)) // self.type.itemsize


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder, which keeps its memory from task to task."""
    # Every core has a task of its own; threads of the tokenizer would compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder: a plain path, ``file:`` or any URI Arrow knows."""
    if re.match(r"file:|/", folder):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class _Writer:
    """One token file and its list of documents, written batch by batch."""

    def __init__(self, folder: str, name: str, sequence: int, token: np.dtype,
                 id_type: pa.DataType) -> None:
        self._fs, base = _open(folder)
        self.path, self._sequence = f"{base}/{name}.arrow", sequence
        self._token = token
        self._schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(token), sequence),
                                  "mask": pa.list_(pa.bool_(), sequence)})
        self._documents = pa.schema({"doc_id": id_type, "start": pa.int64(),
                                     "n_tokens": pa.int64()})
        self._streams = [self._fs.open_output_stream(p) for p in
                         (self.path, f"{base}/{name}.documents.arrow")]
        self._files = [pa.ipc.new_file(s, schema) for s, schema in
                       zip(self._streams, (self._schema, self._documents), strict=True)]
        self._waiting, self.tokens = bytearray(), 0

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self._sequence
        mask = np.ones(len(ids), bool)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(np.pad(x, (0, padding))),
                                                     self._sequence) for x in (ids, mask)]
        self._files[0].write_batch(pa.RecordBatch.from_arrays(columns, schema=self._schema))

    def add(self, doc_ids: pa.Array, encoded: Iterator[bytes]) -> None:
        starts, lengths = [], []
        width = self._token.itemsize
        batch = width * self._sequence * BATCH
        for ids in encoded:
            starts.append(self.tokens)
            lengths.append(len(ids) // width)
            self.tokens += len(ids) // width
            self._waiting += ids
            if len(self._waiting) >= batch:
                whole = len(self._waiting) // batch * batch
                for at in range(0, whole, batch):
                    self._write(np.frombuffer(bytes(self._waiting[at:at + batch]), self._token))
                del self._waiting[:whole]
        self._files[1].write_batch(pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
            schema=self._documents))

    def close(self) -> None:
        if self._waiting:
            self._write(np.frombuffer(bytes(self._waiting), self._token))
        for x in (*self._files, *self._streams):
            x.close()


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, sequence: int = SEQUENCE,
                 end: int = END, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write token files into a new folder below ``folder``; return the list of them.

    One row per file, in order: ``part``, ``path``, ``n_documents``,
    ``n_tokens`` and ``start`` (tokens in all files before).  ``folder`` must
    be seen by all executors, ``tokenizer`` is a tokenizer file that each of
    them has.  A NULL or empty text is its end id alone.  NULL ids come first;
    rows that share an id follow each other in any order.  An empty table gives no file.
    """
    checkpoint_dir(documents.sparkSession)
    target = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, documents_ = TaskContext.get(), None, 0
        encode, token = encoder(tokenizer).encode, encoder(tokenizer).type
        stop = np.array([end], token).tobytes()
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                files, path = _open(target)
                files.create_dir(path, recursive=True)
                writer = _Writer(target, f"part-{task.partitionId():06d}-{task.taskAttemptId()}",
                                 sequence, token, batch.column(0).type)
            writer.add(batch.column(0), (encode(text.as_py()) + stop for text in batch.column(1)))
            documents_ += batch.num_rows
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "part": task.partitionId(), "path": writer.path, "n_documents": documents_,
                "n_tokens": writer.tokens}])

    written = (documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(run, "part long, path string, n_documents long, n_tokens long")
               .checkpoint())
    # One small row per file: their running total is made here.
    rows, start = [], 0
    for row in written.orderBy("part").collect():
        rows.append((*row, start))
        start += row.n_tokens
    return documents.sparkSession.createDataFrame(
        rows, "part long, path string, n_documents long, n_tokens long, start long")


def read_sequence(path: str, number: int) -> tuple[pa.Array, pa.Array]:
    """Ids and mask of one sequence of a local file, as views of the mapped file."""
    batches = pa.ipc.open_file(pa.memory_map(path))
    batch = batches.get_batch(number // BATCH)
    size, row = batch.column(0).type.list_size, number % BATCH
    return tuple(column.values.slice(row * size, size) for column in batch.columns)


def _tokens(source: pa.NativeFile) -> Iterator[np.ndarray]:
    """The ids of a token file in order, without padding."""
    batches = pa.ipc.open_file(source)
    for i in range(batches.num_record_batches):
        ids, mask = (column.values for column in batches.get_batch(i).columns)
        yield ids.to_numpy()[:mask.true_count]


def read_documents(spark: SparkSession, files: DataFrame, id_type: str = "long") -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``files`` is what ``write_tokens`` returned; ``start`` counts all tokens
    before the document, ``ids_crc32`` is the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, before in ((p, s) for batch in batches for p, s in
                             zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            files_, path = _open(path)
            with (files_.open_input_file(path) as source, files_.open_input_file(
                    path.removesuffix(".arrow") + ".documents.arrow") as listed):
                stream, ids = _tokens(source), np.zeros(0, np.uint32)
                documents = pa.ipc.open_file(listed)
                for i in range(documents.num_record_batches):
                    batch, sums = documents.get_batch(i), []
                    for left in batch.column(2).to_pylist():
                        crc = 0
                        while left:
                            if not len(ids):
                                ids = next(stream)
                            crc = zlib.crc32(ids[:left].astype("<u4").tobytes(), crc)
                            left, ids = left - len(ids[:left]), ids[left:]
                        sums.append(crc)
                    starts = batch.column(1).to_numpy() + before
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(starts), batch.column(2),
                         pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    return (files.select("path", "start").repartition(max(1, files.count()), "path")
            .mapInArrow(run, schema))
