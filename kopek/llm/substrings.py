"""Passages that repeat across documents, found by content-defined chunking.

Texts are cut where a rolling hash of the last bytes (a gear hash) says so, so
an insertion moves the chunks behind it but doesn't change them.  Chunks are
short, about 27 bytes, and many repeat by chance.  So from every chunk on, as
many are taken together as make up ``least`` bytes, and only such stretches are
compared: equal digests in different documents are repeats.  Stretches overlap
and join to longer passages.  The document with the smallest id keeps a
repeated stretch.

Digests are first reduced to those of more than one document, by a combining
aggregate, stored, and then joined with the stretches.  A passage that very many
documents share thus costs a few rows per task in the first step, and in the
second adaptive execution splits its rows over several tasks, which it can't do
beside an aggregate that isn't stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from kopek.llm.words import unused_name
from kopek.session import checkpoint_dir

#: A random number for each byte value.
GEAR = np.array([xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32)
#: A cut needs this many zero bits, and no other candidate in the ``SHORTEST`` bytes before.
ZERO_BITS, SHORTEST, LONGEST = 4, 8, 256
_BLOCK = 1 << 20


def cuts(raw: bytes) -> np.ndarray:
    """Ends of the chunks of UTF-8 text ``raw``, the last one its length."""
    found = []
    for at in range(0, len(raw), _BLOCK):
        begin = max(0, at - 15)
        rolling = GEAR[np.frombuffer(raw[begin:at + _BLOCK], np.uint8)]
        for shift in (1, 2, 4, 8):  # the sum over the last 16 bytes, each shifted by its age
            rolling[shift:] += rolling[:-shift] << np.uint32(shift)
        wanted = np.uint32(((1 << ZERO_BITS) - 1) << (16 - ZERO_BITS))
        ends = np.flatnonzero((rolling & wanted) == 0) + 1 + begin
        found.append(ends[ends > at])
    ends = np.concatenate([*found, [len(raw)]]) if raw else np.zeros(0, np.int64)
    ends = ends[np.diff(ends, prepend=-SHORTEST) >= SHORTEST]
    if not len(ends) or ends[-1] != len(raw):
        ends = np.append(ends, len(raw)) if raw else ends
    gaps = np.diff(ends, prepend=0)
    if len(gaps) and gaps.max() > LONGEST:
        more = [np.arange(end - gap + LONGEST, end, LONGEST)
                for end, gap in zip(ends[gaps > LONGEST], gaps[gaps > LONGEST], strict=True)]
        ends = np.union1d(ends, np.concatenate(more))
    data = np.frombuffer(raw + b" ", np.uint8)
    for _ in range(3):  # never inside a character
        ends = ends + ((data[ends] & 0xC0) == 0x80)
    return np.unique(ends)


def _stretches(documents: DataFrame, least: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, digest, start, size) of the fewest chunks with ``least`` bytes, from each chunk on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                raw = (text.as_py() or "").encode()
                if not raw:
                    continue
                ends = cuts(raw)
                starts = np.concatenate([[0], ends[:-1]])
                last = np.searchsorted(ends, starts + least)
                starts, ends = starts[last < len(ends)], ends[last[last < len(ends)]]
                digests = np.fromiter(
                    (xxh3_64_intdigest(raw[a:b]) for a, b in
                     zip(starts.tolist(), ends.tolist(), strict=True)), np.uint64, len(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(ends), row))),
                     pa.array(digests.view(np.int64)), pa.array(starts.astype(np.int32)),
                     pa.array((ends - starts).astype(np.int32))],
                    names=["doc_id", "digest", "start", "size"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, digest long, start int, size int")


def repeated_passages(documents: DataFrame, least: int = 120, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per repeated passage and document that has it.

    Returns ``doc_id``, ``start`` and ``size`` (bytes of the UTF-8 text),
    ``first_doc_id`` (the smallest id with a part of the passage) and
    ``removed``, false where the document is that first one.  Every part of a
    passage lies in ``least`` bytes that another document has in one piece.
    Where earlier documents have such pieces of a passage, these are removed,
    and of the rest what still makes up ``least`` bytes is kept as a passage.

    Rows that share an id are one document, and passages repeated within one
    document alone don't count.  Rows without an id are left out; NULL and
    empty texts have no passages.  Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    stretches = _stretches(documents.where(F.col(id_col).isNotNull()), least, id_col, text_col)
    shared = (stretches.groupBy("digest")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where(F.col("first") != F.col("last")).select("digest", "first").checkpoint())
    found = (stretches.join(shared, "digest")
             .select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"), "first",
                     (F.col("first") != F.col("doc_id")).alias("removed")))
    # Of a kept stretch, only what no removed one covers.
    along = Window.partitionBy("doc_id").orderBy("start")
    covered = F.max(F.when(F.col("removed"), F.col("end"))).over(
        along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = F.min(F.when(F.col("removed"), F.col("start"))).over(
        along.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = (found.withColumn("covered", covered).withColumn("ahead", ahead)
             .select("doc_id", "first", "removed",
                     F.when(F.col("removed"), F.col("start"))
                     .otherwise(F.greatest("start", "covered")).alias("start"),
                     F.when(F.col("removed"), F.col("end"))
                     .otherwise(F.least("end", "ahead")).alias("end"))
             .where(F.col("start") < F.col("end")))
    order = Window.partitionBy("doc_id", "removed").orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    return (found.withColumn("begins", begins)
            .withColumn("passage", F.sum("begins").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("doc_id", "removed", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min("first").alias("first_doc_id"))
            .withColumn("size", F.col("end") - F.col("start")).where(F.col("size") >= least)
            .select("doc_id", "start", "size", "first_doc_id", "removed"))


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str | None, parts: np.ndarray | None) -> str | None:
        if text is None or parts is None:
            return text
        raw, at, left = text.encode(), 0, []
        for part in sorted(parts, key=lambda p: p["start"]):
            left.append(raw[at:part["start"]])
            at = part["start"] + part["size"]
        return b"".join([*left, raw[at:]]).decode()

    return pd.Series([cut(*row) for row in zip(texts, spans, strict=True)], dtype=object)


def remove_repeats(documents: DataFrame, least: int = 120, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut out of all texts but the first that has them.

    Other columns and the number of rows stay.  Ids must be unique, as spans
    refer to them.
    """
    spans = unused_name(documents, "spans")
    found = (repeated_passages(documents, least, id_col, text_col).where("removed")
             .groupBy(F.col("doc_id").alias(id_col))
             .agg(F.collect_list(F.struct("start", "size")).alias(spans)))
    return (documents.join(found, id_col, "left")
            .withColumn(text_col, _without(F.col(text_col), F.col(spans)))
            .select(*documents.columns))
