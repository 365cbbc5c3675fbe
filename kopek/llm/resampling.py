"""Importance resampling: draw the documents whose n-grams look like a target corpus.

Runs of consecutive words are features, hashed into buckets.  A bucket's gain
is the logarithm of how much more common it is in the target than in the
documents; a document's weight adds up the gains of its features.  With Gumbel
noise from the document's id on top, the highest scores are a sample without
replacement in proportion to the weights' exponentials.

An n-gram's hash is its CRC-32, but no n-gram is read for it: each text is
scanned once for the running checksums at its words, and the checksum of any
stretch follows from the two at its ends.  CRC-32 is linear over GF(2), so the
earlier one, moved on by the stretch's length, cancels out of the later one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.operators.common import bounded_broadcast
from kopek.operators.maintenance import assign_surrogate_keys
from kopek.session import checkpoint_dir

BUCKETS = 10_000
#: Bytes of UTF-8 text: everything but ASCII letters, digits and non-ASCII parts words.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Words that are hashed at a time.
_BLOCK = 1 << 18


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit numbers, given by its values for each of their four bytes."""
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255]
            ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24])


def _shifts() -> np.ndarray:
    """The maps that move a checksum on by 1, 2, 4, 8 ... bytes."""
    numbers = np.arange(256, dtype=np.uint32)
    step = numbers.copy()
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    one = np.stack([step, *(numbers << np.uint32(8 * i) for i in range(3))])
    return np.stack(list(accumulate(range(31), lambda table, _: _apply(table, table), initial=one)))


_SHIFTS = _shifts()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What checksums add to those of texts that go on for ``lengths`` more bytes."""
    crcs = crcs.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        moved = np.flatnonzero(lengths >> bit & 1)
        crcs[moved] = _apply(_SHIFTS[bit], crcs[moved])
    return crcs


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 text; none for NULL."""
    return (text or b"").translate(_PLAIN).split()


def ngram_crcs(words: list[bytes], sizes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and document number of all runs of 1 to ``order`` words joined by a space.

    ``words`` are those of several documents in a row, ``sizes`` their number in each.
    """
    parts = [b" "] * (2 * len(words))
    parts[::2] = words
    running = np.fromiter(accumulate(parts, lambda crc, part: crc32(part, crc), initial=0),
                          np.uint32, len(parts) + 1)
    length = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(length + 1) - length - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found, owners = [], []
    for n in range(1, order + 1):
        count = max(0, len(words) - n + 1)
        first = np.flatnonzero(owner[:count] == owner[n - 1:])
        last = first + n - 1
        size = begins[last] + length[last] - begins[first]
        found.append(running[2 * last + 1] ^ shift(running[2 * first], size))
        owners.append(owner[first])
    return np.concatenate(found), np.concatenate(owners)


def _blocks(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of texts in a row and their number in each, some texts at a time."""
    words, sizes = [], []
    for text in texts.cast(pa.binary()):
        found = words_of(text.as_py())
        words += found
        sizes.append(len(found))
        if len(words) > _BLOCK:
            yield words, np.array(sizes)
            words, sizes = [], []
    yield words, np.array(sizes, np.int64)


def count_features(documents: DataFrame, order: int = 2, buckets: int = BUCKETS,
                   text_col: str = "text") -> np.ndarray:
    """Features of all texts by bucket; a fixed number of them, whatever the input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for words, sizes in _blocks(batch.column(0)):
                counts += np.bincount(ngram_crcs(words, sizes, order)[0] % buckets,
                                      minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])],
                                         names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in (documents.select(F.col(text_col).cast("string"))
                .mapInArrow(run, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of shares in the target and the documents, plus one each."""
    share = lambda counts: (counts + 1.0, float(counts.sum() + len(counts)))
    (t, all_t), (s, all_s) = share(target), share(documents)
    return np.floor(1000 * np.log(t * all_s / (s * all_t))).astype(np.int64)


def importance_scores(documents: DataFrame, target: DataFrame, order: int = 2,
                      buckets: int = BUCKETS, percent: int = 10, least_words: int = 20,
                      seed: str = "2024", id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Score every document by its likeness to ``target`` and rank those drawn.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``.  Of the documents with ``least_words`` words or more,
    ``percent`` in a hundred are drawn, those with the highest scores, ties to
    the smaller id; the others' rank is NULL.  The same seed draws the same.

    NULL and empty texts have no features and weight 0.  Rows that share an id
    share its noise and are ranked in any order; a NULL id counts as an empty
    one and comes first among ties.  An empty target makes rare features weigh
    more.  Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(
        count_features(documents, order, buckets, text_col),
        count_features(target, order, buckets, text_col)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words, sizes in _blocks(batch.column(1)):
                crcs, owner = ngram_crcs(words, sizes, order)
                order_ = np.argsort(owner, kind="stable") if order > 1 else slice(None)
                ends = np.cumsum(np.bincount(owner, minlength=len(sizes)))
                total = np.concatenate([[0], np.cumsum(gains.value[crcs % buckets][order_])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sizes)), pa.array(sizes),
                     pa.array(np.diff(ends, prepend=0)), pa.array(np.diff(total[ends], prepend=0))],
                    names=["doc_id", "n_words", "n_features", "weight"])
                at += len(sizes)

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    draw = F.conv(F.substring(F.sha2(F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296)))
    scored = (rows.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise).checkpoint())
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = assign_surrogate_keys(scored, [enough.desc(), F.desc("score"), F.asc("doc_id")], "rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(documents: DataFrame, target: DataFrame, id_col: str = "doc_id",
             **options: object) -> DataFrame:
    """The drawn ``documents``, all columns; see ``importance_scores``.  Ids must be unique."""
    drawn = (importance_scores(documents, target, id_col=id_col, **options)
             .where("rank IS NOT NULL").select(F.col("doc_id").alias(id_col)))
    return documents.join(bounded_broadcast(drawn), id_col, "left_semi")
