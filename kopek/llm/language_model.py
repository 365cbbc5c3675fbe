"""Scoring texts with a word-pair model whose exact counts lie in a table.

All words and word pairs of the training texts are counted, and none is left
out, however large the corpus.  N-grams are hashes of ``GRAM_BITS`` bits; among
ten billion of them, an unseen one is taken for another once in 200,000 times.
Ranges of hashes form ``buckets``, and the model is a table with one row per
bucket that holds the sorted n-grams and their counts.  Nothing that grows with
the corpus is broadcast or collected.

To score texts, some million words at a time become a chunk.  It asks every
bucket once for the counts of its different n-grams, so a frequent word costs a
chunk no more than a rare one.  The answers meet again with the chunk's words, as
numbers, which come from a second reading of the texts and pass no bucket.

The last bit of an n-gram tells words (0) from pairs (1).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kopek.session import checkpoint_dir

#: Pairs count as much as this many words drawn from the single-word model.
PRIOR = 1000.0
#: Bits of an n-gram's hash, its last bit included.
GRAM_BITS = 52
#: Buckets per shuffle partition at least, so that partitions come out even, and
#: characters of text per bucket at most, so that one's n-grams fit in memory.
SPREAD, FILLED = 8, 1 << 25
#: Words that a task sums at a time, and words of a chunk to score.
_FLUSH, _SCORED = 1 << 22, 1 << 21
_END = xxh3_64_intdigest(b"", 7)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _gram(hashes: np.ndarray, is_pair: int) -> np.ndarray:
    return hashes >> np.uint64(65 - GRAM_BITS) << np.uint64(1) | np.uint64(is_pair)


def word_grams(text: str | None) -> np.ndarray:
    """Hashes of a text's words, its end included.

    Words stand between ASCII white space, A-Z count as a-z.
    """
    words = (text or "").encode().lower().split()
    grams = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return _gram(np.append(grams, np.uint64(_END)), 0)


def pair_grams(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before, for whole texts in a row.

    The first word of a text follows the end of another.
    """
    return _gram(_mix(np.roll(words, 1) * np.uint64(3) + words), 1)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on, compressed; all first bytes, then all second ones and so on."""
    width = (int(numbers.max(initial=1)).bit_length() + 7) // 8
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    return (bytes([width]) + len(planes).to_bytes(7, "little")
            + pa.compress(planes, "zstd", asbytes=True))


def _unpack(data: bytes) -> np.ndarray:
    width, size = data[0], int.from_bytes(data[1:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(width, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :width] = planes.T
    return numbers.view("<u8").ravel()


def _pack_sorted(grams: np.ndarray, start: int) -> bytes:
    return _pack(np.diff(grams, prepend=np.uint64(start)))


def _unpack_sorted(data: bytes, start: int) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64) + np.uint64(start)


def _start(bucket: int, buckets: int) -> int:
    """The smallest n-gram of a bucket."""
    return (bucket << GRAM_BITS) // buckets


def _deal(grams: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, from, to) for the parts of sorted n-grams."""
    starts = np.array([_start(b, buckets) for b in range(buckets + 1)], np.uint64)
    edges = np.searchsorted(grams, starts).tolist()
    for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            yield bucket, a, b


@dataclass(frozen=True)
class LanguageModel:
    """Exact counts by bucket, and totals of the training texts."""

    table: DataFrame
    buckets: int
    tokens: int
    vocabulary: int

    def counts(self) -> DataFrame:
        """(gram, n) of every word and pair."""
        buckets = self.buckets

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    grams = _unpack_sorted(row["grams"], _start(row["bucket"], buckets))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.view(np.int64)),
                         pa.array(_unpack(row["counts"]).view(np.int64))], names=["gram", "n"])

        return self.table.select("bucket", "grams", "counts").mapInArrow(run, "gram long, n long")


def train(documents: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count every word and pair of the texts.

    Every row counts, NULL and empty texts as an end alone.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    size = documents.agg(F.sum(F.length(text_col))).first()[0] or 0
    buckets = max(SPREAD * int(spark.conf.get("spark.sql.shuffle.partitions")), size // FILLED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            words = np.concatenate(waiting)
            waiting.clear()
            grams, counts = np.unique(np.concatenate([words, pair_grams(words)]),
                                      return_counts=True)
            return pa.RecordBatch.from_pylist(
                [{"bucket": bucket, "grams": _pack_sorted(grams[a:b], _start(bucket, buckets)),
                  "counts": _pack(counts[a:b])} for bucket, a, b in _deal(grams, buckets)])

        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(word_grams(text.as_py()))
                size += len(waiting[-1])
                if size > _FLUSH:
                    yield flush()
                    size = 0
        if waiting:
            yield flush()

    def merge(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        start = _start(bucket, buckets)
        grams = np.concatenate([_unpack_sorted(x.as_py(), start) for x in rows["grams"]])
        counts = np.concatenate([_unpack(x.as_py()) for x in rows["counts"]])
        order = np.argsort(grams)
        grams = grams[order]
        first = np.flatnonzero(np.diff(grams, prepend=grams[0] + np.uint64(1)))
        grams, counts = grams[first], np.add.reduceat(counts[order], first)
        is_word = grams % np.uint64(2) == 0
        return pa.Table.from_pylist([{
            "bucket": bucket, "grams": _pack_sorted(grams, start), "counts": _pack(counts),
            "tokens": int(counts[is_word].sum()), "vocabulary": int(is_word.sum())}])

    table = (documents.select(F.col(text_col).alias("text"))
             .mapInArrow(count, "bucket long, grams binary, counts binary").groupBy("bucket")
             .applyInArrow(merge, "bucket long, grams binary, counts binary, tokens long, "
                                  "vocabulary long").checkpoint())
    totals = table.agg(F.sum("tokens").alias("tokens"), F.sum("vocabulary").alias("words")).first()
    return LanguageModel(table, buckets, totals.tokens or 0, totals.words or 0)


def score(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model and under its words alone.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those in
    the training texts), ``base_score`` (from counts of single words, plus
    one) and ``score``: there a pair's share among all that followed its first
    word is smoothed with the second word's own probability, which counts as
    ``PRIOR`` observations.

    A NULL or empty text is its end alone.  Repeated rows stay repeated.
    """
    buckets, total = model.buckets, model.tokens + model.vocabulary + 1
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    # Rows with ``grams`` ask a bucket; those with ``words`` are a chunk itself.
    asks = "chunk long, bucket long, grams binary"
    own = f"chunk long, words binary, places binary, sizes binary, ids array<{kind}>"

    def questions(chunk: int, texts: list[np.ndarray], _: pa.Array) -> pa.RecordBatch:
        words = np.concatenate(texts)
        grams = np.sort(np.concatenate([np.unique(words), np.unique(pair_grams(words))]))
        asked = [(bucket, _pack_sorted(grams[a:b], _start(bucket, buckets)))
                 for bucket, a, b in _deal(grams, buckets)]
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk] * len(asked), pa.int64()), pa.array([x for x, _ in asked], pa.int64()),
             pa.array([x for _, x in asked], pa.binary())], names=["chunk", "bucket", "grams"])

    def itself(chunk: int, texts: list[np.ndarray], doc_ids: pa.Array) -> pa.RecordBatch:
        known, places, often = np.unique(np.concatenate(texts), return_inverse=True,
                                         return_counts=True)
        by_rank = np.argsort(-often)  # frequent words get small numbers, which compress well
        packed = (known[by_rank], np.argsort(by_rank)[places], np.array(list(map(len, texts))))
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk], pa.int64()), *(pa.array([_pack(x)], pa.binary()) for x in packed),
             pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids)],
            names=["chunk", "words", "places", "sizes", "ids"])

    def split(batches: Iterator[pa.RecordBatch], tell: Callable) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            told = tell(chunk, waiting, pa.concat_arrays(ids))
            waiting.clear()
            ids.clear()
            return told

        chunk, waiting, ids, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column(1), 1):
                waiting.append(word_grams(text.as_py()))
                size += len(waiting[-1])
                if size > _SCORED or i == batch.num_rows:
                    ids.append(batch.column(0).slice(first, i - first))
                    first = i
                if size > _SCORED:
                    yield flush()
                    chunk, size = chunk + 1, 0
        if waiting:
            yield flush()

    def answer(key: tuple[pa.Scalar], asked: pa.Table, held: pa.Table) -> pa.Table:
        """``asked`` with counts in place of n-grams."""
        start = _start(key[0].as_py(), buckets)
        grams, counts = np.zeros(1, np.uint64), np.zeros(1, np.uint64)
        if held.num_rows:
            grams = _unpack_sorted(held["grams"][0].as_py(), start)
            counts = _unpack(held["counts"][0].as_py())

        def look_up(data: bytes) -> bytes:
            wanted = _unpack_sorted(data, start)
            at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
            return _pack(np.where(grams[at] == wanted, counts[at], np.uint64(0)))

        found = pa.array([look_up(x.as_py()) for x in asked["grams"]], pa.binary())
        return asked.set_column(asked.schema.get_field_index("grams"), "grams", found)

    def finish(answers: pa.Table, own: pa.Table) -> pa.Table:
        counts = np.concatenate([_unpack(x.as_py()) for x in answers.sort_by("bucket")["grams"]])
        known, places, sizes = (_unpack(own[name][0].as_py())
                                for name in ("words", "places", "sizes"))
        words = known[places]
        pairs, pair = np.unique(pair_grams(words), return_inverse=True)
        is_word = np.sort(np.concatenate([known, pairs])) % np.uint64(2) == 0
        if len(is_word) != len(counts):
            raise RuntimeError("the documents changed between two readings; store them first")
        word = counts[is_word][np.argsort(np.argsort(known))][places].astype(np.float64)
        before, both = np.roll(word, 1), counts[~is_word][pair]
        starts = np.cumsum(sizes) - sizes
        sums = lambda x: pa.array(np.add.reduceat(x, starts.astype(np.int64)))
        single = (word + 1) / total
        return pa.Table.from_arrays(
            [own["ids"].combine_chunks().flatten(), pa.array(sizes.astype(np.int64)),
             sums((word > 0).astype(np.int64)), sums(np.log10(single)),
             sums(np.log10((both + PRIOR * single) / (before + PRIOR)))],
            names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    answered = (rows.mapInArrow(lambda batches: split(batches, questions), asks).groupBy("bucket")
                .cogroup(model.table.select("bucket", "grams", "counts").groupBy("bucket"))
                .applyInArrow(answer, asks))
    return (answered.groupBy("chunk")
            .cogroup(rows.mapInArrow(lambda batches: split(batches, itself), own).groupBy("chunk"))
            .applyInArrow(finish, f"doc_id {kind}, n_tokens long, n_known long, base_score double, "
                                  "score double"))
