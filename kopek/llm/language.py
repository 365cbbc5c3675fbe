"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text on the executors.  The
counts become one matrix of log-probabilities (buckets x languages), whose
size is fixed by ``BUCKETS`` and ``MAX_LANGUAGES``; it is broadcast, and texts
are scored in numpy by adding up the rows of the n-grams they contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets of n-grams, a power of two.
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
MAX_LANGUAGES = 500
#: Label of texts without a letter.
UNDETERMINED = "und"
#: Characters that are hashed at a time, so that a very long text needs little memory.
_BLOCK = 1 << 16
#: ASCII characters other than letters count as a space.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their log-priors, and log-probabilities by bucket and language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text in lower case, block by block."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    for at in range(0, len(codes), _BLOCK):
        for order in ORDERS:
            block = codes[at:at + _BLOCK + order - 1]
            if len(block) < order:
                continue
            mixed = np.full(len(block) - order + 1, order, np.uint32)
            for i in range(order):
                mixed = (mixed ^ block[i:len(block) - order + 1 + i]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            yield mixed & np.uint32(BUCKETS - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, bucket, n) of a task's texts; bucket -1 counts the texts."""
    totals: dict[str, np.ndarray] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def settle(lang: str) -> None:
        if waiting[lang]:
            totals[lang][:BUCKETS] += np.bincount(np.concatenate(waiting[lang]),
                                                  minlength=BUCKETS)
        waiting[lang] = []

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in totals.items():
            settle(lang)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()),
                "bucket": pa.array(np.where(used == BUCKETS, -1, used), pa.int32()),
                "n": pa.array(counts[used], pa.int64())})
        totals.clear()
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                              strict=True):
            if lang not in totals:
                if len(totals) >= 64:
                    yield from flush()
                totals[lang], waiting[lang] = np.zeros(BUCKETS + 1, np.int64), []
            totals[lang][BUCKETS] += 1
            for buckets in ngram_buckets(text):
                waiting[lang].append(buckets)
            if sum(map(len, waiting[lang][-64:])) > 1 << 18 or len(waiting[lang]) > 512:
                settle(lang)
    yield from flush()


def train(documents: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from every row that has a language and a text.

    Without such rows the model knows no language.  More than
    ``MAX_LANGUAGES`` different labels raise a ValueError, as the matrix
    would outgrow the workers' memory.
    """
    rows = (documents.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    languages = sorted(r.lang for r in
                       rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different values in {lang_col}")
    texts, counts = np.zeros(len(languages)), np.zeros((BUCKETS, len(languages)))
    place = {lang: i for i, lang in enumerate(languages)}
    for row in (rows.mapInArrow(_count, "lang string, bucket int, n long")
                .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator()):
        if row.bucket < 0:
            texts[place[row.lang]] = row.n
        else:
            counts[row.bucket, place[row.lang]] = row.n
    smoothed = counts + 0.5
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())),
                         np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def classify(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """Most probable language and its posterior probability; ``und`` and 0 without a letter."""
    if not model.languages or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    total = model.prior.astype(np.float64)
    for buckets in ngram_buckets(text):
        total = total + model.weights[buckets].sum(axis=0, dtype=np.float64)
    best = int(np.argmax(total))
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row; only the text is looked at.

    A NULL text and a text without a letter get ``und``, as does every text
    when the model knows no language.  Ties go to the first language in order.
    Repeated rows stay repeated; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(shared.value, text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
