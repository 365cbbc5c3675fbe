"""Toxicity by compression distance.

Text that says what toxic texts say compresses better next to them.  Two
zstandard dictionaries are trained, one on ordinary texts and one on what
stands out in toxic ones.  Every window of a text is compressed twice: after the
ordinary dictionary alone, and after both.  The bytes that the toxic one saves are
the evidence, and thresholds calibrated on labelled texts that neither
dictionary has seen turn them into a probability.

What stands out are beginnings of words that occur in many more surroundings in
toxic texts than in others; copied passages count once.  For compression, the first
letters of words are written in capitals, so that the beginning of a word isn't
taken for the middle of another.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of either kind that are learned from, at most, and characters of one.
SAMPLE, LONGEST = 2000, 20_000
#: Words compressed together.
WINDOW = 40
#: Bytes of each dictionary.
SIZE = 500
#: What stands out does so at least this much as clearly as what does most.
CLEARLY = 0.35
#: Times that a beginning of a word counts for its dictionary, at most.
ALIKE = 40
_FORMAT = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_BTOPT, min_match=6, target_length=64, window_log=16,
    hash_log=12, chain_log=13, search_log=6, write_content_size=False, write_checksum=False,
    write_dict_id=False)


def _marked(word: str) -> str:
    return word[:3].upper() + word[3:]


def windows(text: str | None) -> list[bytes]:
    """A whole text in windows, one of them empty if it has no words."""
    words = [_marked(word) for word in (text or "").lower().split()]
    return [f" {' '.join(words[i:i + WINDOW])} ".encode()
            for i in range(0, max(1, len(words)), WINDOW)]


def _dictionary(samples: list[bytes]) -> bytes:
    """The ``SIZE`` bytes that a trained dictionary repeats most; all samples if they are few."""
    if sum(map(len, samples)) < 20 * SIZE or len(samples) < 20:
        return b"".join(samples)[-SIZE:]
    # Tables of a few hundred bytes stand in front of the content.
    return zstandard.train_dictionary(SIZE + 220, samples, k=64, d=6, level=3).as_bytes()[-SIZE:]


def _beginnings(word: str) -> set[str]:
    return {word[:n] for n in range(4, min(9, len(word)))} | {word}


def _standing_out(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Words, and beginnings of words, that are much more common in toxic texts."""
    counts, totals = [], []
    for texts in (toxic, ordinary):
        seen = set()
        for text in texts:
            words = re.findall(r"\w+", text.lower())
            seen.update(zip(["", *words], words, [*words[1:], ""]))
        begun = Counter()
        for word, n in Counter(word for _, word, _ in seen).items():
            for beginning in _beginnings(word):
                begun[beginning] += n
        counts.append(begun)
        totals.append(len(seen))
    share = totals[0] / max(1, sum(totals))
    excess = {}
    for word, n in counts[0].items():
        expected = (n + counts[1][word] + 1) * share
        excess[word] = (n - expected) / math.sqrt(expected)
    most = max(excess.values(), default=0)
    return {word for word, x in excess.items() if x > 0 and x >= CLEARLY * most}


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and weights of the evidence."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Probability that a text is toxic; holds the compressors of one process."""

    def __init__(self, model: ToxicityModel) -> None:
        self._weights, self._pair = model.weights, []
        for content in (model.ordinary, model.toxic + model.ordinary):
            # A dictionary under 8 bytes isn't one.
            known = zstandard.ZstdCompressionDict(content.rjust(8, b"\0"),
                                                  dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=_FORMAT)
            self._pair.append(zstandard.ZstdCompressor(compression_params=_FORMAT, dict_data=known))

    def evidence(self, text: str | None) -> tuple[float, ...]:
        """1, the largest and the mean saving of a window, and the logarithm of all savings."""
        alone, both = (zstd.compress for zstd in self._pair)
        saved = [len(alone(window)) - len(both(window)) for window in windows(text)]
        return (1.0, max(saved), sum(saved) / len(saved),
                math.log1p(sum(x for x in saved if x > 0)))

    def score(self, text: str | None) -> float:
        return float(_probability(np.array(self.evidence(text)) @ self._weights))


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrate(evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression in which row i stands for ``counts[i]`` texts."""
    weights, pull = np.zeros(evidence.shape[1]), np.diag([1e-6, *[1.0] * (evidence.shape[1] - 1)])
    for _ in range(50):
        p = _probability(evidence @ weights)
        bend = (evidence.T * (counts * np.maximum(p * (1 - p), 1e-6))) @ evidence + pull
        step = np.linalg.solve(bend, evidence.T @ (counts * (toxic - p)) - pull @ weights)
        weights = weights + np.clip(step, -2, 2)
    return weights


def train(documents: DataFrame, labels: DataFrame, label_col: str = "toxic",
          id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (id and 1 or 0) and the texts of the documents they name.

    At most ``sample`` labels of either kind are used, chosen by a hash of the
    id; texts over ``LONGEST`` characters, repeated ones and NULL are passed
    over.  With labels of one kind alone, every text gets nearly the same score.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .where(F.col("id").isNotNull() & F.col("toxic").isin(0, 1)))
    totals = {row.toxic: row.n for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [row for kind in (1, 0) for row in
              known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    chosen = documents.sparkSession.createDataFrame(chosen, known.schema)
    found = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .where(F.length("text") <= LONGEST)
             .join(F.broadcast(chosen), "id")  # 2 * sample rows at most
             .select("text", "toxic").distinct().collect())
    texts = [sorted(row.text for row in found if row.toxic == kind) for kind in (0, 1)]
    for kind in texts:
        random.Random(0).shuffle(kind)
    learned = [kind[::2] for kind in texts]

    stand_out, said = _standing_out(learned[1], learned[0]), Counter()
    for text in learned[1]:
        begun = (_beginnings(word) & stand_out for word in re.findall(r"\w+", text.lower()))
        said.update(max(words, key=len) for words in begun if words)
    # Alike often, or the trained dictionary would leave out what fewer texts say.
    said = [_marked(word) for word, n in sorted(said.items()) for _ in range(min(n, ALIKE))]
    random.Random(0).shuffle(said)
    model = ToxicityModel(
        _dictionary([f" {' '.join(said[i:i + 4])} ".encode() for i in range(0, len(said), 4)]),
        _dictionary([window for text in learned[0] for window in windows(text)]), np.zeros(4))
    scorer, held = model.scorer(), [kind[1::2] for kind in texts]
    evidence = np.array([scorer.evidence(text) for kind in held for text in kind]).reshape(-1, 4)
    sizes = list(map(len, held))
    counts = np.repeat([totals.get(kind, 0) / max(1, sizes[kind]) for kind in (0, 1)], sizes)
    counts *= len(counts) / max(1.0, counts.sum())
    return ToxicityModel(model.toxic, model.ordinary,
                         _calibrate(evidence, np.repeat([0.0, 1.0], sizes), counts))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, for every whole text.

    NULL and empty texts are scored as a text without evidence.  Repeated rows
    stay repeated; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer().score
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([score(text.as_py()) for text in batch.column(1)],
                                           pa.float64())], names=["doc_id", "score"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double")
