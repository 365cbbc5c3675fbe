"""Quality rules with risk-controlled cutoffs.

Every rule measures one flaw of a text as a level from 0 to ``LEVELS``: the
share of marks, capitals, repeated lines and repeated phrases.  A document is
rejected when a level reaches the rule's cutoff for its stratum (by default
its language).

Cutoffs are chosen on labelled documents so that few good ones are lost.  An
exact binomial test asks of a cutoff whether its rate of false rejections is
below the allowed one.  The error probability is shared among all strata and
rules (Bonferroni).  Within a rule, cutoffs are tested from the most lenient on
until one fails; in such a fixed sequence each may use the whole share.  So all
chosen cutoffs keep their promise together.  Of those that pass, the one that
separates bad from good documents best is taken; where none passes or none
helps, the rule stays off.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.llm.words import unused_name
from kopek.operators.common import bounded_broadcast

LEVELS = 50
#: Words of a phrase whose repetition counts.
PHRASE = 8
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_marks", "n_capitals"]
_SPACES, _SYMBOLS = list(b" \t\n\v\f\r"), list(b"#*$%&|<>")
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]


def repeated_words(words: list[bytes], length: int = PHRASE) -> int:
    """Words that lie in a run of ``length`` words which occurs at least twice."""
    n = len(words) - length + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=starts[-1] + length), length).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``text_stats`` for one text; all zero for NULL."""
    raw = (text or "").encode()
    count = np.zeros(256, np.int64)
    for at in range(0, len(raw), 1 << 20):
        count += np.bincount(np.frombuffer(raw[at:at + (1 << 20)], np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    words = raw.split()
    characters = len(raw) - count[0x80:0xC0].sum()
    return (len(words), int(characters - count[_SPACES].sum()), int(count[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            int(count[_MARKS].sum()), int(count[65:91].sum()))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _STATS]))
def _text_stats(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=_STATS)


#: A struct of counts for a text column.  Declared nondeterministic so that a
#: filter on the counts doesn't make Spark run it a second time.
text_stats = _text_stats.asNondeterministic()


def base_failed(stats: str) -> Column:
    """Too short, or more than 30% of its words in repeated phrases."""
    words = F.col(f"{stats}.n_words")
    return (words < 20) | (100 * F.col(f"{stats}.n_repeat_words") > 30 * words)


def _levels(stats: str) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        of = F.greatest(F.col(f"{stats}.{whole}"), F.lit(1))
        return F.least(F.floor(LEVELS * F.col(f"{stats}.{part}") / of), F.lit(LEVELS))

    return {"marks": share("n_marks", "word_chars"), "capitals": share("n_capitals", "word_chars"),
            "repeated_lines": share("n_dup_lines", "n_lines"),
            "repeated_phrases": share("n_repeat_words", "n_words")}


RULES = ("marks", "capitals", "repeated_lines", "repeated_phrases")


def binomial_tail(k: int, n: int, rate: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``rate``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1, dtype=np.float64)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - i + 1) / i))])
    logs += np.arange(k + 1) * math.log(rate) + (n - np.arange(k + 1)) * math.log1p(-rate)
    top = logs.max()
    return min(1.0, float(np.exp(top) * np.exp(logs - top).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, allowed: float, error: float) -> int | None:
    """Cutoff for one rule from the numbers of good and bad documents at each level.

    A cutoff passes if the chance of seeing so few rejected good documents,
    were the true rate above ``allowed``, is at most ``error``.  Among those
    that pass, the largest surplus of rejected bad over rejected good
    documents wins, and of equals the most lenient.
    """
    lost, caught = good[::-1].cumsum()[::-1], bad[::-1].cumsum()[::-1]
    best, gain = None, 0
    for cut in range(len(good) - 1, 0, -1):
        if binomial_tail(int(lost[cut]), int(good.sum()), allowed) > error:
            break
        if caught[cut] - lost[cut] > gain:
            best, gain = cut, caught[cut] - lost[cut]
    return best


def calibrate(documents: DataFrame, labels: DataFrame, stratum_col: str = "lang",
              false_rejections: float = 0.05, error: float = 0.05, id_col: str = "doc_id",
              text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Cutoffs per stratum: ``stratum`` and one column for each of ``RULES`` (NULL: off).

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; NULL is
    ignored).  All labelled documents are used.  With probability
    1 - ``error``, no stratum loses more than the share ``false_rejections`` of
    its good documents to the rules.  Strata with too few labelled documents to
    prove that are taken together: they share their cutoffs, and the promise holds
    for all of them as one.  If even those are too few, they get no cutoff.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
             .where(F.col("good").isNotNull()))
    rows = (documents.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                             F.col(text_col).alias("text"))
            .join(bounded_broadcast(known), "id")
            .select("stratum", "good", text_stats("text").alias("stats"))
            .where(~base_failed("stats")))
    levels = F.array(*[F.struct(F.lit(i).alias("rule"), level.cast("int").alias("level"))
                       for i, level in enumerate(_levels("stats").values())])
    counts: dict[str | None, np.ndarray] = {}
    for row in (rows.select("stratum", "good", F.inline(levels))
                .groupBy("stratum", "rule", "level", (F.col("good") > 0).alias("good"))
                .count().toLocalIterator()):
        counts.setdefault(row.stratum, np.zeros((len(RULES), 2, LEVELS + 1), np.int64))[
            row.rule, int(row.good), row.level] = row["count"]
    allowed, share = false_rejections / len(RULES), error / max(1, len(counts) * len(RULES))
    # Strata that could prove no cutoff alone are judged together.
    small = [stratum for stratum, table in counts.items()
             if binomial_tail(0, int(table[0, 1].sum()), allowed) > share]
    groups = [([stratum], table) for stratum, table in counts.items() if stratum not in small]
    if small:
        groups.append((small, sum(counts[stratum] for stratum in small)))
    share = error / max(1, len(groups) * len(RULES))
    chosen = []
    for strata, table in groups:
        cuts = [choose_cutoff(rule[1], rule[0], allowed, share) for rule in table]
        chosen += [(stratum, *cuts) for stratum in strata]
    kind = documents.schema[stratum_col].dataType.simpleString()
    return documents.sparkSession.createDataFrame(
        chosen, f"stratum {kind}, " + ", ".join(f"{rule} int" for rule in RULES))


def judge(documents: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang",
          text_col: str = "text", stats: str = "stats", kept: str = "kept") -> DataFrame:
    """``documents`` with its counts (struct ``stats``) and verdict (boolean ``kept``).

    A document is kept unless it fails the base rules or a rule of its
    stratum; a stratum without cutoffs, NULL included, has only the base
    rules.  A NULL or empty text has no words and fails.  Rows and their other
    columns stay as they are.
    """
    levels = _levels(f"d.{stats}")
    flawed = reduce(lambda a, b: a | b, [
        F.coalesce(levels[rule] >= F.col(f"c.{rule}"), F.lit(False)) for rule in RULES])
    return (documents.withColumn(stats, text_stats(text_col)).alias("d")
            .join(bounded_broadcast(cutoffs).alias("c"),
                  F.col(f"d.{stratum_col}").eqNullSafe(F.col("c.stratum")), "left")
            .select("d.*", (~base_failed(f"d.{stats}") & ~flawed).alias(kept)))


def keep_good(documents: DataFrame, labels: DataFrame, stratum_col: str = "lang",
              text_col: str = "text", **options) -> DataFrame:
    """The documents that all rules keep, with their columns unchanged."""
    cutoffs = calibrate(documents, labels, stratum_col, text_col=text_col, **options)
    stats, kept = unused_name(documents, "stats"), unused_name(documents, "kept")
    return (judge(documents, cutoffs, stratum_col, text_col, stats, kept)
            .where(F.col(kept)).drop(stats, kept))
