"""Mixing sources to target weights, by words.

Each source gets a share of the mix by its weight, but no more than
``max_epochs`` times its own words; what it can't use goes to the others.
Whole epochs come first: a source that is to give 1.4 times its words gives
every document once.  The remaining 0.4 are a weighted sample without
replacement after Efraimidis and Spirakis (2006): every document draws
u^(1/weight) from its id, and the largest draws are taken until the source's
budget is spent.

The sample is not sorted as a whole.  Draws fall into narrow ranges, on a
logarithmic scale that spreads them alike for large and small weights;
the words per range show in which one the budget ends, and only that range is
put in order.  What has to be known in the end is one cut per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopek.llm.words import SPACED_WORD, unused_name
from kopek.operators.common import bounded_broadcast
from kopek.session import checkpoint_dir

#: Ranges per unit of a draw; the fullest holds about 0.04% of the documents of one weight.
BINS = 1024
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def clean_share(text: Column) -> Column:
    """Quality weight from 0.05 to 1: less for texts full of symbols."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.greatest(1 - 10 * symbols / F.greatest(F.length(text), F.lit(1)), F.lit(0.05))


def targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
            max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``), one row per source.

    ``share`` times all words are divided by weight, no source above
    ``max_epochs`` times its size.  Sources are few, so they are put in order
    in one task.  Filling them in order of size per weight, the level (words
    per unit of weight) of those not yet full is highest where the division
    comes out even.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limits = (totals.withColumn("weight", weight.cast("double"))
              .withColumn("limit", max_epochs * F.col("source_size")))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0.0))
    open_ = F.sum("weight").over(filling.rowsBetween(Window.currentRow,
                                                     Window.unboundedFollowing))
    all_ = Window.partitionBy()
    words = F.least(share * F.sum("source_size").over(all_), F.sum("limit").over(all_))
    return (limits.withColumn("level", (words - full) / open_)
            .withColumn("level", F.max("level").over(all_))
            .select("source", "source_size",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _draw(id_: Column, weight: Column, seed: int) -> Column:
    """Logarithm of -ln(u)/weight, the same on every run; small values are taken first."""
    u = (F.pmod(F.xxhash64(F.lit(seed), id_), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.log(-F.log(u)) - F.log(weight)


def _copies(size: Column, at: Column) -> Column:
    """How often the mix has a document, from its source's epochs and cut."""
    bin_ = F.floor(at * BINS)
    sampled = (bin_ < F.col("m.bin")) | F.coalesce((bin_ == F.col("m.bin"))
                                                   & (at <= F.col("m.cut")), F.lit(False))
    return F.when(size > 0, F.col("m.epochs") + sampled.cast("int")).otherwise(0).cast("int")


def plan(sized: DataFrame, **options) -> DataFrame:
    """One row per source: its size, target, whole epochs, and where its sample ends.

    ``sized`` has ``source``, ``size`` and ``at`` (the draw), and is read
    several times.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    goal = (targets(totals, **options)
            .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif(
                F.col("source_size"), F.lit(0))), F.lit(0)))
            .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    goal = goal.checkpoint()
    bins = (sized.groupBy("source", F.floor(F.col("at") * BINS).alias("bin"))
            .agg(F.sum("size").alias("words")))
    order = Window.partitionBy("source").orderBy("bin")
    ends = (bins.withColumn("upto", F.sum("words").over(order)).alias("b")
            .join(bounded_broadcast(goal).alias("g"), F.col("b.source").eqNullSafe(F.col("g.source")))
            .where(F.col("upto") > F.col("budget"))
            .groupBy("b.source").agg(F.min_by(F.struct(
                "bin", (F.col("budget") - F.col("upto") + F.col("words")).alias("left")), "bin")
                .alias("end")).select("source", "end.*").checkpoint())
    inside = (sized.alias("s").join(bounded_broadcast(ends).alias("e"),
                                    F.col("s.source").eqNullSafe(F.col("e.source"))
                                    & (F.floor(F.col("s.at") * BINS) == F.col("e.bin")))
              .select("s.*", "e.left"))
    # A document is taken if that brings the source closer to its target.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("at"))
    cuts = (inside.withColumn("middle", running - F.col("size") / 2)
            .where(F.col("middle") <= F.col("left"))
            .groupBy("source").agg(F.max("at").alias("cut")))
    return (goal.alias("g")
            .join(ends.alias("e"), F.col("g.source").eqNullSafe(F.col("e.source")), "left")
            .join(cuts.alias("c"), F.col("g.source").eqNullSafe(F.col("c.source")), "left")
            .select("g.source", "source_size", "target", "epochs",
                    F.coalesce("bin", F.lit(1 << 62)).alias("bin"), "cut").checkpoint())


def _sized(documents: DataFrame, weight: Column | None, seed: int, id_col: str, text_col: str,
           source_col: str) -> DataFrame:
    text = F.col(text_col)
    return documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(text).alias("size"),
        _draw(F.col(id_col), clean_share(text) if weight is None else weight, seed).alias("at"))


def mix_counts(documents: DataFrame, weight: Column | None = None, seed: int = 1,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               **options) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``, and ``taken`` words.

    ``weight`` is a document's quality weight above 0 (default
    ``clean_share``).  ``options`` are those of ``targets``.  A NULL or empty
    text has size 0 and is never taken; a NULL source is a source of its own.
    Rows that share an id draw the same number and are taken together.
    """
    checkpoint_dir(documents.sparkSession)
    sized = _sized(documents, weight, seed, id_col, text_col, source_col).checkpoint()
    return (sized.alias("s").join(bounded_broadcast(plan(sized, **options)).alias("m"),
                                  F.col("s.source").eqNullSafe(F.col("m.source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * _copies(F.col("size"), F.col("at"))).alias("taken")))


def mix(documents: DataFrame, weight: Column | None = None, seed: int = 1,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns unchanged."""
    checkpoint_dir(documents.sparkSession)
    sized = _sized(documents, weight, seed, id_col, text_col, source_col)
    cuts = bounded_broadcast(plan(sized.select("source", "size", "at").checkpoint(), **options))
    copy = unused_name(documents, "copy")
    text = F.col(f"d.{text_col}")
    at = _draw(F.col(f"d.{id_col}"), clean_share(text) if weight is None else weight, seed)
    copies = _copies(word_count(text), at)
    return (documents.alias("d").join(cuts.alias("m"),
                                      F.col(f"d.{source_col}").eqNullSafe(F.col("m.source")))
            .select("d.*", F.explode(F.array_repeat(F.lit(0), copies)).alias(copy)).drop(copy))
