"""Finding benchmark passages in a corpus, and dropping the documents that hold them.

A benchmark item is cut into phrases of ``window`` consecutive words; an item
with fewer words is one phrase.  A document is contaminated where a phrase
stands in it word for word.

The search is a prefix-filtered set join.  A phrase is a set of short word
runs (shingles), and a place that contains the whole phrase contains each of
them, so one shingle suffices to find all candidates.  The rarest shingle of
each phrase in the corpus is taken: a phrase made mostly of common words still
gives few candidates.  The shingle's position in the phrase fixes where the
phrase would start; places where it would not fit into the document are
dropped, and the rest are compared word by word.

All of it is DataFrame operations.  The documents' words are read twice and
never shuffled: the benchmark's side is broadcast, in blocks of a fixed
number of phrases, and only found places travel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopek.llm.words import alnum_words, without_rows
from kopek.session import checkpoint_dir


def _shingle(words: Column, at: Column, length: int) -> Column:
    """Hash of the ``length`` words from position ``at`` (from 0)."""
    return F.xxhash64(F.lit(length), *[F.get(words, at + i) for i in range(length)])


def _phrases(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Each distinct phrase once, with the ids of the items that contain it."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                             alnum_words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (items.where(F.size("words") > 0)
            .select("item", F.explode(F.transform(
                starts, lambda at: F.slice("words", at, window))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item").alias("items")))


def _places(documents: DataFrame, lengths: list[int], id_col: str, text_col: str) -> DataFrame:
    """One row per word position and shingle length, and one behind the last word."""
    words = documents.select(F.col(id_col).alias("doc_id"),
                             F.xxhash64(text_col).alias("text_hash"),
                             alnum_words(F.col(text_col)).alias("words"))
    at = words.select("*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
    keys = [_shingle(F.col("words"), F.col("at"), n) for n in lengths]
    key = keys[0] if len(keys) == 1 else F.explode(F.array(*keys))
    return at.select("*", key.alias("key"))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                  shingle: int = 4, block: int = 200_000, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Per document, how many words lie in benchmark phrases and in which items.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``n_words``,
    ``n_hit`` (words inside any found phrase) and ``items`` (ids as sorted
    strings).  ``block`` bounds the phrases that are broadcast at once.

    A NULL or empty text has no words and no hits.  Equal rows give one row;
    rows that share an id but not the text are searched separately.  Items
    without words are never found; items without an id count under the empty
    id.  An empty benchmark finds nothing.  Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    phrases = _phrases(benchmark, window, item_id_col, item_text_col).checkpoint()
    sizes = phrases.select(F.least(F.size("phrase"), F.lit(shingle)).alias("n")).distinct()
    lengths = sorted(row.n for row in sizes.collect()) or [shingle]
    places = _places(documents, lengths, id_col, text_col)
    blocks = max(1, math.ceil(phrases.count() / block))

    def part(df: DataFrame, key: str, n: int) -> DataFrame:
        return F.broadcast(df if blocks == 1 else
                           df.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == n))

    # How often each shingle of the benchmark occurs in the documents.
    shingles = None
    for n in lengths:
        own = (phrases.where(F.least(F.size("phrase"), F.lit(shingle)) == n)
               .select("*", F.explode(F.sequence(F.lit(0), F.size("phrase") - n)).alias("offset"))
               .withColumn("key", _shingle(F.col("phrase"), F.col("offset"), n)))
        shingles = own if shingles is None else shingles.unionByName(own)
    keys = shingles.select("key").distinct()
    counts = None
    for n in range(blocks):
        found = places.select("key").join(part(keys, "key", n), "key").groupBy("key").count()
        counts = found if counts is None else counts.unionByName(found)

    # The rarest shingle of each phrase.  One that never occurs rules its phrase out.
    rarest = (shingles.join(counts, "key", "left")
              .groupBy("phrase").agg(
                  F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "key"))
                  .alias("rarest"), F.first("items").alias("items"))
              .where(F.col("rarest.n") > 0)
              .select("phrase", "items", "rarest.offset", "rarest.key").checkpoint())

    start, length = F.col("at") - F.col("offset"), F.size("phrase")
    is_hit = F.coalesce((start >= 0) & (start + length <= F.size("words"))
                        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length)
                           == F.col("phrase")), F.lit(False))
    hits = None
    for n in range(blocks):
        # The row behind the last word stays, so that every document is reported.
        found = (places.join(part(rarest, "key", n), "key", "left")
                 .where(is_hit | (F.col("at") == F.size("words")))
                 .select("doc_id", "text_hash", F.size("words").alias("n_words"),
                         F.when(is_hit, start).alias("start"),
                         F.when(is_hit, start + length).alias("end"),
                         F.when(is_hit, F.col("items")).alias("items")))
        hits = found if hits is None else hits.unionByName(found)

    before = (Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = F.coalesce(F.max("end").over(before), F.lit(0))
    new = F.greatest(F.col("end") - F.greatest("start", seen), F.lit(0))
    return (hits.withColumn("new", new)
            .groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").cast("long").alias("n_words"),
                 F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def decontaminate(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", **options) -> DataFrame:
    """``documents`` without those in which a benchmark phrase occurs; columns unchanged.

    Takes the options of ``find_passages``.  Repeated rows stay repeated.
    """
    found = (find_passages(documents, benchmark, id_col=id_col, text_col=text_col, **options)
             .where(F.col("n_hit") > 0)
             .select("doc_id", "text_hash").checkpoint())
    return without_rows(documents, found, id_col, text_col)
