"""The corpus operations applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm import (alignment, decontamination, language, language_model, licenses, mixing,
                       quality, resampling, simhash, substrings, token_files, toxicity)
from kopek.session import checkpoint_dir
from kopek.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(id_: Column, folds: int) -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.crc32(id_.cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its words inside benchmark passages of ten words, and the items hit."""
    found = decontamination.find_passages(read(spark, base_dir, "documents"),
                                          read(spark, base_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
                        .alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, base_dir, "documents")
    held_out = _fold(F.col("doc_id"), 3) == 1
    model = language.train(documents.where(~held_out))
    return (language.identify(documents, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage that several documents share, once for each of them."""
    return substrings.repeated_passages(read(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = licenses.find_licenses(read(spark, base_dir, "documents"))
    names, quoted = F.col("phrases.label"), F.col("spans.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"), joined(names).alias("base_labels"),
        joined(F.concat(names, quoted)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"), "spans")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    documents = read(spark, base_dir, "documents")
    held_out = _fold(F.col("doc_id"), 7) == 2
    model = language_model.train(documents.where(~held_out))
    return (language_model.score(documents, model)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and report each as read back from them."""
    files = token_files.write_tokens(read(spark, base_dir, "documents"), checkpoint_dir(spark),
                                     tokenizer_path())
    return token_files.read_documents(spark, files)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    cutoffs = quality.calibrate(documents, read(spark, base_dir, "labels"))
    return quality.judge(documents, cutoffs).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", quality.base_failed("stats").alias("base_failed"), "kept")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_counts(read(spark, base_dir, "documents"))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document align, and how common those links are."""
    aligned = alignment.align(read(spark, base_dir, "documents"), tokenizer_path(),
                              os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = alignment.stored(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.link_support(found).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_like_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for words that the benchmark uses; all others unranked."""
    return (resampling.importance_scores(read(spark, base_dir, "documents"),
                                         read(spark, base_dir, "benchmark"), order=1)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    documents, held_out = read(spark, base_dir, "documents"), _fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(documents, read(spark, base_dir, "labels").where(~held_out))
    return (toxicity.score_toxicity(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
