"""From raw documents to token files, in five stages.

Each stage takes a session, the documents that the one before it kept, and the
folder of the other tables.  All but the last return the columns of the
documents table.  ``run`` writes every stage's documents as Parquet into the
session's shared folder, so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kopek.llm import decontamination, mixing, quality, queries, simhash, token_files
from kopek.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, calibrated on the labelled ones."""
    return quality.keep_good(docs, queries.read(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle=4, max_bits=4)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.decontaminate(docs, queries.read(spark, sf_dir, "benchmark"), window=10)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their shares of words."""
    return mixing.mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files; return where each document lies in them."""
    files = token_files.write_tokens(docs, checkpoint_dir(spark), queries.tokenizer_path())
    return token_files.read_documents(spark, files)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("token files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the last one's result."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
