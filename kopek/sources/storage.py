"""Stored tables: versioned publishing, appends, merges and partitioned writes.

Tables live under one warehouse folder, which on a cluster must be shared
storage.  It is read from the session setting ``kopek.warehouse.dir``; when
that is unset it is ``<spark.checkpoint.dir>/warehouse``.

Publishing never overwrites data that readers or the same job read: every
version of a table is written completely to a folder of its own, and only
then is it entered in the warehouse's publish log.  Readers follow the log
to the newest complete version, so they see either the previous version or
the new one, never a partial or empty table, and a failed write leaves the
previous version published.  Tables that must change together are entered in
one file of the log, which appears whole or not at all.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.session import checkpoint_dir

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("note", T.StringType()),
])


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the stored tables (shared storage on a cluster)."""
    root = spark.conf.get("kopek.warehouse.dir", None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "warehouse")
    return root


def _log_path(root: str) -> str:
    return os.path.join(root, "publish_log")


def new_version_id() -> str:
    """A version name that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def published_entry(spark: SparkSession, root: str, name: str) -> Row | None:
    """The newest log entry of ``name``, or None when nothing is published."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return (log.where(F.col("table_name") == name)
            .orderBy(F.col("published_at").desc(), F.col("version").desc()).first())


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the currently published version of ``name``, or None."""
    entry = published_entry(spark, root, name)
    return entry["path"] if entry else None


def read_published(spark: SparkSession, root: str, name: str,
                   schema: T.StructType | None = None) -> DataFrame | None:
    """The published version of ``name``, or None when nothing is published."""
    path = published_path(spark, root, name)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_version(df: DataFrame, root: str, name: str,
                  partition_by: list[str] | None = None,
                  spread_by: list[str] | None = None) -> str:
    """Write ``df`` completely as a new, unpublished version; return its folder.

    For a partitioned write, ``spread_by`` names columns that split one
    partition value further: rows are range-partitioned by the partition
    columns and then these, so each task writes a contiguous slice and files
    stay few and even instead of one small file per task and value.
    """
    path = os.path.join(root, name, "versions", f"v={new_version_id()}")
    if partition_by and spread_by:
        df = df.repartitionByRange(*partition_by, *spread_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_together(spark: SparkSession, root: str, paths: dict[str, str],
                     row_count: int | None = None, note: str | None = None) -> None:
    """Point readers of all named tables at their complete versions in one step."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = spark.createDataFrame(
        [(name, os.path.basename(path), path, now, row_count, note)
         for name, path in paths.items()], LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(_log_path(root))


def publish(spark: SparkSession, root: str, name: str, path: str,
            row_count: int | None = None, note: str | None = None) -> None:
    """Point readers of ``name`` at the complete version in ``path``."""
    publish_together(spark, root, {name: path}, row_count, note)


def publish_version(spark: SparkSession, df: DataFrame, root: str, name: str,
                    partition_by: list[str] | None = None,
                    schema: T.StructType | None = None,
                    count_rows: bool = False,
                    spread_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version, publish it and return it read back.

    If the write fails, the exception propagates and the previous version
    stays published.  With ``count_rows`` the log records the row count,
    at the cost of one more scan of the new version.
    """
    path = write_version(df, root, name, partition_by, spread_by)
    stored = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    publish(spark, root, name, path, row_count=stored.count() if count_rows else None)
    return stored


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a stored table without rewriting the files already there."""
    df.write.mode("append").parquet(path)


def reset_tables(spark: SparkSession, root: str, names: list[str],
                 schemas_by_name: dict[str, T.StructType],
                 keys: dict[str, str]) -> DataFrame:
    """Empty the named tables together and restart their keys; report each table.

    Empty versions of all tables are written first and then published in one
    step, so a failure at any point leaves every table as it was.  Returns
    table_name, row_count (0) and next_id, the key the next inserted row gets
    (one more than the largest stored key, so 1 after a reset).
    """
    empty = {n: write_version(spark.createDataFrame([], schemas_by_name[n]), root, n)
             for n in names}
    publish_together(spark, root, empty, row_count=0, note="reset")
    rows = []
    for name in names:
        table = read_published(spark, root, name, schemas_by_name[name])
        rows.append(table.agg(F.lit(name).alias("table_name"),
                              F.count(F.lit(1)).alias("row_count"),
                              (F.coalesce(F.max(keys[name]), F.lit(0)) + 1)
                              .cast("bigint").alias("next_id")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
