"""Sources and replay-safe sinks shared by the streaming jobs.

Every sink writes micro-batch ``N`` to its own folder ``batch=N`` and
overwrites only that folder, so a micro-batch that is replayed after a
failure replaces its own output instead of adding to it.  Progress and
operator state live in the query's checkpoint folder, so a stopped query
restarted on the same checkpoint continues where it stopped.

A sink that keeps rows current, such as balances, stores what each micro-batch
changed, and now and then a snapshot of all current rows.  Readers take the
newest snapshot and the changes since.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.sources import storage

BATCH_COL = "batch"
#: Micro-batches between two snapshots of a sink that keeps rows current.
SNAPSHOT_EVERY = 50


def _status(spark: SparkSession, path: str):
    """The file or folder at ``path`` on whatever file system that names; None if missing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place) if files.exists(place) else None


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder, or one file), as a stream.

    A single stored file is read through its folder with a file-name filter,
    since a streaming source must watch a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = _status(spark, path)
    if status is not None and status.isFile():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(df: DataFrame, sink: str, batch_id: int, part: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt."""
    folder = os.path.join(sink, part) if part else sink
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{BATCH_COL}={batch_id}"))


def read_batches(spark: SparkSession, sink: str, schema: T.StructType,
                 part: str | None = None) -> DataFrame | None:
    """All micro-batch outputs of a sink, with the ``batch`` number; None if there is none yet."""
    folder = os.path.join(sink, part) if part else sink
    if _status(spark, folder) is None:
        return None
    numbered = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(numbered).parquet(folder)


def latest_per_key(batches: DataFrame, key: list[str]) -> DataFrame:
    """For upsert-style sinks: each key's row from the newest micro-batch."""
    cols = [c for c in batches.columns if c not in key and c != BATCH_COL]
    row = F.struct(*cols)
    return (batches.groupBy(*key).agg(F.max_by(row, F.col(BATCH_COL)).alias("_r"))
            .select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def read_current(spark: SparkSession, sink: str, schema: T.StructType,
                 key: list[str]) -> DataFrame | None:
    """The current row of every key: the newest snapshot, overridden by later changes."""
    changes = read_batches(spark, sink, schema, part="changes")
    snapshot = storage.published_entry(spark, sink, "snapshot")
    if snapshot is not None:
        upto = int(snapshot["note"])
        changes = changes.where(F.col(BATCH_COL) > upto).unionByName(
            spark.read.schema(schema).parquet(snapshot["path"])
            .withColumn(BATCH_COL, F.lit(upto).cast("bigint")))
    return None if changes is None else latest_per_key(changes, key)


def read_before(spark: SparkSession, sink: str, schema: T.StructType, key: list[str],
                batch_id: int) -> DataFrame | None:
    """The row of every key as the micro-batches before ``batch_id`` left it; None before the first.

    Only the folders of changes since the newest snapshot are read, or listed.
    That snapshot must be older than ``batch_id``.
    """
    snapshot = storage.published_entry(spark, sink, "snapshot")
    upto = -1 if snapshot is None else int(snapshot["note"])
    parts = [] if snapshot is None else [spark.read.schema(schema).parquet(snapshot["path"])
                                         .withColumn(BATCH_COL, F.lit(upto).cast("bigint"))]
    folder = os.path.join(sink, "changes")
    since = [os.path.join(folder, f"{BATCH_COL}={n}") for n in range(upto + 1, batch_id)]
    if since:
        numbered = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
        parts.append(spark.read.schema(numbered).option("basePath", folder).parquet(*since))
    return latest_per_key(reduce(DataFrame.unionByName, parts), key) if parts else None


def write_changes(df: DataFrame, sink: str, batch_id: int, schema: T.StructType, key: list[str],
                  snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Write the rows that a micro-batch changed, and a snapshot when one is due."""
    write_batch(df, sink, batch_id, part="changes")
    if (batch_id + 1) % snapshot_every == 0:
        spark = df.sparkSession
        path = storage.write_version(read_current(spark, sink, schema, key), sink, "snapshot")
        storage.publish(spark, sink, "snapshot", path, note=str(batch_id))


def run_until_caught_up(writer, checkpoint: str, every: str | None = None):
    """Start the query on its checkpoint.

    Without ``every`` it processes everything available, then stops (a
    scheduled catch-up run).  With an interval such as ``"1 minute"`` it
    keeps running with a processing-time trigger and the running query is
    returned for the caller to monitor and stop.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
