"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that results depend on: UTC wall-clock, and ANSI arithmetic so a value
# that does not fit its decimal type raises instead of turning NULL.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Settings for speed: adaptive execution with skew splitting (one receiving
# account can hold a large share of all rows).
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen tx_ids, per-account totals) grows with the feed;
    # RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "kopek", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Master and shuffle partitions are those that the job was submitted with,
    unless given here, and submitted settings win over ``TUNING_CONF``.
    ``driver_memory`` counts only for a local master given here, where every
    task runs inside the driver.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(REQUIRED_CONF)
    if master:
        builder = builder.master(master)
        if _is_local(master):
            conf |= {"spark.driver.memory": driver_memory, "spark.ui.enabled": "false"}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in TUNING_CONF.items():
        if key not in conf and not submitted.contains(key):
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from the session's ``spark.checkpoint.dir``, which a cluster points
    at shared storage.  Where it is unset, a local run takes a fresh local
    folder; on a cluster that would be lost with its machine, so there it is
    an error.  The folder becomes the context's checkpoint folder, used by
    ``DataFrame.checkpoint``.
    """
    base = spark.conf.get("kopek.checkpoint.base", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not base:
            if not _is_local(spark.sparkContext.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
            base = tempfile.mkdtemp(prefix="kopek-ckpt-")
        spark.conf.set("kopek.checkpoint.base", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base
