"""Relational database connector: parallel range extract and bulk load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kopek import schemas


def jdbc_extract(spark: SparkSession, url: str, table: str, column: str,
                 lower: int, upper: int, num_partitions: int,
                 properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key ranges of ``column``.

    Spark splits [lower, upper) into equal strides and sends one range query
    per task; the first and last ranges are open-ended, so rows outside the
    bounds are still read exactly once.  Columns are cast to the declared
    transaction types so decimals keep two places and times stay wall-clock.
    """
    # Without the option, times would pass through the JVM's own time zone.
    df = spark.read.option("preferTimestampNTZ", "true").jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=num_partitions, properties=properties or {})
    declared = schemas.TABLES.get(table)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict | None = None,
              batch_size: int = 10_000) -> None:
    """Replace the rows of an existing database table, keeping its definition.

    ``truncate`` empties the table instead of dropping and recreating it, so
    its declared columns and key survive; rows go in batches of
    ``batch_size``, one connection per task.  A load that fails leaves the
    table partly filled: repeat it, or load a staging table and swap the two.
    """
    (df.write.mode("overwrite")
     .option("truncate", "true")
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))
