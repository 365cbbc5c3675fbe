"""Catalog tables with declared types and defaults, and session snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek import schemas
from kopek.session import checkpoint_dir

_DEFAULT_SQL = {"as_of": {"DateType": "CURRENT_DATE()",
                          "TimestampNTZType": "CAST(CURRENT_TIMESTAMP() AS TIMESTAMP_NTZ)"}}


def _column_ddl(table: str) -> str:
    defaults = schemas.DEFAULTS.get(table, {})
    parts = []
    for field in schemas.TABLES[table].fields:
        ddl = f"{field.name} {field.dataType.simpleString()}"
        default = defaults.get(field.name)
        if default == "as_of":
            ddl += " DEFAULT " + _DEFAULT_SQL["as_of"][type(field.dataType).__name__]
        elif default is not None and field.dataType.simpleString() == "string":
            ddl += f" DEFAULT '{default}'"
        elif default is not None:
            ddl += f" DEFAULT {default}"
        parts.append(ddl)
    return ", ".join(parts)


def create_tables(spark: SparkSession, root: str, database: str = "bank",
                  tables: list[str] | None = None) -> list[str]:
    """Create the bank's tables in the catalog if absent, stored as Parquet under ``root``.

    Columns carry their declared types and defaults, so an insert that omits
    a column gets its default while an explicit NULL stays NULL.  Keys and
    references are not enforced by Parquet; the quality jobs count their
    violations instead.  Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    created = []
    for name in tables or (schemas.BASE_TABLES + ["ledger_ops", "dm_transactions_rub"]):
        location = os.path.join(root, "catalog", database, name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({_column_ddl(name)}) "
                  f"USING parquet LOCATION '{location}'")
        created.append(f"{database}.{name}")
    return created


def temp_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` once and register it as a session table named ``name``.

    The rows are checkpointed to the shared checkpoint folder, so later
    queries read the stored rows instead of recomputing them, and lost
    executors do not lose them.
    """
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    stored.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def load_tables(spark: SparkSession, frames: dict[str, DataFrame], database: str = "bank") -> DataFrame:
    """Replace the rows of catalog tables with the given frames; return row counts."""
    counts = []
    for name, df in frames.items():
        target = spark.table(f"{database}.{name}")
        df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]) \
            .write.insertInto(f"{database}.{name}", overwrite=True)
        counts.append(spark.table(f"{database}.{name}")
                      .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
