"""Reading the stored bank tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kopek import schemas


class SchemaMismatch(ValueError):
    """A stored file's column types differ from the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _check_types(stored: T.StructType, declared: T.StructType, name: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is None:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is stored as {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def scan_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None, verify: bool = True) -> DataFrame:
    """Read a stored table with its declared schema, keeping chosen columns.

    The declared schema is applied instead of inferring one, so the scan reads
    only the selected columns (column pruning reaches the Parquet reader).
    With ``verify`` the file footers' types are compared first and a
    mismatch raises rather than casting; this reads metadata only.
    """
    declared = schemas.TABLES[name]
    path = table_path(base_dir, name)
    if verify:
        # One listing of the files: the stored schema is checked and the same
        # relation is scanned, its columns put in declared order.
        stored = spark.read.parquet(path)
        _check_types(stored.schema, declared, name)
        df = stored.select(*[f.name for f in declared.fields])
    else:
        df = spark.read.schema(declared).parquet(path)
    if columns:
        df = df.select(*columns)
    return df


def register_table_view(spark: SparkSession, base_dir: str, name: str) -> None:
    """Name a stored table in the session as a view over its files.

    The view is defined by query text over the file path, with each column
    cast to its declared type, so every read lists the files again and sees
    rows added since.
    """
    path = table_path(base_dir, name).replace("`", "``")
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                        for f in schemas.TABLES[name].fields)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
