"""Row numbers and running sums per key that stay parallel for a hot key.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends all
rows of one key to one task.  When one account holds a large share of all
transactions, that task holds a large share of the data.  Here the rows of a
key are first split into ordered buckets (for example the hour of the
transaction time), numbered inside each (key, bucket) in parallel, and then
shifted by the row count and value total of the key's earlier buckets.  The
per-bucket totals are a small aggregate, so the only full-size shuffle is the
one on (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopek.schemas import MONEY_SUM

_LAST_BUCKET = (1 << 62)


def number_in_order(df: DataFrame, key: str | list[str], bucket: Column, order: list[Column],
                    value: str | None = None, row_col: str = "row_num",
                    running_col: str = "running_total",
                    known: DataFrame | None = None) -> DataFrame:
    """Add a 1-based row number per ``key`` in ``order`` and, with ``value``,
    the running sum of ``value`` up to and including each row.  ``key`` is one
    column or a list of columns.

    ``bucket`` is an integer that must not decrease along ``order`` within
    a key, so that numbering buckets one after another gives the same
    numbers as one pass over the whole key.  A NULL bucket (a row without a
    time) joins the last bucket, as NULL times sort last.

    With ``known``, a table of ``key`` and other columns, only its keys are kept
    and those columns added.  It meets the bucket totals, not the rows: joined to
    the rows, it would first gather all rows of a key in one task.
    """
    keys = [key] if isinstance(key, str) else key
    with_bucket = df.withColumn("_bucket", F.coalesce(bucket.cast("bigint"),
                                                      F.lit(_LAST_BUCKET)))
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    # Rows that come from a join or aggregate on the key lie in one partition per
    # key, which would satisfy the window: they are dealt out by bucket first.
    numbered = (with_bucket.repartition(*keys, "_bucket")
                .withColumn("_local_n", F.row_number().over(local)))
    totals_aggs = [F.count(F.lit(1)).alias("_bucket_n")]
    if value is not None:
        running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        numbered = numbered.withColumn("_local_sum", F.sum(value).over(running))
        totals_aggs.append(F.sum(value).alias("_bucket_sum"))

    # Bucket totals come from a combining aggregate of the bucketed rows: one
    # small row per (key, bucket) is shuffled and no rows are sorted.
    earlier = (Window.partitionBy(*keys).orderBy(F.col("_bucket").asc())
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (with_bucket.groupBy(*keys, "_bucket").agg(*totals_aggs)
               .withColumn("_offset_n", F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0))))
    keep = [*keys, "_bucket", "_offset_n"]
    if value is not None:
        offsets = offsets.withColumn(
            "_offset_sum", F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)))
        keep.append("_offset_sum")
    if known is not None:
        offsets = offsets.join(known, keys)
        keep += [c for c in known.columns if c not in keys]

    # A plain equi-join on (key, bucket): its keys match the window's
    # partitioning and order, so the numbered rows need no further shuffle
    # or sort.
    same = {name: f"_same_{name}" for name in [*keys, "_bucket"]}
    joined = numbered.join(offsets.select(*keep).withColumnsRenamed(same),
                           [F.col(name) == F.col(other) for name, other in same.items()])
    out = joined.withColumn(row_col, (F.col("_offset_n") + F.col("_local_n")).cast("int"))
    if value is not None:
        out = out.withColumn(running_col,
                             (F.col("_offset_sum") + F.col("_local_sum")).cast(MONEY_SUM))
    return out.drop("_bucket", "_local_n", "_local_sum", "_offset_n", "_offset_sum",
                    *same.values())
