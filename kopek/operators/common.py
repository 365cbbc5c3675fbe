"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast explicitly.  A
# bigger input is left to the planner, which picks a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most max_rows rows.

    The rows are counted where they lie: each task sends one number, and a
    stored table is counted without reading its columns.  Beyond the bound the
    planner chooses a sort-merge or shuffled hash join instead.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def dedupe_transactions(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per tx_id, optionally keeping only ``columns`` (tx_id is always kept).

    Rows that share a tx_id are repeated deliveries of one transaction and are
    equal in every column, so removing duplicate rows removes duplicate ids.
    The rows are hash-partitioned by tx_id and then deduplicated with a hash
    aggregate inside each partition: no sort-based aggregation (which
    ``dropDuplicates`` needs for text columns), and the result stays
    partitioned by tx_id for later joins on it.  Projecting the needed
    columns first keeps the shuffle narrow.  A stream is deduplicated in the
    state store, keyed by tx_id alone.
    """
    if columns is not None:
        tx = tx.select("tx_id", *[c for c in columns if c != "tx_id"])
    if tx.isStreaming:
        return tx.dropDuplicates(["tx_id"])
    return tx.repartition("tx_id").distinct()


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str,
                       right_key: str) -> DataFrame:
    """Left join on a key that is often NULL on the left, with the NULL rows spread.

    A NULL key matches nothing, but in a shuffled join all NULL-key rows
    hash to one partition; when a large share of rows has no key (cash
    deposits have no sender) that partition holds them all.  The join key is
    therefore the key itself or, where it is NULL, a number hashed from the
    row's values, which spreads those rows over all partitions.  That the
    original key is not NULL is part of the condition, so such a row matches
    nothing whatever its number is.  Keys are whole numbers.
    """
    stand_in = -1 - F.pmod(F.xxhash64(*left.columns), F.lit(1 << 20))
    return (left.withColumn("_spread_key", F.coalesce(F.col(left_key), stand_in))
            .join(right, (F.col("_spread_key") == right[right_key])
                  & F.col(left_key).isNotNull(), "left")
            .drop("_spread_key"))
