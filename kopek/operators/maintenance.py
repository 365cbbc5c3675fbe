"""Loading and maintaining stored tables: keys, defaults and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek import schemas
from kopek.functions.money import month_of
from kopek.operators import fx
from kopek.operators.common import bounded_broadcast, dedupe_transactions
from kopek.session import checkpoint_dir

_ROW_BITS = 33   # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_surrogate_keys(df: DataFrame, order: list[Column], key: str = "new_id",
                          start: int = 1, partitions: int | None = None) -> DataFrame:
    """Give rows consecutive ids from ``start`` in a total ``order``, as a sequence would.

    Rows are range-partitioned and sorted by the order, and each row's
    position inside its partition is taken from monotonically_increasing_id.
    That result is checkpointed once, so positions cannot change between the
    two uses below.  The row counts per partition (one small row per
    partition) give each partition's offset; no single task sees all rows.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    positioned = (ranged.sortWithinPartitions(*order)
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    local = F.col("_pos") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (positioned.withColumn("_part", part)
            .join(bounded_broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(key, (F.lit(start) + F.col("_offset") + local).cast("bigint"))
            .drop("_pos", "_part", "_offset"))


def apply_defaults(batch: DataFrame, table: str, as_of: dt.date) -> DataFrame:
    """Fill the columns a batch omits with the table's declared defaults.

    Only absent columns are filled; an explicit NULL in a present column
    stays NULL.  Columns without a default are added as NULL.  The result has
    the table's full column list and types.
    """
    schema = schemas.TABLES[table]
    defaults = schemas.DEFAULTS.get(table, {})
    present = set(batch.columns)
    out = batch
    for field in schema.fields:
        if field.name in present:
            continue
        default = defaults.get(field.name)
        if default is None:
            value = F.lit(None)
        elif default == "as_of":
            value = F.lit(as_of)
        else:
            value = F.lit(default)
        out = out.withColumn(field.name, value.cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def merge_by_key(existing: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Upsert: rows of ``batch`` replace rows of ``existing`` with the same key.

    Keys compare null-safely.  Re-merging the same batch changes nothing.
    """
    cond = None
    for k in key:
        c = existing[k].eqNullSafe(batch[k])
        cond = c if cond is None else cond & c
    kept = existing.join(batch.select(*key), cond, "left_anti")
    return kept.unionByName(batch)


def mart_upsert(existing_mart: DataFrame, batch_tx: DataFrame, accounts: DataFrame,
                rates: DataFrame) -> DataFrame:
    """Value a batch of (possibly redelivered) transactions and merge it into the mart by tx_id."""
    valued = fx.fx_mart_daily(batch_tx, accounts, rates)
    return merge_by_key(existing_mart, valued, ["tx_id"])


def rates_upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new rate rows into a deduplicated rate table; the higher rate_id wins a key."""
    return fx.dedupe_rates(existing.unionByName(batch.select(*existing.columns)))


def with_month(mart: DataFrame) -> DataFrame:
    """The mart with ``month`` ('YYYY-MM' of created_at), the partition column."""
    return mart.withColumn("month", month_of(F.col("created_at")))


def read_month(spark: SparkSession, path: str, month: str) -> DataFrame:
    """One month of a mart stored partitioned by month; only that folder is scanned."""
    return spark.read.parquet(path).where(F.col("month") == F.lit(month))


def monthly_summary(stored: DataFrame) -> DataFrame:
    """Rows and rouble total per stored month."""
    return (stored.groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("amount_rub").cast(schemas.MONEY_SUM).alias("amount_rub_total")))


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """The feed without repeated deliveries, one row per tx_id."""
    return dedupe_transactions(tx)


def next_history(history: DataFrame, snapshot: DataFrame, loaded_on: dt.date) -> DataFrame:
    """The history of accounts after a snapshot (one row per account) is loaded.

    A version lasts from ``valid_from`` until the day ``valid_to``; the current
    one has none.  An account whose owner, currency or balance changed gets a
    new version, and one that is missing from the snapshot ends.  A version
    that began on ``loaded_on`` itself is replaced, as it was never valid for a
    day.  Snapshots are loaded in the order of their dates.
    """
    values = ["client_id", "currency", "balance"]
    current = history.where(F.col("valid_to").isNull()).alias("old")
    new = snapshot.select("account_id", "client_id", "currency",
                          F.col("balance").cast(schemas.MONEY_SUM).alias("balance")).alias("new")
    same = F.col("old.account_id").isNotNull() & F.col("new.account_id").isNotNull()
    for c in values:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    day = F.lit(loaded_on)

    def version(side: str, start: Column, end: Column) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in ["account_id", *values]],
                        start.alias("valid_from"), end.cast("date").alias("valid_to"))

    stays = version("old", F.col("old.valid_from"), F.when(~same, day))
    ends = F.col("old.account_id").isNotNull() & (same | (F.col("old.valid_from") < day))
    begins = F.col("new.account_id").isNotNull() & ~same
    changed = (current.join(new, F.col("old.account_id") == F.col("new.account_id"), "full")
               .select(F.explode(F.array_compact(F.array(
                   F.when(ends, stays), F.when(begins, version("new", day, F.lit(None))))))
                   .alias("version"))
               .select("version.*"))
    return history.where(F.col("valid_to").isNotNull()).unionByName(changed)


def mart_version_diff(old: DataFrame, new: DataFrame, ids_per_range: int = 10_000) -> DataFrame:
    """Transactions that were added, removed or changed between two versions of the rouble mart.

    Returns ``tx_id``, ``change``, ``changed_columns`` (in the mart's order; NULL
    unless changed) and ``rub_before`` and ``rub_after``.  NULL equals NULL.

    Versions are mostly alike.  So each range of ids is first summed up to a
    digest where its rows lie, and only rows of ranges whose digests differ are
    shuffled and compared.
    """
    columns = [c for c in old.columns if c != "tx_id"]
    ranges = F.floor(F.col("tx_id") / ids_per_range)

    def digests(version: DataFrame, name: str) -> DataFrame:
        # A hash passes over NULL, so which columns are NULL is hashed as well.
        row = F.xxhash64("tx_id", *columns, *[F.col(c).isNull() for c in columns])
        return (version.groupBy(ranges.alias("_range"))
                .agg(F.struct(F.count("*"), F.bit_xor(row)).alias(name)))

    # Kept, as counting the ranges would otherwise read and hash both versions once more.
    checkpoint_dir(old.sparkSession)
    differ = bounded_broadcast(
        digests(old, "_old").join(digests(new, "_new"), "_range", "full")
        .where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_range").checkpoint())
    before, after = (
        version.withColumn("_range", ranges).join(differ, "_range", "left_semi")
        .select("tx_id", F.struct(*columns).alias(name))
        for version, name in ((old, "_old"), (new, "_new")))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.size(changed) > 0, "changed"))
    return (before.join(after, "tx_id", "full").withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select("tx_id", "change",
                    F.when(F.col("change") == "changed", changed).alias("changed_columns"),
                    F.col("_old.amount_rub").alias("rub_before"),
                    F.col("_new.amount_rub").alias("rub_after")))
