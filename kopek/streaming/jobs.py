"""Streaming jobs over the transaction feed and the ledger calls.

* stream_fx_mart: values transactions in roubles as they arrive and appends
  them to the mart; repeated deliveries are dropped by a state-store
  deduplication on tx_id with no watermark, so late rows still count.
* stream_daily_turnover: keeps (day, tx_type) rouble totals current; a late
  row updates its own past day, however old.
* stream_balances: keeps account balances current, as the insert trigger
  does, from the summed posting legs per account.
* stream_quality_counts: running counters of the feed's quality.
* stream_ledger: replays ledger calls per account, with the balances that each
  micro-batch leaves kept beside its checkpoint.

Each returns the started query's sink after it has caught up with its source
(``availableNow``), or, given ``every``, keeps running on a processing-time
trigger.  Restarting on the same checkpoint continues from the last
committed micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek import schemas
from kopek.operators import fx, ledger
from kopek.schemas import MONEY_SUM
from kopek.sources import storage
from kopek.streaming.common import (BATCH_COL, SNAPSHOT_EVERY, read_batches, read_before,
                                    read_current, read_stream, run_until_caught_up, write_batch,
                                    write_changes)


# -- rouble mart -------------------------------------------------------------------

def stream_fx_mart(spark: SparkSession, tx_source: str, accounts: DataFrame,
                   rates: DataFrame, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, every: str | None = None):
    """Append each new transaction, valued in roubles, to the mart sink."""
    stream = read_stream(spark, tx_source, schemas.BANK_TRANSACTIONS, max_files_per_trigger)
    mart = fx.fx_mart_daily(stream, accounts, rates)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return run_until_caught_up(mart.writeStream.foreachBatch(append), checkpoint, every)


def read_stream_mart(spark: SparkSession, sink: str) -> DataFrame:
    """The mart as the stream has written it."""
    batches = read_batches(spark, sink, schemas.DM_TRANSACTIONS_RUB)
    return batches.drop(BATCH_COL)


# -- daily turnover ------------------------------------------------------------------

TURNOVER = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("tx_type", T.StringType()),
    T.StructField("tx_count", T.LongType()), T.StructField("amount_rub_total", MONEY_SUM)])


def stream_daily_turnover(spark: SparkSession, tx_source: str, accounts: DataFrame,
                          rates: DataFrame, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, every: str | None = None,
                          snapshot_every: int = SNAPSHOT_EVERY):
    """Keep (day, tx_type) rouble totals current; each micro-batch writes the changed days."""
    stream = read_stream(spark, tx_source, schemas.BANK_TRANSACTIONS, max_files_per_trigger)
    valued = fx.value_in_roubles(stream, accounts, rates)
    totals = (valued.groupBy(F.to_date("created_at").alias("day"), "tx_type")
              .agg(F.count(F.lit(1)).alias("tx_count"),
                   F.sum("amount_rub").cast(MONEY_SUM).alias("amount_rub_total")))

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, sink, batch_id, TURNOVER, ["day", "tx_type"], snapshot_every)

    writer = totals.writeStream.outputMode("update").foreachBatch(write_changed)
    return run_until_caught_up(writer, checkpoint, every)


def read_daily_turnover(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals: each (day, tx_type) as last written."""
    return read_current(spark, sink, TURNOVER, ["day", "tx_type"])


# -- balances --------------------------------------------------------------------------

BALANCE_DELTAS = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("delta", MONEY_SUM),
    T.StructField("balance", MONEY_SUM)])


def stream_balances(spark: SparkSession, tx_source: str, accounts: DataFrame, sink: str,
                    checkpoint: str, max_files_per_trigger: int | None = None,
                    every: str | None = None, snapshot_every: int = SNAPSHOT_EVERY):
    """Keep balances current: opening balance plus the summed legs of each account.

    Legs are summed per account in the state store (update mode); each
    micro-batch writes the new balance of every account it changed.
    """
    stream = read_stream(spark, tx_source, schemas.BANK_TRANSACTIONS, max_files_per_trigger)
    deltas = (ledger.posting_legs(stream).groupBy("account_id")
              .agg(F.sum("delta").cast(MONEY_SUM).alias("delta")))
    opening = accounts.select("account_id", "balance")

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        changed = batch.join(opening, "account_id").select(
            "account_id", "delta",
            (F.col("balance") + F.col("delta")).cast(MONEY_SUM).alias("balance"))
        write_changes(changed, sink, batch_id, BALANCE_DELTAS, ["account_id"], snapshot_every)

    writer = deltas.writeStream.outputMode("update").foreachBatch(write_changed)
    return run_until_caught_up(writer, checkpoint, every)


def read_balances(spark: SparkSession, sink: str, accounts: DataFrame) -> DataFrame:
    """Current balance of every account; accounts without legs keep their opening balance."""
    latest = read_current(spark, sink, BALANCE_DELTAS, ["account_id"])
    opening = accounts.select("account_id", F.col("balance").cast(MONEY_SUM).alias("_open"))
    if latest is None:
        return opening.select("account_id", F.col("_open").alias("balance"))
    return (opening.join(latest, "account_id", "left")
            .select("account_id",
                    F.when(F.col("delta").isNull(), F.col("_open"))
                    .otherwise(F.col("balance")).alias("balance")))


# -- quality counters -------------------------------------------------------------------

COUNTERS = ["rows_read", "distinct_tx", "nonpositive", "no_endpoint", "self_transfer"]
COUNTER_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in COUNTERS])


def stream_quality_counts(spark: SparkSession, tx_source: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, every: str | None = None):
    """Running quality counters over the feed, published after each micro-batch.

    Two queries read the same source, each with its own checkpoint.  One
    counts stored rows as they arrive (no state).  The other drops repeated
    deliveries in the state store, keyed by tx_id with no watermark, and
    counts the new distinct transactions: non-positive amounts, no endpoint,
    self-transfers.  Each micro-batch writes its counts to its own folder,
    so a replayed micro-batch replaces its counts instead of adding to them;
    the counters are the sums over all micro-batches.
    """
    raw = read_stream(spark, tx_source, schemas.BANK_TRANSACTIONS, max_files_per_trigger)

    def count_rows(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).alias("rows_read")).coalesce(1),
                    sink, batch_id, part="rows")

    fresh = read_stream(spark, tx_source, schemas.BANK_TRANSACTIONS,
                        max_files_per_trigger).dropDuplicates(["tx_id"])

    def count_fresh(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(
            F.count(F.lit(1)).alias("distinct_tx"),
            F.count_if(F.col("amount") <= 0).alias("nonpositive"),
            F.count_if(F.col("from_account_id").isNull() & F.col("to_account_id").isNull())
            .alias("no_endpoint"),
            F.count_if(F.col("from_account_id") == F.col("to_account_id")).alias("self_transfer"))
        write_batch(counts.coalesce(1), sink, batch_id, part="distinct")

    rows_query = run_until_caught_up(raw.writeStream.foreachBatch(count_rows),
                                     os.path.join(checkpoint, "rows"), every)
    fresh_query = run_until_caught_up(fresh.writeStream.foreachBatch(count_fresh),
                                      os.path.join(checkpoint, "distinct"), every)
    # Running continuously, both queries are returned so both can be stopped.
    return (rows_query, fresh_query) if every else fresh_query


def read_quality_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counters: sums of every micro-batch's counts."""
    rows = read_batches(spark, sink, T.StructType([T.StructField("rows_read", T.LongType())]),
                        part="rows")
    fresh = read_batches(spark, sink, T.StructType(
        [T.StructField(c, T.LongType()) for c in COUNTERS[1:]]), part="distinct")
    # Both sums are single aggregate rows; they are read as numbers and put
    # into one row.
    rows_read = rows.agg(F.coalesce(F.sum("rows_read"), F.lit(0))).first()[0]
    fresh_totals = fresh.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                               for c in COUNTERS[1:]]).first()
    values = [int(rows_read)] + [int(fresh_totals[c]) for c in COUNTERS[1:]]
    return spark.createDataFrame([values], COUNTER_SCHEMA)


# -- ledger ------------------------------------------------------------------------------

LEDGER_KEY = ["client_id", "account_number"]
LEDGER_BALANCES = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("account_number", T.StringType()),
    T.StructField("balance_cents", T.LongType())])


def stream_ledger(spark: SparkSession, ops_source: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, every: str | None = None,
                  snapshot_every: int = SNAPSHOT_EVERY):
    """Replay ledger calls as they stream in, with every account's balance kept between micro-batches.

    The calls must arrive in seq order across micro-batches.  A micro-batch is
    replayed as a whole, like a stored ledger, from the balances that the ones
    before it left, so its time depends on the number of calls and not on how
    many accounts they name.  It then stores the balances that it changed in
    the checkpoint folder.  One that is repeated after a failure starts from the
    same balances again: its own are not read.
    """
    stream = read_stream(spark, ops_source, schemas.LEDGER_OPS, max_files_per_trigger)
    balances = os.path.join(checkpoint, "balances")

    def replay(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = read_before(session, balances, LEDGER_BALANCES, LEDGER_KEY, batch_id)
        if batch_id and batch_id % snapshot_every == 0:
            path = storage.write_version(earlier, balances, "snapshot")
            storage.publish(session, balances, "snapshot", path, note=str(batch_id - 1))
            earlier = session.read.schema(LEDGER_BALANCES).parquet(path)
        write_batch(ledger.replay_calls(batch, earlier), sink, batch_id)
        answered = session.read.schema(ledger.LEDGER_RESULT).parquet(
            os.path.join(sink, f"{BATCH_COL}={batch_id}"))
        left = (answered.where(F.col("client_id").isNotNull() & F.col("account_number").isNotNull())
                .groupBy(*LEDGER_KEY).agg(F.max_by("balance_cents", "seq").alias("balance_cents")))
        write_batch(left, balances, batch_id, part="changes")

    return run_until_caught_up(stream.writeStream.foreachBatch(replay), checkpoint, every)


def read_ledger(spark: SparkSession, sink: str) -> DataFrame:
    """Every replayed call with its status and balance after it."""
    return ledger.in_roubles(read_batches(spark, sink, ledger.LEDGER_RESULT))
