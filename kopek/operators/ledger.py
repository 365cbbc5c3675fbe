"""Account balances: posting rules, batch application and the guarded ledger.

Posting rules of the balance trigger: a 'cash_deposit' or 'transfer' credits
+amount to the receiving account; a 'cash_withdrawal', 'transfer' or
'payment' debits -amount from the sending account.  Type text must match
exactly; other types ('salary', case or space variants, NULL) post nothing,
a NULL account gets no leg, and nothing is converted between currencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.functions.money import hour_number, month_of
from kopek.operators.common import bounded_broadcast, dedupe_transactions
from kopek.operators.ordered import number_in_order
from kopek.schemas import MONEY, MONEY_SUM
from kopek.session import checkpoint_dir

CREDIT_TYPES = ("cash_deposit", "transfer")
DEBIT_TYPES = ("cash_withdrawal", "transfer", "payment")


def _legs(tx: DataFrame, credit_types, debit_types) -> DataFrame:
    credit = F.when(F.col("tx_type").isin(*credit_types) & F.col("to_account_id").isNotNull(),
                    F.struct(F.lit("credit").alias("leg"),
                             F.col("to_account_id").alias("account_id"),
                             F.col("amount").cast(MONEY).alias("delta")))
    debit = F.when(F.col("tx_type").isin(*debit_types) & F.col("from_account_id").isNotNull(),
                   F.struct(F.lit("debit").alias("leg"),
                            F.col("from_account_id").alias("account_id"),
                            (-F.col("amount")).cast(MONEY).alias("delta")))
    return (dedupe_transactions(tx)
            .select("tx_id", "created_at",
                    F.explode(F.array_compact(F.array(credit, debit))).alias("l"))
            .select("tx_id", "l.leg", "l.account_id", "l.delta", "created_at"))


def posting_legs(tx: DataFrame, credit_types=CREDIT_TYPES,
                 debit_types=DEBIT_TYPES) -> DataFrame:
    """Signed postings of each distinct transaction: tx_id, leg, account_id, delta."""
    return _legs(tx, credit_types, debit_types).drop("created_at")


def apply_balances(accounts: DataFrame, tx: DataFrame, credit_types=CREDIT_TYPES,
                   debit_types=DEBIT_TYPES) -> DataFrame:
    """New balance snapshot: opening balance plus the sum of each account's legs.

    Legs are summed per account with a partial aggregate before the shuffle,
    then joined once to the snapshot.  A NULL opening balance stays NULL,
    accounts without legs keep their balance and legs of unknown accounts
    are dropped.  Overdrafts are allowed.
    """
    deltas = (posting_legs(tx, credit_types, debit_types)
              .groupBy("account_id").agg(F.sum("delta").alias("_delta")))
    return (accounts.select("account_id", "balance")
            .join(deltas, "account_id", "left")
            .select("account_id",
                    (F.col("balance") + F.coalesce(F.col("_delta"), F.lit(0)))
                    .cast(MONEY_SUM).alias("balance")))


def overdrawn_accounts(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Accounts whose balance after all postings is below zero."""
    after = apply_balances(accounts, tx)
    return (accounts.select("account_id", "client_id", "currency")
            .join(after.where(F.col("balance") < 0), "account_id")
            .select("account_id", "client_id", "currency", "balance"))


def balance_timeline(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Running balance after every leg of every known account.

    Legs are ordered by time (NULL last), tx_id, then debit before credit.
    The running sum is built per (account, hour) in parallel and shifted by
    the totals of the account's earlier hours.
    """
    legs = _legs(tx, CREDIT_TYPES, DEBIT_TYPES)
    order = [F.col("created_at").asc_nulls_last(), F.col("tx_id").asc(),
             F.when(F.col("leg") == "debit", 0).otherwise(1).asc()]
    numbered = number_in_order(legs, "account_id",
                               hour_number(F.col("created_at")), order, value="delta",
                               known=accounts.select("account_id",
                                                     F.col("balance").alias("_opening")))
    return numbered.select(
        "account_id", "tx_id", "leg", "created_at", "delta",
        (F.col("_opening") + F.col("running_total")).cast(MONEY_SUM).alias("balance_after"))


def trace_of_funds(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Which money in paid for which money out of each account, first in, first out.

    The opening balance comes before all postings, as money in or, if it is
    negative, as money out, with NULL as its transaction and time.  Either side
    queues by time (NULL last) and tx_id.  Laid end to end, each side's
    amounts are ranges of one scale, and where a range of money in overlaps one of
    money out, the former paid for the latter.  Only the ends of ranges are
    looked at, in order: between two of them, one sum in meets one sum out.

    All ends are dealt out by account and place on the scale, so a busy account
    spreads over tasks; what a task needs from its neighbours is one row for each.
    """
    checkpoint_dir(tx.sparkSession)
    opening = F.coalesce(F.col("balance"), F.lit(0))
    known = (accounts.select("account_id", F.explode(F.array(
                 F.struct(F.lit(True).alias("_incoming"), F.greatest(opening, F.lit(0)).alias("_first")),
                 F.struct(F.lit(False).alias("_incoming"), F.greatest(-opening, F.lit(0)).alias("_first"))))
                 .alias("side"))
             .select("account_id", "side.*"))
    legs = (_legs(tx, CREDIT_TYPES, DEBIT_TYPES).where("delta != 0")
            .withColumn("_incoming", F.col("delta") > 0).withColumn("_amount", F.abs("delta")))
    queued = number_in_order(legs, ["account_id", "_incoming"], hour_number(F.col("created_at")),
                             [F.col("created_at").asc_nulls_last(), F.col("tx_id").asc()],
                             value="_amount", known=known)
    ends = (queued.select("account_id", "_incoming", "tx_id", "created_at",
                          (F.col("_first") + F.col("running_total")).cast(MONEY_SUM).alias("_end"))
            .unionByName(known.where("_first > 0").select(
                "account_id", "_incoming", F.lit(None).cast("bigint").alias("tx_id"),
                F.lit(None).cast("timestamp_ntz").alias("created_at"),
                F.col("_first").cast(MONEY_SUM).alias("_end")))
            .repartitionByRange("account_id", "_end").withColumn("_part", F.spark_partition_id())
            .checkpoint())
    leg, incoming = F.struct("tx_id", "created_at"), F.col("_incoming")

    # Parts follow each other by account, so only a part's first and last account can go on in another.
    later = Window.partitionBy("account_id").orderBy(F.desc("_part"))
    above = later.rowsBetween(Window.unboundedPreceding, -1)
    lowest = lambda side: F.min_by("_leg", F.when(side, F.col("_end")))
    outer = (ends.groupBy("_part").agg(F.min("account_id").alias("a"), F.max("account_id").alias("b"))
             .select(F.explode(F.array("a", "b")).alias("account_id")).distinct())
    edges = (ends.join(F.broadcast(outer), "account_id", "left_semi").withColumn("_leg", leg)
             .groupBy("account_id", "_part")
             .agg(lowest(incoming).alias("_in"), lowest(~incoming).alias("_out"), F.max("_end").alias("_end"))
             .select("account_id", "_part", F.last("_in", True).over(above).alias("_next_in"),
                     F.last("_out", True).over(above).alias("_next_out"),
                     F.lead("_end").over(later).alias("_before"))
             .where("_next_in IS NOT NULL OR _next_out IS NOT NULL OR _before IS NOT NULL")
             .checkpoint())

    # From the largest end down, the last one seen of a side is the range that covers this place.
    down = Window.partitionBy("account_id", "_part").orderBy(F.desc("_end"), F.desc("_incoming"))
    seen = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paid = (ends.repartition("account_id", "_part")
            .select("account_id", "_part", "_end", F.lead("_end").over(down).alias("_start"),
                    F.last(F.when(incoming, leg), True).over(seen).alias("_in"),
                    F.last(F.when(~incoming, leg), True).over(seen).alias("_out"))
            .join(bounded_broadcast(edges), ["account_id", "_part"], "left")
            .select("account_id", F.coalesce("_in", "_next_in").alias("_in"),
                    F.coalesce("_out", "_next_out").alias("_out"),
                    (F.col("_end") - F.coalesce("_start", "_before", F.lit(0))).alias("amount"))
            .where("_in IS NOT NULL AND _out IS NOT NULL AND amount > 0"))
    held = F.expr("timestampdiff(MICROSECOND, _in.created_at, _out.created_at)")
    return paid.select(
        "account_id", F.col("_in.tx_id").alias("in_tx_id"), F.col("_out.tx_id").alias("out_tx_id"),
        F.col("amount").cast(MONEY).alias("amount"),
        ((held - F.pmod(held, F.lit(1_000_000))) / 1_000_000).cast("bigint").alias("held_seconds"))


# -- guarded ledger ------------------------------------------------------------

LEDGER_RESULT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("balance_cents", T.LongType()),
])


def ledger_step(balance: int | None, op, amount: int | None) -> tuple[str, int | None]:
    """Apply one call to an account's balance in kopecks (None: not opened).

    Returns the status and the balance after the call.
    """
    if op == "open":
        return "ok", 0
    if op in ("deposit", "withdraw"):
        if balance is None:
            return "no_account", None
        if amount is None:
            return "invalid_amount", balance
        if op == "deposit":
            return "ok", balance + amount
        if balance >= amount:
            return "ok", balance - amount
        return "insufficient_funds", balance
    return "unknown_op", balance


def _replay_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay calls that arrive sorted by (client_id, account_number, segment, seq).

    Only the current segment's balance is held, so memory stays one batch
    however many calls an account has.  A segment starts at an 'open', which
    sets the balance to zero whatever came before, so segments never need
    each other's balances; segment 0 holds the calls before any open and
    starts from the account's earlier balance.
    """
    current_key = None
    balance = None
    for pdf in batches:
        keys = zip(pdf["client_id"].tolist(), pdf["account_number"].tolist(),
                   pdf["segment"].tolist())
        ops = pdf["op"].tolist()
        cents = pdf["amount_cents"].tolist()
        earlier = pdf["earlier_cents"].tolist()
        statuses, after = [], []
        for key, op, amount, before in zip(keys, ops, cents, earlier):
            if key != current_key:
                current_key, balance = key, None if pd.isna(before) else int(before)
            amount = None if pd.isna(amount) else int(amount)
            op = None if op is None or (isinstance(op, float) and pd.isna(op)) else op
            status, balance = ledger_step(balance, op, amount)
            statuses.append(status)
            after.append(balance)
        yield pd.DataFrame({
            "seq": pdf["seq"], "client_id": pdf["client_id"].astype("Int64"),
            "account_number": pdf["account_number"], "op": pdf["op"],
            "amount": pdf["amount"], "status": statuses,
            "balance_cents": pd.array(after, dtype="Int64")})


def replay_calls(ops: DataFrame, earlier: DataFrame | None = None, partitions: int | None = None,
                 seq_bucket: int = 1_000_000) -> DataFrame:
    """Each call with its status and the balance after it in kopecks.

    ``earlier`` has the balances (client_id, account_number, balance_cents) that
    earlier calls left; an account that is not in it isn't open yet.

    A call depends on the outcome of the account's earlier calls, but only
    back to the latest 'open', which resets the balance.  So each account's
    calls are cut into segments at its opens: the segment number is the
    running count of opens in seq order, computed in parallel per
    (account, seq range).  Segments are hash-partitioned, sorted by seq
    inside each partition and replayed in one ordered pass over Arrow
    batches.  A very active account is thus spread over many tasks, and no
    segment is ever held in memory whole.  Calls without a client or number
    are answered without replay.
    """
    keyless = F.col("client_id").isNull() | F.col("account_number").isNull()
    base = ops.select("seq", "client_id", "account_number", "op", "amount")
    unkeyed = base.where(keyless).select(
        "seq", "client_id", "account_number", "op", "amount",
        F.lit("no_account").alias("status"), F.lit(None).cast("bigint").alias("balance_cents"))

    keyed = base.where(~keyless)
    if earlier is None:
        keyed = keyed.withColumn("earlier_cents", F.lit(None).cast("bigint"))
    else:
        # Hashing the balances, of which an account has one, leaves its calls unsorted.
        keyed = keyed.join(earlier.withColumnRenamed("balance_cents", "earlier_cents")
                           .hint("shuffle_hash"), ["client_id", "account_number"], "left")
    keyed = (keyed.withColumn("_acct", F.struct("client_id", "account_number"))
             .withColumn("_is_open", F.coalesce(F.col("op") == "open", F.lit(False)).cast("int")))
    segmented = number_in_order(keyed, "_acct", F.floor(F.col("seq") / F.lit(seq_bucket)),
                                [F.col("seq").asc()], value="_is_open", row_col="_pos",
                                running_col="_opens")
    prepared = segmented.select(
        "seq", "client_id", "account_number", "op", "amount", "earlier_cents",
        F.col("_opens").cast("bigint").alias("segment"),
        (F.col("amount") * 100).cast("bigint").alias("amount_cents"))
    spread = F.xxhash64("client_id", "account_number", "segment")
    prepared = (prepared.repartition(partitions, spread) if partitions
                else prepared.repartition(spread))
    return (prepared.sortWithinPartitions("client_id", "account_number", "segment", "seq")
            .mapInPandas(_replay_sorted, LEDGER_RESULT).unionByName(unkeyed))


def in_roubles(replayed: DataFrame) -> DataFrame:
    """The result of ``replay_calls`` with ``balance_after`` in roubles."""
    return replayed.select("seq", "client_id", "account_number", "op", "amount", "status",
                           (F.col("balance_cents").cast(MONEY_SUM) / 100)
                           .cast(MONEY_SUM).alias("balance_after"))


def guarded_ledger(ops: DataFrame, partitions: int | None = None,
                   seq_bucket: int = 1_000_000) -> DataFrame:
    """Replay open / deposit / withdraw calls per (client_id, account_number) in seq order.

    Statuses: ok, insufficient_funds (withdrawal above the balance, no
    change), no_account (deposit or withdraw before any open, or a NULL
    client or number), invalid_amount (NULL amount), unknown_op (any other
    op text).  'open' resets the balance to 0.00.
    """
    return in_roubles(replay_calls(ops, partitions=partitions, seq_bucket=seq_bucket))


LEDGER_STATUSES = ["ok", "insufficient_funds", "no_account", "invalid_amount", "unknown_op"]


def ledger_account_summary(results: DataFrame) -> DataFrame:
    """Per (client_id, account_number): calls by status and the balance after the last call.

    ``results`` is the output of ``guarded_ledger``; calls without a client
    or number belong to no account and are left out.
    """
    keyed = results.where(F.col("client_id").isNotNull() & F.col("account_number").isNotNull())
    counts = [F.count_if(F.col("status") == s).alias(s) for s in LEDGER_STATUSES]
    return (keyed.groupBy("client_id", "account_number")
            .agg(F.count(F.lit(1)).alias("calls"), *counts,
                 F.max_by("balance_after", "seq").alias("final_balance")))


def account_month_balances(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each known account's balance at the end of every month in which it had legs.

    Legs are summed per (account, month) with a partial aggregate, then a
    running sum over the account's months (at most one row per month, so
    even a very active account is a short window) is added to the opening
    balance.  Legs without a time form a last row with month NULL.  The
    last row of an account equals its apply_balances result.
    """
    monthly = (_legs(tx, CREDIT_TYPES, DEBIT_TYPES)
               .groupBy("account_id", month_of(F.col("created_at")).alias("month"))
               .agg(F.sum("delta").alias("month_delta"), F.count(F.lit(1)).alias("legs")))
    running = (Window.partitionBy("account_id").orderBy(F.col("month").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.join(accounts.select("account_id", F.col("balance").alias("_opening")),
                         "account_id")
            .select("account_id", "month", "legs",
                    F.col("month_delta").cast(MONEY_SUM).alias("month_delta"),
                    (F.col("_opening") + F.sum("month_delta").over(running))
                    .cast(MONEY_SUM).alias("balance_end")))
