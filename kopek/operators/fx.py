"""Currency resolution, exchange-rate lookup and the rouble mart.

A transaction has no currency of its own: it takes the currency of its
sending account, else of its receiving account.  The daily mart values it at
the rate of that currency on the transaction's own calendar day, or at a fixed
fallback rate when that day has no rate; it never uses another day's rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopek.functions.money import (BASE_CURRENCY, FALLBACK_RATE, convert_amount,
                                   round_money, transaction_day)
from kopek.operators.common import BROADCAST_MAX_ROWS, bounded_broadcast, dedupe_transactions
from kopek.schemas import MONEY, RATE


def dedupe_rates(rates: DataFrame) -> DataFrame:
    """One rate per (currency_code, effective_date); the highest rate_id wins.

    Codes compare as stored, and NULL codes or dates form groups of their own.
    A later correction is loaded with a higher rate_id, so it replaces the
    earlier rate.  ``max_by`` keeps this a single hash aggregate.
    """
    return (rates
            .groupBy("currency_code", "effective_date")
            .agg(F.max("rate_id").alias("rate_id"),
                 F.max_by("rate_to_rub", "rate_id").alias("rate_to_rub"))
            .select("currency_code", "effective_date", "rate_id",
                    F.col("rate_to_rub").cast(RATE).alias("rate_to_rub")))


def latest_rates(rates: DataFrame) -> DataFrame:
    """The most recent rate of each non-NULL currency code.

    Among rows with a date, the latest effective_date wins, ties to the highest
    rate_id.  Codes whose rows all lack a date are absent.
    """
    order = F.struct("effective_date", "rate_id")
    return (rates
            .where(F.col("currency_code").isNotNull() & F.col("effective_date").isNotNull())
            .groupBy("currency_code")
            .agg(F.max_by(F.struct("effective_date", "rate_id", "rate_to_rub"), order).alias("r"))
            .select("currency_code", "r.effective_date", "r.rate_id",
                    F.col("r.rate_to_rub").cast(RATE).alias("rate_to_rub")))


def resolve_currency(tx: DataFrame, accounts: DataFrame,
                     broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``currency``: the sender account's, else the receiver account's.

    A sender that exists with a NULL currency falls through to the receiver;
    unknown ids match nothing.  When the account table passes the size check
    it is broadcast and joined twice, with no shuffle of the transactions.
    Otherwise only the endpoints are joined: each transaction yields narrow
    (tx_id, role, account_id) rows, those meet the accounts in one shuffled
    join (a hot receiving account is split by adaptive skew handling), are
    folded back to one currency per tx_id, and rejoin the transactions on
    tx_id.  The wide transaction rows are then shuffled only once.  That join
    hashes the accounts, so the rows of a hot one pass through unsorted.
    """
    owned = accounts.select("account_id", "currency")
    bounded = owned.count() <= broadcast_max_rows
    # A stream joins the static accounts in every micro-batch, so it keeps
    # the direct joins (folding endpoints back per tx_id would need state);
    # a broadcast saves shuffling the accounts again for each micro-batch.
    if tx.isStreaming or bounded:
        small = F.broadcast(owned) if bounded else owned
        sender = small.select(F.col("account_id").alias("_s_id"), F.col("currency").alias("_s_cur"))
        receiver = small.select(F.col("account_id").alias("_r_id"),
                                F.col("currency").alias("_r_cur"))
        return (tx
                .join(sender, tx["from_account_id"] == sender["_s_id"], "left")
                .join(receiver, tx["to_account_id"] == receiver["_r_id"], "left")
                .withColumn("currency", F.coalesce("_s_cur", "_r_cur"))
                .drop("_s_id", "_s_cur", "_r_id", "_r_cur"))
    # The id is unfolded with the endpoint: a filter on it, which the last join
    # implies, then stays above the shuffle, and both uses of ``tx`` share that one.
    ends = (tx.select(F.explode(F.array(*[
                F.struct("tx_id", F.lit(role).alias("role"), F.col(end).alias("account_id"))
                for role, end in enumerate(("from_account_id", "to_account_id"))])).alias("e"))
            .select("e.*")
            .where(F.col("account_id").isNotNull()))
    per_tx = (ends.join(owned.hint("shuffle_hash"), "account_id")
              .groupBy("tx_id")
              .agg(F.coalesce(F.max(F.when(F.col("role") == 0, F.col("currency"))),
                              F.max(F.when(F.col("role") == 1, F.col("currency"))))
                   .alias("currency")))
    return tx.join(per_tx, "tx_id", "left")


def transaction_currency(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct transaction with its resolved currency."""
    narrow = dedupe_transactions(tx, ["from_account_id", "to_account_id"])
    return (resolve_currency(narrow, accounts)
            .select("tx_id", "from_account_id", "to_account_id", "currency"))


def _checked_rate_rows(rates: DataFrame, require_rate: bool) -> int:
    """Row count of the rate table; with ``require_rate``, a NULL rate is an error.

    One scan of a small dimension.  It runs at once because Catalyst would push
    the join's NOT NULL filters on code and day below a lazy check and skip
    some rows.
    """
    stats = rates.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("rate_to_rub").isNull()).alias("missing")).first()
    if require_rate and stats["missing"]:
        raise ValueError(f"currency_rates holds {stats['missing']} rows with NULL rate_to_rub")
    return stats["n"]


def _daily_rate_table(rates: DataFrame, require_rate: bool) -> DataFrame:
    """Deduplicated rates, broadcast when the raw table's size is within the bound.

    The deduplicated table never has more rows than the raw one, so one
    aggregate over the raw rows both checks for NULL rates and bounds the
    broadcast.
    """
    daily = dedupe_rates(rates).select(F.col("currency_code").alias("_code"),
                                       F.col("effective_date").alias("_day"),
                                       F.col("rate_to_rub").alias("_rate"),
                                       F.lit(True).alias("_hit"))
    if _checked_rate_rows(rates, require_rate) <= BROADCAST_MAX_ROWS:
        return F.broadcast(daily)
    return daily


def lookup_daily_rate(df: DataFrame, rates: DataFrame,
                      fallback: float = FALLBACK_RATE,
                      currency_col: str = "currency",
                      day_col: str = "tx_day",
                      require_rate: bool = False) -> DataFrame:
    """Add ``rate`` and ``found`` for each row's currency on its own day.

    The deduplicated rate table is a fixed-size dimension (one row per
    currency and day), so it is broadcast after a size check and the lookup
    needs no shuffle of the fact rows.  A miss, including a NULL currency,
    gets the fallback rate and found = false.  With ``require_rate`` a rate
    row with a NULL rate fails the job.
    """
    daily = _daily_rate_table(rates, require_rate)
    joined = df.join(daily, (F.col(currency_col) == F.col("_code")) &
                     (F.col(day_col) == F.col("_day")), "left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    return (joined
            .withColumn("rate", F.when(found, F.col("_rate"))
                        .otherwise(F.lit(fallback).cast(RATE)).cast(RATE))
            .withColumn("found", found)
            .drop("_code", "_day", "_rate", "_hit"))


def daily_rate_lookup(tx: DataFrame, accounts: DataFrame, rates: DataFrame,
                      fallback: float = FALLBACK_RATE) -> DataFrame:
    """Each transaction's currency, calendar day, day rate and whether it was found."""
    narrow = dedupe_transactions(tx, ["from_account_id", "to_account_id", "created_at"])
    with_currency = resolve_currency(narrow, accounts) \
        .withColumn("tx_day", transaction_day(F.col("created_at")))
    return (lookup_daily_rate(with_currency, rates, fallback)
            .select("tx_id", "currency", "tx_day", "rate", "found"))


def value_in_roubles(tx: DataFrame, accounts: DataFrame, rates: DataFrame,
                     fallback: float = FALLBACK_RATE) -> DataFrame:
    """Distinct transactions valued in roubles at their day's rate.

    Keeps every transaction column and adds currency, tx_day, rate, found and
    amount_rub.  Fails the job when a created_at or a rate is NULL, so neither
    can pass as a missing rate.
    """
    distinct_tx = dedupe_transactions(tx).withColumn(
        "created_at",
        F.when(F.col("created_at").isNull(),
               F.raise_error(F.lit("bank_transactions holds a row with NULL created_at")))
        .otherwise(F.col("created_at")))
    with_currency = resolve_currency(distinct_tx, accounts) \
        .withColumn("tx_day", transaction_day(F.col("created_at")))
    valued = lookup_daily_rate(with_currency, rates, fallback, require_rate=True)
    return valued.withColumn(
        "amount_rub", convert_amount(F.col("amount"), F.col("currency"), F.col("rate")))


def fx_mart_daily(tx: DataFrame, accounts: DataFrame, rates: DataFrame,
                  fallback: float = FALLBACK_RATE) -> DataFrame:
    """The rouble mart: one row per transaction with its rouble amount.

    Rouble transactions keep their amount.  Any other currency, a NULL one
    included, is multiplied by its exact day's rate or by ``fallback`` and
    rounded half-up to kopecks in exact decimal arithmetic.
    """
    return (value_in_roubles(tx, accounts, rates, fallback)
            .select("tx_id", "created_at", "tx_type", "currency",
                    F.col("amount").cast(MONEY).alias("original_amount"),
                    F.col("amount_rub").cast(MONEY)))


def check_times(tx: DataFrame) -> dt.date | None:
    """The latest transaction day; a NULL created_at is an error, as in the mart.

    For jobs that use a part of the mart: Spark may skip its own check in rows
    or columns that they leave out.
    """
    found = tx.agg(F.count_if(F.col("created_at").isNull()).alias("missing"),
                   F.max(transaction_day(F.col("created_at"))).alias("last")).first()
    if found["missing"]:
        raise ValueError(f"bank_transactions holds {found['missing']} rows with NULL created_at")
    return found["last"]


def last_known_rate_value(tx: DataFrame, accounts: DataFrame, rates: DataFrame,
                          base: str = BASE_CURRENCY) -> DataFrame:
    """Foreign-currency transactions at the last known rate, beside their value in the mart.

    The mart takes a fixed rate on days without one.  Here the latest rate on or
    before the day counts, however old; ``days_old`` says how old.  A currency
    without an earlier rate, or a NULL one, has none of the three.

    Each rate is first carried over the days until the next one.  That gives a
    table of one row per currency and day, so valuing the transactions is a
    plain join on both.
    """
    last = F.lit(check_times(tx)).cast("date")
    until = F.lead("effective_date").over(
        Window.partitionBy("currency_code").orderBy("effective_date"))
    known = (dedupe_rates(rates)
             .where(F.col("currency_code").isNotNull() & (F.col("effective_date") <= last))
             .withColumn("until", F.coalesce(F.date_sub(until, 1), last))
             .select(F.col("currency_code").alias("_code"), F.col("effective_date").alias("rate_day"),
                     F.col("rate_to_rub").alias("_rate"),
                     F.explode(F.sequence("effective_date", "until")).alias("_day")))
    day = transaction_day(F.col("created_at"))
    return (fx_mart_daily(tx, accounts, rates)
            .where(~F.col("currency").eqNullSafe(F.lit(base)))
            .join(bounded_broadcast(known), (F.col("currency") == F.col("_code"))
                  & (day == F.col("_day")), "left")
            .select("tx_id", "currency", "amount_rub", "rate_day",
                    F.date_diff(day, "rate_day").alias("days_old"),
                    round_money(F.col("original_amount") * F.col("_rate")).alias("last_known_rub")))


def fx_mart_flat(tx: DataFrame, accounts: DataFrame, rates: DataFrame,
                 base: str = BASE_CURRENCY) -> DataFrame:
    """Mart at one rate per currency, ignoring dates, with no fallback.

    Each currency takes its latest rate; a currency without one, or a NULL
    currency, gives a NULL rouble amount.
    """
    flat = bounded_broadcast(latest_rates(rates).select(
        F.col("currency_code").alias("_code"), F.col("rate_to_rub").alias("_rate")))
    narrow = dedupe_transactions(tx, ["from_account_id", "to_account_id", "amount", "tx_type"])
    with_currency = resolve_currency(narrow, accounts)
    joined = with_currency.join(flat, F.col("currency") == F.col("_code"), "left")
    amount_rub = F.when(F.col("currency") == F.lit(base), F.col("amount").cast(MONEY)) \
        .otherwise(round_money(F.col("amount") * F.col("_rate")))
    return joined.select("tx_id", "tx_type", F.col("currency").alias("final_currency"),
                         F.col("amount").cast(MONEY).alias("amount"),
                         amount_rub.cast(MONEY).alias("amount_rub"))
