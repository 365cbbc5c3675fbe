"""Reports over the rouble mart, the rates and the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopek.functions.money import (BASE_CURRENCY, hour_number, interval_seconds, money_sum,
                                   month_of, round_money)
from kopek.operators import fx
from kopek.operators.common import bounded_broadcast, dedupe_transactions, left_join_nullable
from kopek.operators.ordered import number_in_order
from kopek.schemas import MONEY_SUM
from kopek.session import checkpoint_dir


def daily_turnover_rub(mart: DataFrame) -> DataFrame:
    """Per (calendar day, exact tx_type): mart rows and their rouble total."""
    return (mart.groupBy(F.to_date("created_at").alias("day"), "tx_type")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.sum("amount_rub").cast(MONEY_SUM).alias("amount_rub_total")))


def fallback_rate_usage(tx: DataFrame, accounts: DataFrame, rates: DataFrame,
                        base: str = BASE_CURRENCY) -> DataFrame:
    """Per (month, currency): foreign transactions that found their day's rate and those that fell back."""
    narrow = dedupe_transactions(tx, ["from_account_id", "to_account_id", "created_at"])
    with_currency = fx.resolve_currency(narrow, accounts) \
        .withColumn("tx_day", F.to_date("created_at"))
    looked_up = fx.lookup_daily_rate(with_currency, rates)
    return (looked_up.where(~F.col("currency").eqNullSafe(F.lit(base)))
            .groupBy(month_of(F.col("created_at")).alias("month"), "currency")
            .agg(F.count_if(F.col("found")).alias("with_rate"),
                 F.count_if(~F.col("found")).alias("fallback")))


def missing_rate_days(rates: DataFrame) -> DataFrame:
    """Calendar days without any rate of a code, between its first and last rated day.

    The rate table is a small fixed-size dimension; each code's span becomes a
    day sequence, and the days that have a row are removed by an anti join.
    """
    dated = rates.where(F.col("currency_code").isNotNull() & F.col("effective_date").isNotNull())
    spans = (dated.groupBy("currency_code")
             .agg(F.min("effective_date").alias("first"), F.max("effective_date").alias("last")))
    days = spans.select("currency_code",
                        F.explode(F.sequence("first", "last")).alias("day"))
    present = dated.select("currency_code", F.col("effective_date").alias("day")).distinct()
    return days.join(present, ["currency_code", "day"], "left_anti")


def currency_exposure_rub(accounts: DataFrame, rates: DataFrame,
                          base: str = BASE_CURRENCY) -> DataFrame:
    """Per exact currency: accounts, unconverted balance total and its rouble value."""
    latest = bounded_broadcast(fx.latest_rates(rates).select(
        F.col("currency_code").alias("_code"), F.col("rate_to_rub").alias("_rate"),
        F.lit(True).alias("_has_rate")))
    joined = accounts.join(latest, F.col("currency") == F.col("_code"), "left")
    grouped = joined.groupBy("currency").agg(
        F.count(F.lit(1)).alias("accounts"),
        money_sum(F.col("balance")).alias("balance_total"),
        F.sum(round_money(F.col("balance") * F.col("_rate"), MONEY_SUM)).alias("_converted"),
        F.max("_has_rate").alias("_has_rate"))
    balance_rub = (F.when(F.col("currency") == F.lit(base), F.col("balance_total"))
                   .when(F.col("_has_rate"), F.coalesce(F.col("_converted"), F.lit(0))))
    return grouped.select("currency", "accounts", "balance_total",
                          balance_rub.cast(MONEY_SUM).alias("balance_rub"))


def late_transactions(tx: DataFrame, threshold_seconds: int = 3600,
                      partitions: int | None = None) -> DataFrame:
    """Transactions recorded after others whose time is more than the threshold later.

    prior_max is the latest created_at among all smaller tx_ids.  The feed is
    range-partitioned by tx_id (into ``partitions``, by default the session's
    shuffle partitions), which keeps the ranges even however the ids are
    spread, and checkpointed, so that ranges can't change between the two uses
    below.  Inside a range a running maximum is taken in parallel; the maximum
    of all earlier ranges comes from one row per range.
    """
    checkpoint_dir(tx.sparkSession)
    distinct_tx = dedupe_transactions(tx, ["created_at"])
    ranged = (distinct_tx.repartitionByRange(partitions, "tx_id") if partitions
              else distinct_tx.repartitionByRange("tx_id"))
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()

    inside = (Window.partitionBy("_range").orderBy("tx_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local_max", F.max("created_at").over(inside))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_range").agg(F.max("created_at").alias("_range_max"))
               .withColumn("_carried", F.max("_range_max").over(earlier))
               .select("_range", "_carried"))
    with_prior = (local.join(bounded_broadcast(carried), "_range")
                  .withColumn("prior_max", F.greatest("_local_max", "_carried")))
    # Wall-clock difference of two zone-less times: no session time zone enters.
    lag = F.col("prior_max") - F.col("created_at")
    return (with_prior
            .where(F.col("created_at").isNotNull()
                   & (lag > F.make_dt_interval(secs=F.lit(threshold_seconds))))
            .select("tx_id", "created_at", "prior_max",
                    F.floor(interval_seconds(lag)).cast("bigint").alias("lag_seconds")))


def counterparty_pairs(tx: DataFrame, k: int = 100) -> DataFrame:
    """The k (sender, receiver) account pairs with the most transactions."""
    pairs = (dedupe_transactions(tx, ["from_account_id", "to_account_id", "amount"])
             .where(F.col("from_account_id").isNotNull() & F.col("to_account_id").isNotNull())
             .groupBy("from_account_id", "to_account_id")
             .agg(F.count(F.lit(1)).alias("tx_count"),
                  F.sum("amount").cast(MONEY_SUM).alias("total_amount")))
    return pairs.orderBy(F.col("tx_count").desc(), F.col("total_amount").desc(),
                         "from_account_id", "to_account_id").limit(k)


def tx_type_profile(tx: DataFrame) -> DataFrame:
    """Per stored tx_type: stored rows, distinct transactions and their total."""
    per_tx = tx.groupBy("tx_type", "tx_id", "amount").agg(F.count(F.lit(1)).alias("_copies"))
    return (per_tx.groupBy("tx_type")
            .agg(F.sum("_copies").alias("stored_rows"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_amount")))


def mart_reconciliation(mart: DataFrame, tx: DataFrame,
                        base: str = BASE_CURRENCY) -> DataFrame:
    """One row comparing the mart with its distinct source transactions.

    One full outer join on tx_id and one aggregate give completeness
    (missing, extra), amount totals and rouble rows whose value changed.
    """
    source = dedupe_transactions(tx, ["amount"]).select("tx_id", F.col("amount").alias("_src"),
                                            F.lit(1).alias("_in_src"))
    per_id = mart.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("original_amount").alias("_orig"),
        F.count_if((F.col("currency") == F.lit(base))
                   & ~F.col("amount_rub").eqNullSafe(F.col("original_amount"))).alias("_changed"))
    joined = source.join(per_id, "tx_id", "full_outer")
    return joined.agg(
        F.count("_in_src").alias("source_tx"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("mart_rows"),
        F.count_if(F.col("_in_src").isNotNull() & F.col("_rows").isNull()).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("_in_src").isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint").alias("extra"),
        money_sum(F.col("_src")).alias("source_amount"),
        money_sum(F.col("_orig")).alias("mart_amount"),
        F.coalesce(F.sum("_changed"), F.lit(0)).cast("bigint").alias("rub_changed"))


def quarantine_reasons(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct transaction with status 'valid' or 'quarantined' and the first reason.

    Reasons in order: missing_created_at, nonpositive_amount, unknown_sender,
    unknown_receiver.  NULL endpoints and unusual type text are valid.
    """
    ids = accounts.select("account_id")
    known_from = ids.select(F.col("account_id").alias("_f"), F.lit(True).alias("_f_ok"))
    known_to = ids.select(F.col("account_id").alias("_t"), F.lit(True).alias("_t_ok"))
    checked = left_join_nullable(
        left_join_nullable(dedupe_transactions(tx), known_from, "from_account_id", "_f"),
        known_to, "to_account_id", "_t")
    reason = (F.when(F.col("created_at").isNull(), "missing_created_at")
              .when(F.col("amount") <= 0, "nonpositive_amount")
              .when(F.col("from_account_id").isNotNull() & F.col("_f_ok").isNull(),
                    "unknown_sender")
              .when(F.col("to_account_id").isNotNull() & F.col("_t_ok").isNull(),
                    "unknown_receiver"))
    return (checked.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "valid")
                        .otherwise("quarantined"))
            .drop("_f", "_f_ok", "_t", "_t_ok"))


def dormant_accounts(accounts: DataFrame, tx: DataFrame, run_date, idle_days: int = 180) -> DataFrame:
    """Accounts that were active once but have had no transaction for ``idle_days``.

    Last activity is the latest created_at over the transactions an account
    sent or received, aggregated per account (partially before the shuffle,
    so a hot account costs one row per partition).  An account is dormant
    when that day lies more than ``idle_days`` days before ``run_date``.
    Accounts that never transacted are the idle accounts, not listed here.
    """
    ends = (tx.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"),
                      "created_at")
            .where(F.col("account_id").isNotNull()))
    last = ends.groupBy("account_id").agg(F.max("created_at").alias("last_activity"))
    days = F.datediff(F.lit(run_date), F.to_date("last_activity"))
    return (accounts.select("account_id", "client_id").join(last, "account_id")
            .where(days > idle_days)
            .select("account_id", "client_id", "last_activity", days.alias("days_idle")))


def client_balances_rub(balances: DataFrame, accounts: DataFrame, rates: DataFrame,
                        base: str = BASE_CURRENCY) -> DataFrame:
    """Per client: accounts, balances valued in roubles, and accounts that cannot be valued.

    ``balances`` is a snapshot (account_id, balance), such as the output of
    ``ledger.apply_balances``.  Rouble balances count as they are; others
    are multiplied by their currency's latest rate and rounded half-up to
    kopecks.  A non-NULL balance in a currency without a rate is counted in
    ``unpriced_accounts`` and left out of the total.
    """
    latest = bounded_broadcast(fx.latest_rates(rates).select(
        F.col("currency_code").alias("_code"), F.col("rate_to_rub").alias("_rate")))
    owned = (accounts.where(F.col("client_id").isNotNull())
             .select("account_id", "client_id", "currency")
             .join(balances.select("account_id", F.col("balance").alias("_bal")), "account_id")
             .join(latest, F.col("currency") == F.col("_code"), "left"))
    value = (F.when(F.col("currency") == F.lit(base), F.col("_bal"))
             .otherwise(round_money(F.col("_bal") * F.col("_rate"), MONEY_SUM)))
    return (owned.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 money_sum(value).alias("balance_rub"),
                 F.count_if(F.col("_bal").isNotNull() & value.isNull()).alias("unpriced_accounts")))


def _account_months(valued_tx: DataFrame) -> DataFrame:
    """Per (account, month): transactions sent and received, and their rouble value."""
    month = month_of(F.col("created_at"))
    sides = valued_tx.select(month.alias("month"), F.explode(F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.lit(True).alias("sent"),
                 F.col("amount_rub").alias("v")),
        F.struct(F.col("to_account_id").alias("account_id"), F.lit(False).alias("sent"),
                 F.col("amount_rub").alias("v")))).alias("s")).select("month", "s.*")
    return (sides.where(F.col("account_id").isNotNull())
            .groupBy("account_id", "month")
            .agg(F.count_if(F.col("sent")).alias("sent_count"),
                 F.count_if(~F.col("sent")).alias("received_count"),
                 F.sum(F.when(F.col("sent"), F.col("v"))).alias("_sent"),
                 F.sum(F.when(~F.col("sent"), F.col("v"))).alias("_got")))


def branch_turnover_rub(valued_tx: DataFrame, accounts: DataFrame,
                        branches: DataFrame) -> DataFrame:
    """Per (branch, month): rouble value sent and received by the branch's accounts.

    ``valued_tx`` is the rouble valuation with endpoints kept
    (``fx.value_in_roubles``).  Accounts without a branch form a row of their
    own per month; a branch that is not in ``branches`` has no city.
    """
    cities = bounded_broadcast(branches.select(F.col("branch_id").alias("_b"), "city"))
    return (_account_months(valued_tx)
            .join(accounts.select("account_id", "branch_id"), "account_id")
            .groupBy("branch_id", "month")
            .agg(money_sum(F.col("_sent")).alias("sent_rub"),
                 money_sum(F.col("_got")).alias("received_rub"))
            .join(cities, F.col("branch_id") == F.col("_b"), "left")
            .select("branch_id", "month", "city", "sent_rub", "received_rub"))


def monthly_client_activity(valued_tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (client, month): transactions sent and received and their rouble value.

    ``valued_tx`` is the rouble valuation with endpoints kept
    (``fx.value_in_roubles``).  Sums are built per (account, month) first and
    only then mapped to owners; a transfer between two accounts of one
    client counts on both sides.
    """
    owners = accounts.where(F.col("client_id").isNotNull()).select("account_id", "client_id")
    return (_account_months(valued_tx).join(owners, "account_id")
            .groupBy("client_id", "month")
            .agg(F.sum("sent_count").cast("bigint").alias("sent_count"),
                 F.sum("received_count").cast("bigint").alias("received_count"),
                 money_sum(F.col("_sent")).alias("sent_rub"),
                 money_sum(F.col("_got")).alias("received_rub")))


def turnover_cube(valued_tx: DataFrame, accounts: DataFrame, branches: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Rouble turnover by month, city, product and type, with all sixteen sets of subtotals.

    ``valued_tx`` is the rouble valuation with endpoints kept
    (``fx.value_in_roubles``).  City and product are those of the sending
    account or, where that is unknown, of the receiving one.  Transactions that
    need their receiver are summed per receiver first, so that a busy one meets
    the accounts as a few rows.  ``level`` has a bit for each dimension that is
    totalled (8 month, 4 city, 2 product, 1 type), which tells totals from
    unknown values.
    """
    cities = bounded_broadcast(branches.select("branch_id", "city"))
    names = bounded_broadcast(products.select("product_id", "product_name"))
    places = (accounts.join(cities, "branch_id", "left").join(names, "product_id", "left")
              .select("account_id", F.struct("city", "product_name").alias("place")))
    rows = valued_tx.select("tx_id", "from_account_id", "to_account_id", "tx_type", "amount_rub",
                            month_of(F.col("created_at")).alias("month"))
    totals = [F.sum("tx_count").alias("tx_count"), F.sum("value").alias("value")]
    by_sender = (left_join_nullable(rows, places.withColumnRenamed("account_id", "_f"),
                                    "from_account_id", "_f")
                 .groupBy(F.when(F.col("_f").isNull(), F.col("to_account_id")).alias("receiver"),
                          F.col("place").alias("sent_from"), "month", "tx_type")
                 .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_rub").alias("value")))
    placed = (left_join_nullable(by_sender, places.withColumnRenamed("account_id", "_t"),
                                 "receiver", "_t")
              .withColumn("place", F.coalesce("sent_from", "place"))
              .groupBy("month", "place.city", "place.product_name", "tx_type").agg(*totals))
    return (placed.cube("month", "city", "product_name", "tx_type")
            .agg(F.grouping_id().cast("int").alias("level"), *totals)
            .select("level", "month", "city", "product_name", "tx_type", "tx_count",
                    F.col("value").cast(MONEY_SUM).alias("amount_rub_total")))


def unusual_amounts(tx: DataFrame, least_history: int = 5, times: int = 10) -> DataFrame:
    """Transactions above ``times`` the mean of what their account had sent before.

    Only positive amounts with a sender and a time count.  An account needs
    ``least_history`` earlier transactions.  The comparison is exact: amount x
    count > times x sum.  Counts and sums run per (account, hour) and are
    carried on, so a busy sender is spread over tasks.
    """
    sent = (dedupe_transactions(tx, ["from_account_id", "amount", "created_at"])
            .where((F.col("amount") > 0) & F.col("from_account_id").isNotNull()
                   & F.col("created_at").isNotNull())
            .withColumnRenamed("from_account_id", "account_id"))
    numbered = number_in_order(sent, "account_id", hour_number(F.col("created_at")),
                               [F.col("created_at").asc(), F.col("tx_id").asc()], value="amount")
    count, total = F.col("history_count"), F.col("running_total") - F.col("amount")
    return (numbered.withColumn("history_count", (F.col("row_num") - 1).cast("bigint"))
            .where((count >= least_history) & (F.col("amount") * count > total * times))
            .select("tx_id", "account_id", "created_at", "amount", "history_count",
                    round_money(total / count).alias("usual_amount")))


def counterparty_concentration(tx: DataFrame) -> DataFrame:
    """Per receiving account: senders, total received and the largest sender's share.

    Pairs are summed first (a combining aggregate, so a receiver with very
    many payers costs one row per pair and partition), then folded per
    receiver.  The largest sender has the largest total, ties to the smaller
    id; top_share is its total over the receiver's total, NULL when that
    total is not positive.  Transactions without both endpoints are left out.
    """
    pairs = (dedupe_transactions(tx, ["from_account_id", "to_account_id", "amount"])
             .where(F.col("from_account_id").isNotNull() & F.col("to_account_id").isNotNull())
             .groupBy("to_account_id", "from_account_id")
             .agg(F.sum("amount").alias("_pair")))
    rank = F.struct(F.col("_pair"), (-F.col("from_account_id")).alias("_id"))
    per_receiver = pairs.groupBy("to_account_id").agg(
        F.count(F.lit(1)).alias("senders"),
        F.sum("_pair").cast(MONEY_SUM).alias("total_received"),
        F.max_by(F.struct("from_account_id", "_pair"), rank).alias("_top"))
    share = F.when(F.col("total_received") > 0,
                   F.col("_top._pair").cast("double") / F.col("total_received").cast("double"))
    return per_receiver.select("to_account_id", "senders", "total_received",
                               F.col("_top.from_account_id").alias("top_sender"),
                               F.col("_top._pair").cast(MONEY_SUM).alias("top_sender_amount"),
                               share.alias("top_share"))


def rate_jumps(rates: DataFrame, threshold_pct: float = 2.0) -> DataFrame:
    """Days whose deduplicated rate moved more than ``threshold_pct`` percent
    from the code's previous rated day.

    The rate table is a small fixed-size dimension, so one window per code
    is enough.  Codes compare as stored; rows without a code, a date or a
    rate are left out.
    """
    daily = (fx.dedupe_rates(rates)
             .where(F.col("currency_code").isNotNull() & F.col("effective_date").isNotNull()
                    & F.col("rate_to_rub").isNotNull()))
    w = Window.partitionBy("currency_code").orderBy("effective_date")
    with_prev = (daily.withColumn("prev_date", F.lag("effective_date").over(w))
                 .withColumn("prev_rate", F.lag("rate_to_rub").over(w)))
    # Percent change, rounded to six places.
    change = F.round((F.col("rate_to_rub") - F.col("prev_rate")) / F.col("prev_rate") * 100,
                     6).cast("double")
    return (with_prev.where(F.col("prev_rate").isNotNull() & (F.col("prev_rate") != 0))
            .withColumn("change_pct", change)
            .where(F.abs(F.col("change_pct")) > threshold_pct)
            .select("currency_code", "effective_date", "prev_date", "prev_rate",
                    "rate_to_rub", "change_pct"))


def fallback_value_by_month(valued_tx: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Per (month, currency): transactions valued at the fixed fallback rate and their rouble value.

    ``valued_tx`` is the rouble valuation (``fx.value_in_roubles``); rouble
    transactions never need a rate and are left out.
    """
    fell_back = valued_tx.where(~F.col("found") & ~F.col("currency").eqNullSafe(F.lit(base)))
    return (fell_back.groupBy(month_of(F.col("created_at")).alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast(MONEY_SUM).alias("original_total"),
                 F.sum("amount_rub").cast(MONEY_SUM).alias("amount_rub_total")))
