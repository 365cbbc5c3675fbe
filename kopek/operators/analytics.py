"""Client and account questions over the transaction feed.

Every job counts each tx_id once (repeated deliveries are dropped first) and
sums amounts unconverted, across types and currencies, as the analytical
queries of the bank do.  Where a result is per name or per client, the
transactions are first summed per account, with a partial aggregate before
the shuffle, and only those account totals meet the account and holder
tables; a receiving account that takes a large share of all rows therefore
never forms one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.functions.money import coalesce_fallback, hour_number, money_sum, name_key
from kopek.operators.common import bounded_broadcast, dedupe_transactions, left_join_nullable
from kopek.operators.ordered import number_in_order
from kopek.schemas import MEAN, MONEY, MONEY_SUM

# Sender label for rows without a sender name: "deposit through a cash machine"
# in the listing and totals, "cash machine" in the readable view.
ATM_DEPOSIT_LABEL = "Внесение через банкомат"
ATM_LABEL = "Банкомат"
READABLE_VIEW = "v_transactions_readable"
AVERAGE_TABLE = "temp_avg_amount"


def _owner_names(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """account_id -> full_name of its owner, for owned accounts with a known holder."""
    return (accounts.select("account_id", "client_id")
            .join(holders.select("client_id", "full_name"), "client_id", "inner")
            .select("account_id", "full_name"))


def _with_sender_name(tx: DataFrame, accounts: DataFrame, holders: DataFrame,
                      label: str) -> DataFrame:
    names = _owner_names(accounts, holders).withColumnRenamed("account_id", "_sid")
    return (left_join_nullable(tx, names, "from_account_id", "_sid")
            .withColumn("sender_name", coalesce_fallback(F.col("full_name"), label))
            .drop("_sid", "full_name"))


def transactions_with_sender(tx: DataFrame, accounts: DataFrame, holders: DataFrame,
                             label: str = ATM_DEPOSIT_LABEL) -> DataFrame:
    """Every transaction with its sender's name, or the cash-machine label."""
    narrow = dedupe_transactions(tx, ["from_account_id", "amount", "tx_type"])
    return (_with_sender_name(narrow, accounts, holders, label)
            .select("tx_id", "sender_name", F.col("amount").cast(MONEY), "tx_type"))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_readable_view(spark: SparkSession, tx_table: str, accounts_table: str,
                           holders_table: str, name: str = READABLE_VIEW,
                           label: str = ATM_LABEL) -> DataFrame:
    """Publish the readable listing as a named view over catalog tables.

    Two views are defined by their query text, so every read resolves the
    tables again and sees their current rows: ``<name>_owners`` maps accounts
    to their owners' names, and ``name`` looks each distinct transaction up in
    it once.  Transactions without a sender get a number of their own as join
    key, as in ``left_join_nullable``.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMP VIEW {name}_owners AS
        SELECT account_id AS owned_id, full_name AS owner_name
        FROM {accounts_table} JOIN {holders_table} USING (client_id)""")
    spark.sql(f"""
        CREATE OR REPLACE TEMP VIEW {name} AS
        WITH feed AS (
            SELECT DISTINCT tx_id, created_at, from_account_id AS sender, amount, tx_type,
                            nvl(from_account_id, -1 - abs(tx_id)) AS spread_key
            FROM {tx_table})
        SELECT tx_id, created_at, nvl(owner_name, {_sql_string(label)}) AS sender_name,
               amount, tx_type
        FROM feed LEFT JOIN {name}_owners ON spread_key = owned_id AND sender IS NOT NULL""")
    return spark.table(name)


def readable_view_by_type(view: DataFrame, tx_type: str = "cash_withdrawal",
                          n: int = 5) -> DataFrame:
    """The first ``n`` rows by tx_id of one exact transaction type."""
    return view.where(F.col("tx_type") == F.lit(tx_type)).orderBy("tx_id").limit(n)


def _sent_per_account(tx: DataFrame) -> DataFrame:
    return (dedupe_transactions(tx, ["from_account_id", "amount"])
            .groupBy("from_account_id")
            .agg(F.sum("amount").alias("_sent")))


def sender_totals(tx: DataFrame, accounts: DataFrame, holders: DataFrame,
                  label: str = ATM_DEPOSIT_LABEL) -> DataFrame:
    """Total amount sent per exact sender name; rows without one under the label.

    Summed per sending account first, so the name join works on account
    totals rather than on transactions.
    """
    per_account = _sent_per_account(tx)
    names = _owner_names(accounts, holders).withColumnRenamed("account_id", "_sid")
    named = (per_account.join(names, per_account["from_account_id"] == names["_sid"], "left")
             .withColumn("sender_name", coalesce_fallback(F.col("full_name"), label)))
    return (named.groupBy("sender_name")
            .agg(F.sum("_sent").cast(MONEY_SUM).alias("total_sent")))


def _top_k(totals: DataFrame, value: str, name: str, k: int) -> DataFrame:
    """The k largest totals, ties by name in code-point order, ranked from 1."""
    ordered = [F.col(value).desc(), F.col(name).asc()]
    top = totals.orderBy(*ordered).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*ordered)).alias("rank"),
                      name, value)


def top_senders(tx: DataFrame, accounts: DataFrame, holders: DataFrame, k: int = 10,
                label: str = ATM_DEPOSIT_LABEL) -> DataFrame:
    """The k sender names with the largest totals; the label competes like a name."""
    return _top_k(sender_totals(tx, accounts, holders, label), "total_sent",
                  "sender_name", k)


def top_receivers(tx: DataFrame, accounts: DataFrame, holders: DataFrame,
                  k: int = 10) -> DataFrame:
    """The k receiver names with the largest totals received."""
    per_account = (dedupe_transactions(tx, ["to_account_id", "amount"])
                   .where(F.col("to_account_id").isNotNull())
                   .groupBy("to_account_id").agg(F.sum("amount").alias("_got")))
    names = _owner_names(accounts, holders).withColumnRenamed("account_id", "to_account_id")
    totals = (per_account.join(names, "to_account_id", "inner")
              .groupBy(F.col("full_name").alias("receiver_name"))
              .agg(F.sum("_got").cast(MONEY_SUM).alias("total_received")))
    return _top_k(totals, "total_received", "receiver_name", k)


def ghost_clients(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Holders whose client_id owns no account (NULL owners are ignored)."""
    owners = accounts.where(F.col("client_id").isNotNull()).select("client_id")
    return (holders.join(owners, "client_id", "left_anti")
            .select("full_name", "email", "registration_date"))


def _endpoints(tx: DataFrame) -> Column:
    """Distinct non-NULL endpoints of a transaction (a self-transfer once)."""
    return F.explode(F.array_distinct(F.array_compact(
        F.array(F.col("from_account_id"), F.col("to_account_id")))))


def _activity(tx: DataFrame) -> DataFrame:
    """(account, transaction) for both ends of every transaction, known account or not."""
    return dedupe_transactions(tx).select(
        _endpoints(tx).alias("account_id"), "tx_id", F.col("amount").cast(MONEY),
        "tx_type", "created_at")


def account_activity(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """(account, transaction) for every transaction an account sent or received.

    The OR condition of the pairing is rewritten as an equi-join: each
    transaction is expanded to its distinct endpoints and semi-joined to the
    accounts, so no nested-loop join is planned.
    """
    return _activity(tx).join(accounts.select("account_id"), "account_id", "left_semi")


def account_statements(accounts: DataFrame, valued_tx: DataFrame) -> DataFrame:
    """Every account's transactions with direction, other account and rouble value.

    ``direction`` is 'out', 'in' or, for a transfer to itself, 'self'.
    """
    sender, receiver = F.col("from_account_id"), F.col("to_account_id")
    mine = F.col("account_id")
    return (valued_tx.withColumn("account_id", _endpoints(valued_tx))
            .join(accounts.select("account_id"), "account_id", "left_semi")
            .select("account_id", "tx_id", "created_at",
                    F.when(sender == receiver, "self").when(sender == mine, "out")
                    .otherwise("in").alias("direction"),
                    F.when(sender == mine, receiver).otherwise(sender).alias("counterparty_id"),
                    F.col("amount").cast(MONEY), F.col("amount_rub").cast(MONEY)))


def activity_bursts(tx: DataFrame, gap_seconds: int = 3600, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` transactions of an account, each soon after the one before.

    A run goes on while the next transaction comes at most ``gap_seconds`` later.
    Transactions without a time are left out.

    Transactions of one account that lie in the same stretch of ``gap_seconds``
    always share a run, so they are added up first, wherever they are.  Only
    these sums are put in order, and their number depends on the time covered,
    not on how busy the account is.
    """
    at = F.col("created_at")
    second = hour_number(at) * 3600 + F.minute(at) * 60 + F.second(at)
    stretches = (dedupe_transactions(tx, ["from_account_id", "to_account_id", "amount", "created_at"])
                 .where(at.isNotNull())
                 .select(_endpoints(tx).alias("account_id"), "created_at", "amount",
                         F.floor(second / gap_seconds).alias("stretch"))
                 .groupBy("account_id", "stretch")
                 .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"),
                      F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    order = Window.partitionBy("account_id").orderBy("stretch")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    begins = F.coalesce(F.col("first") > F.lag("last").over(order) + gap, F.lit(True))
    return (stretches.withColumn("begins", begins.cast("int"))
            .withColumn("run", F.sum("begins").over(order))
            .groupBy("account_id", "run")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                 F.sum("n").alias("tx_count"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
            .where(F.col("tx_count") >= least).drop("run"))


def rank_account_transactions(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each account's transactions numbered from the oldest (NULL times last, then tx_id).

    Numbering runs per (account, hour) in parallel and is then shifted by the
    counts of the account's earlier hours, so one very active account is not
    numbered in a single task.
    """
    return number_in_order(
        _activity(tx), "account_id", hour_number(F.col("created_at")),
        [F.col("created_at").asc_nulls_last(), F.col("tx_id").asc()],
        known=accounts.select("account_id").distinct())


def _extreme(rows: DataFrame, key: str, latest: bool) -> DataFrame:
    """The earliest or latest transaction of each ``key``; NULL times lose against any time."""
    has_time = F.col("created_at").isNotNull()
    order = F.struct((has_time if latest else ~has_time).alias("t"), "created_at", "tx_id")
    row = F.struct("tx_id", "amount", "tx_type", "created_at")
    pick = F.max_by if latest else F.min_by
    return rows.groupBy(key).agg(pick(row, order).alias("r")).select(key, "r.*")


def _pick_per_account(accounts: DataFrame, tx: DataFrame, latest: bool) -> DataFrame:
    """One transaction per account, picked before the accounts are looked up.

    The aggregate combines partially on every input partition, so a hot
    account costs one row per partition, and the join sees one row per
    account.  Repeated deliveries are equal and need no removal here.
    """
    sides = tx.select(_endpoints(tx).alias("account_id"), "tx_id", F.col("amount").cast(MONEY),
                      "tx_type", "created_at")
    return (_extreme(sides, "account_id", latest)
            .join(accounts.select("account_id"), "account_id", "left_semi"))


def first_transaction_per_account(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each active account's earliest transaction (NULL times last, ties to smallest tx_id)."""
    return _pick_per_account(accounts, tx, latest=False)


def client_first_activity(holders: DataFrame, accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each active client's earliest transaction over all accounts, and the days up to it.

    The days count from registration and are negative for a transaction
    before it.  Each account's first transaction is found first; only those
    are compared per client.
    """
    owned = (accounts.where(F.col("client_id").isNotNull()).select("account_id", "client_id")
             .join(_pick_per_account(accounts, tx, latest=False), "account_id"))
    return (holders.select("client_id", "registration_date")
            .join(_extreme(owned, "client_id", latest=False), "client_id")
            .withColumn("days_to_first", F.datediff(F.to_date("created_at"), "registration_date")))


def last_transaction_per_account(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each active account's latest transaction (NULL times only if nothing else)."""
    return _pick_per_account(accounts, tx, latest=True)


def client_retention(holders: DataFrame, accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Of the clients first active in one month, how many are active in each later one.

    A client is active in a month if one of its accounts sent or received a
    transaction in it.  Accounts and months are made distinct before the
    owners are looked up; a client then has at most one entry per month.
    """
    months = (tx.where(F.col("created_at").isNotNull())
              .select(_endpoints(tx).alias("account_id"),
                      F.trunc(F.to_date("created_at"), "month").alias("month")).distinct())
    active = (months.join(accounts.select("account_id", "client_id"), "account_id")
              .join(holders.select("client_id"), "client_id", "left_semi")
              .groupBy("client_id").agg(F.collect_set("month").alias("months"))
              .select(F.array_min("months").alias("first"), F.explode("months").alias("month")))
    since = F.months_between("month", "first").cast("int")
    counts = active.groupBy("first", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_clients"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_clients"))).over(
        Window.partitionBy("first"))
    return (counts.withColumn("cohort_size", size)
            .select(F.date_format("first", "yyyy-MM").alias("cohort"), "months_since",
                    "cohort_size", "active_clients",
                    (F.col("active_clients") / F.col("cohort_size")).alias("active_share")))


def idle_accounts(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Accounts that never sent or received a transaction."""
    used = (tx.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"))
            .where(F.col("account_id").isNotNull()).distinct())
    return (accounts.join(used, "account_id", "left_anti")
            .select("account_id", "client_id", "currency", "opened_at"))


def account_turnover(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Per account: count and total of transactions sent and received, unconverted."""
    distinct_tx = dedupe_transactions(tx, ["from_account_id", "to_account_id", "amount"])
    sides = distinct_tx.select(F.explode(F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.lit(True).alias("sent"),
                 F.col("amount").alias("amount")),
        F.struct(F.col("to_account_id").alias("account_id"), F.lit(False).alias("sent"),
                 F.col("amount").alias("amount")))).alias("s")).select("s.*")
    per_account = (sides.where(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.count_if(F.col("sent")).alias("sent_count"),
                        F.sum(F.when(F.col("sent"), F.col("amount"))).alias("sent_amount"),
                        F.count_if(~F.col("sent")).alias("received_count"),
                        F.sum(F.when(~F.col("sent"), F.col("amount"))).alias("received_amount")))
    return (accounts.select("account_id").join(per_account, "account_id", "left")
            .select("account_id",
                    F.coalesce("sent_count", F.lit(0)).cast("bigint").alias("sent_count"),
                    F.coalesce("sent_amount", F.lit(0)).cast(MONEY_SUM).alias("sent_amount"),
                    F.coalesce("received_count", F.lit(0)).cast("bigint").alias("received_count"),
                    F.coalesce("received_amount", F.lit(0)).cast(MONEY_SUM)
                    .alias("received_amount")))


def global_average(tx: DataFrame) -> DataFrame:
    """One row: mean amount over distinct transactions, half-up to six places."""
    stats = dedupe_transactions(tx, ["amount"]).agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"))
    return stats.select(F.round(F.col("s") / F.col("n"), 6).cast(MEAN).alias("global_avg"))


def global_average_snapshot(spark: SparkSession, tx: DataFrame,
                            name: str = AVERAGE_TABLE) -> DataFrame:
    """Compute the mean once, materialise it and register it as a session table.

    The one-row result is checkpointed to the shared checkpoint folder, so
    later queries that read ``name`` reuse the stored value rather than
    rescanning the transactions.
    """
    from kopek.sources.catalog import temp_snapshot
    return temp_snapshot(global_average(tx), name)


def above_average_transactions(tx: DataFrame, k: int = 10) -> DataFrame:
    """Up to k transactions, smallest tx_id first, whose amount is above the mean.

    The comparison is exact: amount x count > sum, with no rounded mean.  The
    two totals are one aggregate row, read once and used as literals.
    """
    distinct_tx = dedupe_transactions(tx, ["amount"])
    stats = distinct_tx.agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return distinct_tx.select("tx_id", "amount", F.lit(None).cast(MEAN).alias("global_avg")) \
            .limit(0)
    total = F.lit(stats["s"]).cast(MONEY_SUM)
    count = F.lit(stats["n"]).cast("bigint")
    mean = F.round(total / count, 6).cast(MEAN)
    return (distinct_tx.where(F.col("amount") * count > total)
            .orderBy("tx_id").limit(k)
            .select("tx_id", F.col("amount").cast(MONEY), mean.alias("global_avg")))


def client_portfolio(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each holder with a map account_number -> balance (empty if none).

    Two accounts of one client with one number: the higher account_id wins.
    """
    per_number = (accounts.where(F.col("client_id").isNotNull())
                  .groupBy("client_id", "account_number")
                  .agg(F.max_by("balance", "account_id").alias("balance")))
    per_client = (per_number.groupBy("client_id")
                  .agg(F.map_from_entries(F.array_sort(F.collect_list(
                      F.struct("account_number", "balance")))).alias("accounts")))
    empty = F.create_map().cast("map<string,decimal(15,2)>")
    return (holders.select("client_id", "full_name", "email")
            .join(per_client, "client_id", "left")
            .select("client_id", "full_name", "email",
                    F.coalesce(F.col("accounts"), empty).alias("accounts")))


def namesake_clients(holders: DataFrame) -> DataFrame:
    """Names held by two or more clients once spacing, case and Unicode form are normalised."""
    keyed = holders.select(name_key(F.col("full_name")).alias("name_key"), "client_id")
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("client_count"),
                 F.array_sort(F.collect_list("client_id")).alias("client_ids"))
            .where(F.col("client_count") >= 2))


def branch_product_summary(accounts: DataFrame, branches: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Accounts, distinct holders and rouble balance per (branch, product)."""
    grouped = (accounts.groupBy("branch_id", "product_id")
               .agg(F.count(F.lit(1)).alias("accounts"),
                    F.count_distinct("client_id").alias("holders"),
                    money_sum(F.when(F.col("currency") == "RUB", F.col("balance")))
                    .alias("rub_balance")))
    cities = bounded_broadcast(branches.select(F.col("branch_id").alias("_b"), "city"))
    names = bounded_broadcast(products.select(F.col("product_id").alias("_p"), "product_name"))
    return (grouped.join(cities, grouped["branch_id"] == cities["_b"], "left")
            .join(names, grouped["product_id"] == names["_p"], "left")
            .select("branch_id", "product_id", "city", "product_name", "accounts",
                    "holders", "rub_balance"))


def client_turnover_rub(valued_tx: DataFrame, accounts: DataFrame,
                        holders: DataFrame) -> DataFrame:
    """Per holder: rouble value sent from and received into their accounts.

    ``valued_tx`` is the rouble valuation with the endpoints kept
    (``fx.value_in_roubles``).  Totals are built per account first and only
    then mapped to owners.
    """
    sides = valued_tx.select(F.explode(F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.lit(True).alias("sent"),
                 F.col("amount_rub").alias("v")),
        F.struct(F.col("to_account_id").alias("account_id"), F.lit(False).alias("sent"),
                 F.col("amount_rub").alias("v")))).alias("s")).select("s.*")
    per_account = (sides.where(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.sum(F.when(F.col("sent"), F.col("v"))).alias("_sent"),
                        F.sum(F.when(~F.col("sent"), F.col("v"))).alias("_got")))
    per_client = (per_account.join(accounts.select("account_id", "client_id"), "account_id")
                  .groupBy("client_id")
                  .agg(F.sum("_sent").alias("_sent"), F.sum("_got").alias("_got")))
    return (holders.select("client_id").join(per_client, "client_id", "left")
            .select("client_id",
                    F.coalesce("_sent", F.lit(0)).cast(MONEY_SUM).alias("sent_rub"),
                    F.coalesce("_got", F.lit(0)).cast(MONEY_SUM).alias("received_rub")))
