"""Runnable jobs over a folder of stored bank tables.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns the job's result as a DataFrame.  They are
the command-line and scheduler entry points; the operators they call take
DataFrames and can be reused on any source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek import schemas
from kopek.operators import (analytics, approx, clients, fx, graph, ledger, maintenance, network,
                             quality, reports)
from kopek.plans import pipeline
from kopek.sources import storage, synthetic, tiles
from kopek.sources.tables import register_table_view, scan_table, table_path
from kopek.streaming import jobs as streams


def _read(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, base_dir, name) for name in names]


# -- currency and the rouble mart -------------------------------------------

def fx_mart_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and publish the rouble mart dm_transactions_rub; return it read back.

    Every transaction is valued at its exact day's rate (fallback 90).  The
    mart is written as a complete new version before readers are switched to
    it, so a failed run leaves the previous mart readable and unchanged.
    """
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts",
                                "currency_rates")
    return storage.publish_version(spark, fx.fx_mart_daily(tx, accounts, rates),
                                   storage.warehouse_root(spark), "dm_transactions_rub",
                                   schema=schemas.DM_TRANSACTIONS_RUB)


def fx_mart_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value every transaction at its currency's latest rate, ignoring dates."""
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts",
                                "currency_rates")
    return fx.fx_mart_flat(tx, accounts, rates)


def transaction_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's currency: the sender account's, else the receiver's."""
    tx, accounts = _read(spark, base_dir, "bank_transactions", "accounts")
    return fx.transaction_currency(tx, accounts)


def dedupe_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One exchange rate per currency code and day, the latest loaded winning."""
    (rates,) = _read(spark, base_dir, "currency_rates")
    return fx.dedupe_rates(rates)


def latest_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent rate of each currency code."""
    (rates,) = _read(spark, base_dir, "currency_rates")
    return fx.latest_rates(rates)


def daily_rate_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's rate on its own day, else the fallback rate."""
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts",
                                "currency_rates")
    return fx.daily_rate_lookup(tx, accounts, rates)


# -- client and account questions -------------------------------------------

def _tx_accounts_holders(spark, base_dir):
    return _read(spark, base_dir, "bank_transactions", "accounts", "account_holders")


def transactions_with_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction with its sender's name or the cash-machine label."""
    return analytics.transactions_with_sender(*_tx_accounts_holders(spark, base_dir))


def sender_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount sent per sender name."""
    return analytics.sender_totals(*_tx_accounts_holders(spark, base_dir))


def top_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten sender names with the largest totals sent."""
    return analytics.top_senders(*_tx_accounts_holders(spark, base_dir))


def top_receivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten receiver names with the largest totals received."""
    return analytics.top_receivers(*_tx_accounts_holders(spark, base_dir))


def readable_transactions_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register v_transactions_readable over the stored tables and return it."""
    for name in ("bank_transactions", "accounts", "account_holders"):
        register_table_view(spark, base_dir, name)
    return analytics.register_readable_view(spark, "bank_transactions", "accounts",
                                            "account_holders")


def readable_view_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five cash withdrawals of the readable view."""
    return analytics.readable_view_by_type(readable_transactions_view(spark, base_dir))


def ghost_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holders without any account."""
    holders, accounts = _read(spark, base_dir, "account_holders", "accounts")
    return analytics.ghost_clients(holders, accounts)


def account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account paired with every transaction it sent or received."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return analytics.account_activity(accounts, tx)


def rank_account_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's transactions numbered from the oldest."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return analytics.rank_account_transactions(accounts, tx)


def first_transaction_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active account's earliest transaction."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return analytics.first_transaction_per_account(accounts, tx)


def last_transaction_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active account's latest transaction."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return analytics.last_transaction_per_account(accounts, tx)


def client_first_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active client's first transaction and the days from registration to it."""
    tx, accounts, holders = _tx_accounts_holders(spark, base_dir)
    return analytics.client_first_activity(holders, accounts, tx)


def client_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of first activity, how many clients are active in each later month."""
    tx, accounts, holders = _tx_accounts_holders(spark, base_dir)
    return analytics.client_retention(holders, accounts, tx)


def idle_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that never sent or received a transaction."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return analytics.idle_accounts(accounts, tx)


def account_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, counts and totals sent and received."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return analytics.account_turnover(accounts, tx)


def global_average_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean amount, materialised once as the session table temp_avg_amount."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return analytics.global_average_snapshot(spark, tx)


def above_average_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten transactions with amounts above the mean, smallest tx_id first."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return analytics.above_average_transactions(tx)


def client_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each holder with a map of account number to balance."""
    holders, accounts = _read(spark, base_dir, "account_holders", "accounts")
    return analytics.client_portfolio(holders, accounts)


def namesake_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of holders sharing a normalised name."""
    (holders,) = _read(spark, base_dir, "account_holders")
    return analytics.namesake_clients(holders)


def branch_product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts, holders and rouble balance per branch and product."""
    accounts, branches, products = _read(spark, base_dir, "accounts", "branches", "products")
    return analytics.branch_product_summary(accounts, branches, products)


def client_turnover_rub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder, rouble value sent and received."""
    tx, accounts, rates, holders = _read(spark, base_dir, "bank_transactions", "accounts",
                                         "currency_rates", "account_holders")
    return analytics.client_turnover_rub(fx.value_in_roubles(tx, accounts, rates),
                                         accounts, holders)


# -- balances and the ledger ----------------------------------------------------

def posting_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed balance postings of each transaction."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return ledger.posting_legs(tx)


def apply_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all transactions to the stored balances; publish the new snapshot version."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return storage.publish_version(spark, ledger.apply_balances(accounts, tx),
                                   storage.warehouse_root(spark), "account_balances")


def overdrawn_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with a negative balance after all postings."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return ledger.overdrawn_accounts(accounts, tx)


def balance_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running balance after every posting."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return ledger.balance_timeline(accounts, tx)


def guarded_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger calls replayed in order with overdraft and account checks."""
    (ops,) = _read(spark, base_dir, "ledger_ops")
    return ledger.guarded_ledger(ops)


# -- data quality ---------------------------------------------------------------

_QUALITY_TABLES = ["branches", "products", "account_holders", "accounts",
                   "bank_transactions", "currency_rates"]


def _quality_tables(spark, base_dir, names=None):
    names = names or _QUALITY_TABLES
    return dict(zip(names, _read(spark, base_dir, *names)))


def dq_nonpositive_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored transaction rows with amount <= 0."""
    rules = [quality.reference_rules()[0]]
    return quality.report(spark, _quality_tables(spark, base_dir, ["bank_transactions"]), rules)


def dq_missing_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holders whose email is NULL or empty."""
    rules = [quality.reference_rules()[1]]
    return quality.report(spark, _quality_tables(spark, base_dir, ["account_holders"]), rules)


def dq_null_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with a NULL balance."""
    rules = [quality.reference_rules()[2]]
    return quality.report(spark, _quality_tables(spark, base_dir, ["accounts"]), rules)


def dq_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values stored more than once, per declared key."""
    return quality.report(spark, _quality_tables(spark, base_dir), quality.duplicate_rules())


def dq_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-key values without a parent, per declared reference."""
    return quality.report(spark, _quality_tables(spark, base_dir), quality.orphan_rules())


def dq_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs in required columns."""
    return quality.report(spark, _quality_tables(spark, base_dir), quality.required_rules())


def dq_type_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values longer than their declared length."""
    names = ["account_holders", "accounts", "currency_rates"]
    return quality.report(spark, _quality_tables(spark, base_dir, names), quality.length_rules())


def dq_full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quality rule over all tables, written as a report table."""
    result = quality.report(spark, _quality_tables(spark, base_dir), quality.all_rules())
    return storage.publish_version(spark, result.coalesce(1), storage.warehouse_root(spark),
                                   "dq_full_report")


def dq_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gate's three rules counted and reported in order, written as a table.

    Returns the report; ``quality.enforce_gate`` on its rows raises for the
    first violated rule, as the daily refresh does.
    """
    tables = _quality_tables(spark, base_dir, ["bank_transactions", "account_holders",
                                               "accounts"])
    report = quality.gate_report(spark, tables)
    return storage.publish_version(spark, report.coalesce(1), storage.warehouse_root(spark),
                                   "dq_gate_report").orderBy("rule_no")


# -- reports ----------------------------------------------------------------------

def _mart(spark, base_dir):
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts",
                                "currency_rates")
    return fx.fx_mart_daily(tx, accounts, rates)


def daily_turnover_rub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rouble turnover per transaction type."""
    return reports.daily_turnover_rub(_mart(spark, base_dir))


def fallback_rate_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and currency, transactions with their day's rate and on the fallback."""
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts",
                                "currency_rates")
    return reports.fallback_rate_usage(tx, accounts, rates)


def missing_rate_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days without a rate inside each currency's rated span."""
    (rates,) = _read(spark, base_dir, "currency_rates")
    return reports.missing_rate_days(rates)


def currency_exposure_rub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances per currency, unconverted and in roubles at the latest rate."""
    accounts, rates = _read(spark, base_dir, "accounts", "currency_rates")
    return reports.currency_exposure_rub(accounts, rates)


def late_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions that arrived more than an hour behind earlier ones."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return reports.late_transactions(tx)


def counterparty_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred account pairs that trade most often."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return reports.counterparty_pairs(tx)


def tx_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored transaction type values with row and transaction counts."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return reports.tx_type_profile(tx)


def mart_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness and amount check of the rouble mart against its source."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return reports.mart_reconciliation(_mart(spark, base_dir), tx)


def quarantine_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split transactions into a clean table and a quarantine table with reasons.

    One pass writes both: the result is stored partitioned by status, so the
    clean table is the ``status=valid`` folder and the quarantine table the
    ``status=quarantined`` folder of the published version.
    """
    tx, accounts = _read(spark, base_dir, "bank_transactions", "accounts")
    classified = reports.quarantine_reasons(tx, accounts)
    stored = storage.publish_version(spark, classified, storage.warehouse_root(spark),
                                     "transactions_checked", partition_by=["status"],
                                     spread_by=["tx_id"])
    return stored.select("tx_id", "status", "reason")


# -- stored tables ---------------------------------------------------------------

def _root(spark):
    return storage.warehouse_root(spark)


def scan_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction table with its declared types; a type mismatch fails."""
    return scan_table(spark, base_dir, "bank_transactions", verify=True)


def dedupe_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the feed with one row per tx_id."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return storage.publish_version(spark, maintenance.distinct_transactions(tx), _root(spark),
                                   "bank_transactions_distinct")


def assign_surrogate_keys(spark: SparkSession, base_dir: str, start: int = 1) -> DataFrame:
    """Consecutive ids for holders by registration date (NULL last), then client_id."""
    (holders,) = _read(spark, base_dir, "account_holders")
    order = [F.col("registration_date").asc_nulls_last(), F.col("client_id").asc()]
    return maintenance.assign_surrogate_keys(holders, order, start=start) \
        .select("client_id", "new_id")


def mart_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the mart partitioned by month; report rows and totals per month."""
    stored = storage.publish_version(spark, maintenance.with_month(_mart(spark, base_dir)),
                                     _root(spark), "dm_transactions_rub_by_month",
                                     partition_by=["month"], spread_by=["tx_id"])
    return maintenance.monthly_summary(stored)


# -- streams -------------------------------------------------------------------------

def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (sink, checkpoint) pair for one run of a stream over a table."""
    import os
    from kopek.session import checkpoint_dir
    run = storage.new_version_id()
    return (os.path.join(_root(spark), "streams", name, run),
            os.path.join(checkpoint_dir(spark), "streams", name, run))


def stream_fx_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the transaction table into the rouble mart; return the mart written."""
    accounts, rates = _read(spark, base_dir, "accounts", "currency_rates")
    sink, ckpt = _stream_run(spark, "stream_fx_mart")
    streams.stream_fx_mart(spark, table_path(base_dir, "bank_transactions"), accounts, rates,
                           sink, ckpt)
    return streams.read_stream_mart(spark, sink)


def stream_daily_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the transaction table into daily rouble turnover; return the totals."""
    accounts, rates = _read(spark, base_dir, "accounts", "currency_rates")
    sink, ckpt = _stream_run(spark, "stream_daily_turnover")
    streams.stream_daily_turnover(spark, table_path(base_dir, "bank_transactions"), accounts,
                                  rates, sink, ckpt)
    return streams.read_daily_turnover(spark, sink)


def stream_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the transaction table into current balances; return them."""
    (accounts,) = _read(spark, base_dir, "accounts")
    sink, ckpt = _stream_run(spark, "stream_balances")
    streams.stream_balances(spark, table_path(base_dir, "bank_transactions"), accounts,
                            sink, ckpt)
    return streams.read_balances(spark, sink, accounts)


def stream_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the transaction table through the quality counters; return the last counts."""
    sink, ckpt = _stream_run(spark, "stream_quality_counts")
    streams.stream_quality_counts(spark, table_path(base_dir, "bank_transactions"), sink, ckpt)
    return streams.read_quality_counts(spark, sink)


def stream_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ledger calls through the guarded ledger; return every call's result."""
    sink, ckpt = _stream_run(spark, "stream_ledger")
    streams.stream_ledger(spark, table_path(base_dir, "ledger_ops"), sink, ckpt)
    return streams.read_ledger(spark, sink)


def daily_bank_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily refresh's four-step report (read, mart, gate, publish)."""
    return pipeline.daily_bank_refresh(spark, base_dir)


# -- graphs and approximate aggregates --------------------------------------------------

def account_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of accounts linked by transactions."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return graph.account_components(tx)


def transfer_reach(spark: SparkSession, base_dir: str, start: int = 2,
                   max_hops: int = 3) -> DataFrame:
    """Accounts reachable by transfers from one account within a few hops."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return graph.transfer_reach(tx, start, max_hops)


def approx_active_accounts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active accounts per day."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return approx.approx_active_accounts_daily(tx)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate rouble amount quantiles per transaction type."""
    return approx.approx_amount_quantiles(_mart(spark, base_dir))


def approx_top_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ten most frequent sending accounts."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return approx.approx_top_senders(tx)


def synthetic_bank_data(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Generate the six base tables at the size of the stored ones and store them.

    Holder and transaction counts, and the run date (the day after the latest
    stored transaction), are taken from the stored tables, so the generated
    set grows with them.  Returns each generated table's row count.
    """
    holders, tx = _read(spark, base_dir, "account_holders", "bank_transactions")
    stats = tx.agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("last")).first()
    n_clients = holders.count()
    as_of = (stats["last"].date() + dt.timedelta(days=1)) if stats["last"] else dt.date.today()
    tables = synthetic.synthetic_bank_data(spark, n_clients, stats["n"], seed, as_of)
    root = _root(spark)
    counts = []
    for name in schemas.BASE_TABLES:
        stored = storage.publish_version(spark, tables[name], root, f"synthetic_{name}",
                                         schema=schemas.TABLES[name])
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_bank_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the catalog tables if absent and load the stored base tables into them."""
    from kopek.sources import catalog
    catalog.create_tables(spark, _root(spark))
    names = schemas.BASE_TABLES + ["ledger_ops"]
    return catalog.load_tables(spark, dict(zip(names, _read(spark, base_dir, *names))))


def _run_date(tx: DataFrame) -> dt.date:
    """The day after the latest stored transaction: the as-of date the data implies."""
    last = tx.agg(F.max("created_at")).first()[0]
    return last.date() + dt.timedelta(days=1) if last else dt.date.today()


def dormant_accounts(spark: SparkSession, base_dir: str, idle_days: int = 180) -> DataFrame:
    """Accounts without any transaction in the 180 days before the run date."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return reports.dormant_accounts(accounts, tx, _run_date(tx), idle_days)


def client_balances_rub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's balances after all postings, valued in roubles at the latest rates."""
    accounts, tx, rates = _read(spark, base_dir, "accounts", "bank_transactions",
                                "currency_rates")
    return reports.client_balances_rub(ledger.apply_balances(accounts, tx), accounts, rates)


def monthly_client_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client and month, transactions sent and received and their rouble value."""
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts",
                                "currency_rates")
    return reports.monthly_client_activity(fx.value_in_roubles(tx, accounts, rates), accounts)


def branch_turnover_rub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per branch and month, the rouble value its accounts sent and received."""
    tx, accounts, rates, branches = _read(spark, base_dir, "bank_transactions", "accounts",
                                          "currency_rates", "branches")
    return reports.branch_turnover_rub(fx.value_in_roubles(tx, accounts, rates), accounts,
                                       branches)


def turnover_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rouble turnover by month, city, product and type with every subtotal, stored as a table."""
    tx, accounts, rates, branches, products = _read(
        spark, base_dir, "bank_transactions", "accounts", "currency_rates", "branches", "products")
    cube = reports.turnover_cube(fx.value_in_roubles(tx, accounts, rates), accounts, branches,
                                 products)
    return storage.publish_version(spark, cube, _root(spark), "turnover_cube")


def unusual_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions far larger than what their sending account had usually sent before."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return reports.unusual_amounts(tx)


def counterparty_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receiving account, how much of its money comes from its largest sender."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return reports.counterparty_concentration(tx)


def rate_jumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate moves of more than 2% between consecutive rated days of a currency."""
    (rates,) = _read(spark, base_dir, "currency_rates")
    return reports.rate_jumps(rates)


def ledger_account_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ledger account, calls by status and the final balance after the replay."""
    (ops,) = _read(spark, base_dir, "ledger_ops")
    return ledger.ledger_account_summary(ledger.guarded_ledger(ops))


def account_month_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's balance at the end of every month in which it had postings."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return ledger.account_month_balances(accounts, tx)


def fallback_value_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and currency, the rouble value of transactions priced at the fallback rate."""
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts",
                                "currency_rates")
    return reports.fallback_value_by_month(fx.value_in_roubles(tx, accounts, rates))


def merge_duplicate_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge clients that share an email and move their accounts; store both tables."""
    holders, accounts = _read(spark, base_dir, "account_holders", "accounts")
    root = _root(spark)
    path = storage.write_version(clients.merge_duplicate_clients(holders, accounts), root,
                                 "merged_clients")
    merged = spark.read.parquet(path)
    moved = storage.write_version(clients.reassign_accounts(accounts, merged), root,
                                  "merged_accounts")
    storage.publish_together(spark, root, {"merged_clients": path, "merged_accounts": moved})
    return merged


def trace_of_funds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which incoming money paid for which outgoing money in each account, and how long it lay there."""
    accounts, tx = _read(spark, base_dir, "accounts", "bank_transactions")
    return ledger.trace_of_funds(accounts, tx)


def _checked_values(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Transactions, accounts, and the transactions valued in roubles, all times checked."""
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts", "currency_rates")
    fx.check_times(tx)
    return tx, accounts, fx.value_in_roubles(tx, accounts, rates)


def money_loops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three accounts that pay each other in a circle, with the value that can have gone round."""
    _, _, valued = _checked_values(spark, base_dir)
    return network.money_loops(valued)


def account_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weight of each account in the payment network."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return network.account_influence(tx)


def activity_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of transactions on one account with at most an hour between them."""
    (tx,) = _read(spark, base_dir, "bank_transactions")
    return analytics.activity_bursts(tx)


def last_known_rate_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-currency transactions at the last known rate, beside their value in the mart."""
    tx, accounts, rates = _read(spark, base_dir, "bank_transactions", "accounts", "currency_rates")
    return fx.last_known_rate_value(tx, accounts, rates)


STATEMENT_TILES = ("account", "day")


def account_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every account's transactions in tiles by account and day; return them read back.

    ``read_statements`` reads one account or one day from few files.
    """
    tx, accounts, valued = _checked_values(spark, base_dir)
    day = F.unix_date(F.to_date("created_at"))
    ends = tx.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account"),
                     day.alias("day")).where(F.col("account").isNotNull())
    tiled = tiles.add_ranges(analytics.account_statements(accounts, valued),
                             {"account": F.col("account_id"), "day": day},
                             tiles.find_cuts(ends, STATEMENT_TILES))
    stored = storage.publish_version(spark, tiled, _root(spark), "account_statements",
                                     partition_by=tiles.range_columns(STATEMENT_TILES))
    return stored.drop(*tiles.range_columns(STATEMENT_TILES))


def read_statements(spark: SparkSession, account_id: int | None = None,
                    day: dt.date | None = None) -> DataFrame:
    """The stored statements of one account, one day, or both, from the files that can hold them."""
    found = storage.read_published(spark, _root(spark), "account_statements")
    if account_id is not None:
        found = found.where(tiles.holds("account", account_id) & (F.col("account_id") == account_id))
    if day is not None:
        number = (day - dt.date(1970, 1, 1)).days
        found = found.where(tiles.holds("day", number) & (F.to_date("created_at") == F.lit(day)))
    return found.drop(*tiles.range_columns(STATEMENT_TILES))
