"""Properties: random ledger calls against a plain replay, and join shapes of the plans."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kopek import jobs
from kopek.operators import fx, ledger
from kopek.schemas import LEDGER_OPS

OPS = st.sampled_from(["open", "deposit", "withdraw", "Deposit", "close", None])
AMOUNTS = st.one_of(st.none(), st.integers(min_value=-500, max_value=5000))
CALLS = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["A", "B", None]),
                           OPS, AMOUNTS), min_size=1, max_size=40)


def _replay(calls):
    """Reference replay over a dict of balances, one call at a time."""
    balances, out = {}, []
    for seq, (client, number, op, cents) in enumerate(calls, start=1):
        key = (client, number)
        if client is None or number is None:
            out.append((seq, "no_account", None))
            continue
        status, after = ledger.ledger_step(balances.get(key), op, cents)
        if after is not None or key in balances:
            balances[key] = after
        out.append((seq, status, after))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(calls=CALLS, seq_bucket=st.sampled_from([1, 3, 10, 1_000_000]))
def test_guarded_ledger_matches_plain_replay(spark, calls, seq_bucket):
    rows = [(seq, client, number, op, None if cents is None else Decimal(cents) / 100)
            for seq, (client, number, op, cents) in enumerate(calls, start=1)]
    df = spark.createDataFrame(rows, LEDGER_OPS)
    got = sorted((r.seq, r.status, None if r.balance_after is None else int(r.balance_after * 100))
                 for r in ledger.guarded_ledger(df, 3, seq_bucket).collect())
    assert got == _replay(calls)


def test_account_pairing_plans_have_no_nested_loop(spark, sf0001):
    for name in ("account_activity", "first_transaction_per_account",
                 "last_transaction_per_account", "rank_account_transactions"):
        df = getattr(jobs, name)(spark, sf0001)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_left_join_with_missing_keys_equals_plain_left_join(spark):
    from compare import spark_rows
    from kopek.operators.common import left_join_nullable
    # Many rows without a key, repeated rows and a key with no partner.
    left = spark.createDataFrame(
        [(i, None if i % 3 else i % 7) for i in range(60)] + [(1, None), (1, None), (99, 42)],
        "id bigint, k bigint")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(7)], "rk bigint, v string")
    plain = left.join(right, left["k"] == right["rk"], "left")
    joined = left_join_nullable(left, right, "k", "rk")
    assert spark_rows(joined) == spark_rows(plain)
    # Rows are dealt by the stand-in key, so those without a key spread.
    shuffled = left_join_nullable(left, right.hint("merge"), "k", "rk")
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_spread_key" in plan


def test_hot_account_is_numbered_in_several_tasks(spark):
    from pyspark.sql import functions as F
    from kopek.operators.ordered import number_in_order
    rows = spark.createDataFrame([(1, i) for i in range(1000)], "account int, id long")
    known = spark.createDataFrame([(1,)], "account int").hint("merge")
    numbered = number_in_order(rows.join(known, "account"), "account", F.floor(F.col("id") / 10),
                               [F.col("id").asc()])
    assert numbered.where(F.col("row_num") != F.col("id") + 1).count() == 0
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(account#\d+, _bucket#\d+L, \d+\), REPARTITION", plan)


@pytest.mark.parametrize("job", [
    jobs.balance_timeline,
    jobs.rank_account_transactions,
    jobs.trace_of_funds,
])
def test_no_task_gathers_the_transactions_of_an_account(spark, sf0001, job, monkeypatch):
    """Only totals are dealt out by account alone, whatever the size of the account table."""
    frames, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df: frames.append(df) or checkpoint(df))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "-1")
        frames.append(job(spark, sf0001))
        plan = "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in frames)
    finally:
        spark.conf.set(name, before)
    dealt = re.findall(r"hashpartitioning\(account_id#\d+L, \d+\).*\n(.*\n.*)", plan)
    assert dealt
    assert not [rows for rows in dealt if "tx_id" in rows]


def test_currency_join_sorts_no_transactions(spark, sf0001):
    """The rows of a busy account are looked up as they pass, not held to be sorted."""
    from compare import spark_rows
    from kopek.sources.tables import scan_table
    tx, accounts = (scan_table(spark, sf0001, n) for n in ("bank_transactions", "accounts"))
    joined = fx.resolve_currency(tx, accounts, broadcast_max_rows=0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[account_id#\d+L\]", plan)
    assert spark_rows(joined) == spark_rows(fx.resolve_currency(tx, accounts))


def test_currency_of_many_accounts_shuffles_transactions_once(spark, sf0001):
    from kopek.operators.common import dedupe_transactions
    from kopek.sources.tables import scan_table
    tx, accounts = (scan_table(spark, sf0001, n) for n in ("bank_transactions", "accounts"))
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "false")
        joined = fx.resolve_currency(dedupe_transactions(tx), accounts, broadcast_max_rows=0)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert len(re.findall(r"- Exchange hashpartitioning\(tx_id#\d+L, \d+\), REPARTITION", plan)) == 1


def test_currency_of_many_accounts_without_ids_or_listed_twice(spark):
    tx = spark.createDataFrame(
        [(1, 10, 20), (1, 10, 20), (2, None, 20), (3, 30, 20), (4, 99, None), (None, 10, 20)],
        "tx_id long, from_account_id long, to_account_id long")
    accounts = spark.createDataFrame(
        [(10, "USD"), (10, "USD"), (20, "EUR"), (30, None), (None, "RUB")], "account_id long, currency string")
    found = fx.resolve_currency(tx, accounts, broadcast_max_rows=0).select("tx_id", "currency").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, "USD"), (1, "USD"), (2, "EUR"), (3, "EUR"), (4, None), (None, None)]


def test_mart_reconciles_with_its_source(spark, sf001):
    row = jobs.mart_reconciliation(spark, sf001).first()
    assert row.missing == row.extra == row.rub_changed == 0
    assert row.source_tx == row.mart_rows
    assert row.source_amount == row.mart_amount


def test_transfers_net_to_zero_and_legs_explain_balances(spark, sf001):
    from pyspark.sql import functions as F
    from kopek.sources.tables import scan_table
    tx = scan_table(spark, sf001, "bank_transactions")
    accounts = scan_table(spark, sf001, "accounts")
    legs = ledger.posting_legs(tx)
    both = (tx.where("tx_type = 'transfer' AND from_account_id IS NOT NULL "
                     "AND to_account_id IS NOT NULL").select("tx_id").distinct())
    nets = legs.join(both, "tx_id").groupBy("tx_id").agg(F.sum("delta").alias("net"))
    assert nets.where("net <> 0").count() == 0
    after = ledger.apply_balances(accounts, tx).withColumnRenamed("balance", "after")
    moved = legs.groupBy("account_id").agg(F.sum("delta").alias("moved"))
    check = (accounts.join(after, "account_id").join(moved, "account_id", "left")
             .where(F.col("balance").isNotNull())
             .where(F.col("after") != F.col("balance") + F.coalesce("moved", F.lit(0))))
    assert check.count() == 0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(min_value=-5_000_000_000, max_value=5_000_000_000),
                                st.integers(min_value=1, max_value=2_000_000)),
                      min_size=1, max_size=30))
def test_conversion_rounds_half_up_exactly(spark, pairs):
    from decimal import ROUND_HALF_UP
    from pyspark.sql import functions as F
    from kopek.functions.money import convert_amount
    rows = [(Decimal(a) / 100, Decimal(r) / 10000) for a, r in pairs]
    df = spark.createDataFrame(rows, "amount decimal(15,2), rate decimal(10,4)")
    got = [r[0] for r in df.select(convert_amount(F.col("amount"), F.lit("USD"),
                                                  F.col("rate"))).collect()]
    want = [(a * r).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for a, r in rows]
    assert got == want
