"""Currency resolution, rate lookup and the rouble marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kopek import jobs
from kopek.operators import fx
from kopek.schemas import ACCOUNTS, BANK_TRANSACTIONS, CURRENCY_RATES

def _edge_tables(spark):
    """Small hand-made tables with the cases the rules single out."""
    ts = dt.datetime
    accounts = spark.createDataFrame([
        (10, 1, 1, 1, "A10", Decimal("1000.00"), "RUB", None),
        (11, 1, 1, 1, "A11", Decimal("100.00"), "USD", None),
        (20, 2, 1, 1, "A20", Decimal("50.00"), "EUR", None),
        (30, 3, 1, 1, "A30", None, None, None),
        (40, None, 1, 1, "A40", Decimal("0.00"), "RUB", None),
        (50, 3, 1, 1, "A50", Decimal("7.00"), "RUB", None),
    ], ACCOUNTS)
    rates = spark.createDataFrame([
        (1, "USD", Decimal("88.0000"), dt.date(2024, 3, 1)),
        (2, "USD", Decimal("90.5000"), dt.date(2024, 3, 1)),
        (3, "EUR", Decimal("100.0000"), dt.date(2024, 3, 1)),
    ], CURRENCY_RATES)
    tx = spark.createDataFrame([
        (1, 10, 11, Decimal("200.00"), "transfer", ts(2024, 3, 1, 9)),
        (2, 11, 20, Decimal("10.01"), "payment", ts(2024, 3, 1, 9)),
        (2, 11, 20, Decimal("10.01"), "payment", ts(2024, 3, 1, 9)),
        (3, None, 20, Decimal("5.00"), "cash_deposit", ts(2024, 3, 1, 23, 59, 59)),
        (4, 20, None, Decimal("80.00"), "cash_withdrawal", ts(2024, 3, 2)),
        (5, 10, 20, Decimal("300.00"), "salary", ts(2024, 3, 2, 10)),
        (6, 10, 10, Decimal("40.00"), "transfer", ts(2024, 3, 2, 11)),
        (7, 30, None, Decimal("2.00"), "cash_withdrawal", ts(2024, 3, 3, 8)),
        (8, 40, 10, Decimal("0.00"), "transfer", ts(2024, 3, 3, 9)),
        (9, 30, 11, Decimal("1.00"), "transfer", ts(2024, 3, 1, 12)),
    ], BANK_TRANSACTIONS)
    return tx, accounts, rates


def test_daily_mart_edge_cases(spark):
    tx, accounts, rates = _edge_tables(spark)
    got = {r.tx_id: (r.currency, r.amount_rub)
           for r in fx.fx_mart_daily(tx, accounts, rates).collect()}
    assert got == {
        1: ("RUB", Decimal("200.00")),
        2: ("USD", Decimal("905.91")),   # 10.01 x 90.5 = 905.905, half-up
        3: ("EUR", Decimal("500.00")),
        4: ("EUR", Decimal("7200.00")),  # no EUR rate on 2 March: fallback 90
        5: ("RUB", Decimal("300.00")),
        6: ("RUB", Decimal("40.00")),
        7: (None, Decimal("180.00")),
        8: ("RUB", Decimal("0.00")),
        9: ("USD", Decimal("90.50")),
    }


def test_flat_mart_edge_cases(spark):
    tx, accounts, _ = _edge_tables(spark)
    rates = spark.createDataFrame([(1, "USD", Decimal("95.0000"), dt.date(2024, 1, 1))],
                                  CURRENCY_RATES)
    got = {r.tx_id: r.amount_rub for r in fx.fx_mart_flat(tx, accounts, rates).collect()}
    assert got == {1: Decimal("200.00"), 2: Decimal("950.95"), 3: None, 4: None,
                   5: Decimal("300.00"), 6: Decimal("40.00"), 7: None,
                   8: Decimal("0.00"), 9: Decimal("95.00")}


def test_null_rate_or_time_fails(spark):
    tx, accounts, rates = _edge_tables(spark)
    bad_rates = rates.unionByName(spark.createDataFrame(
        [(4, "CNY", None, dt.date(2024, 3, 1))], CURRENCY_RATES))
    with pytest.raises(Exception):
        fx.fx_mart_daily(tx, accounts, bad_rates).collect()
    bad_tx = tx.unionByName(spark.createDataFrame(
        [(99, 10, 11, Decimal("1.00"), "transfer", None)], BANK_TRANSACTIONS))
    with pytest.raises(Exception):
        fx.fx_mart_daily(bad_tx, accounts, rates).collect()


def test_mart_has_no_python_udf(spark, sf0001):
    df = jobs.fx_mart_daily(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_both_currency_join_strategies_agree(spark, sf001):
    from compare import spark_rows
    from kopek.sources.tables import scan_table
    tx = scan_table(spark, sf001, "bank_transactions").dropDuplicates(["tx_id"])
    accounts = scan_table(spark, sf001, "accounts")
    broadcast = fx.resolve_currency(tx, accounts)
    shuffled = fx.resolve_currency(tx, accounts, broadcast_max_rows=0)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan or "SortMergeJoin" in plan
    assert spark_rows(shuffled) == spark_rows(broadcast)


def test_flat_mart_small_example(spark):
    accounts = spark.createDataFrame([
        (101, 1, 1, 1, "N101", Decimal("0.00"), "USD", None),
        (102, 1, 1, 1, "N102", Decimal("0.00"), "RUB", None),
        (103, 2, 1, 1, "N103", Decimal("0.00"), "EUR", None),
        (104, 2, 1, 1, "N104", Decimal("0.00"), "RUB", None),
    ], ACCOUNTS)
    rates = spark.createDataFrame([
        (1, "USD", Decimal("95.0000"), dt.date(2024, 1, 1)),
        (2, "EUR", Decimal("105.0000"), dt.date(2024, 1, 1)),
    ], CURRENCY_RATES)
    ts = dt.datetime(2024, 1, 1, 12)
    tx = spark.createDataFrame([
        (1, 101, 102, Decimal("500.00"), "transfer", ts),
        (2, None, 103, Decimal("1000.00"), "cash_deposit", ts),
        (3, 101, 104, Decimal("150.00"), "payment", ts),
    ], BANK_TRANSACTIONS)
    got = {r.tx_id: (r.final_currency, r.amount_rub)
           for r in fx.fx_mart_flat(tx, accounts, rates).collect()}
    assert got == {1: ("USD", Decimal("47500.00")), 2: ("EUR", Decimal("105000.00")),
                   3: ("USD", Decimal("14250.00"))}
