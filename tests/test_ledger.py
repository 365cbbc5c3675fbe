"""Posting rules, balance application and the guarded ledger on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kopek.operators import ledger
from kopek.schemas import ACCOUNTS, BANK_TRANSACTIONS, LEDGER_OPS

D = Decimal


def _tables(spark):
    ts = dt.datetime
    accounts = spark.createDataFrame([
        (10, 1, 1, 1, "A10", D("1000.00"), "RUB", None),
        (11, 1, 1, 1, "A11", D("100.00"), "USD", None),
        (20, 2, 1, 1, "A20", D("50.00"), "EUR", None),
        (30, 3, 1, 1, "A30", None, None, None),
        (40, None, 1, 1, "A40", D("0.00"), "RUB", None),
        (50, 3, 1, 1, "A50", D("7.00"), "RUB", None),
    ], ACCOUNTS)
    tx = spark.createDataFrame([
        (1, 10, 11, D("200.00"), "transfer", ts(2024, 3, 1, 9)),
        (2, 11, 20, D("10.01"), "payment", ts(2024, 3, 1, 9)),
        (2, 11, 20, D("10.01"), "payment", ts(2024, 3, 1, 9)),  # repeated delivery
        (3, None, 20, D("5.00"), "cash_deposit", ts(2024, 3, 1, 23, 59, 59)),
        (4, 20, None, D("80.00"), "cash_withdrawal", ts(2024, 3, 2)),
        (5, 10, 20, D("300.00"), "salary", ts(2024, 3, 2, 10)),
        (6, 10, 10, D("40.00"), "transfer", ts(2024, 3, 2, 11)),
        (7, 30, None, D("2.00"), "cash_withdrawal", ts(2024, 3, 3, 8)),
        (8, 40, 10, D("0.00"), "transfer", ts(2024, 3, 3, 9)),
        (9, 30, 11, D("1.00"), "transfer", ts(2024, 3, 1, 12)),
        (10, 99, 10, D("1.00"), "Transfer", ts(2024, 3, 1, 12)),
    ], BANK_TRANSACTIONS)
    return accounts, tx


def test_apply_balances(spark):
    accounts, tx = _tables(spark)
    got = {r.account_id: r.balance for r in ledger.apply_balances(accounts, tx).collect()}
    assert got == {10: D("800.00"), 11: D("290.99"), 20: D("-25.00"), 30: None,
                   40: D("0.00"), 50: D("7.00")}


def test_two_batches_equal_their_union(spark):
    accounts, tx = _tables(spark)
    first = tx.where("tx_id <= 4")
    second = tx.where("tx_id > 4")
    step = ledger.apply_balances(accounts, first)
    snapshot = accounts.drop("balance").join(step, "account_id")
    twice = {r.account_id: r.balance for r in ledger.apply_balances(snapshot, second).collect()}
    once = {r.account_id: r.balance for r in ledger.apply_balances(accounts, tx).collect()}
    assert twice == once


def test_self_transfer_gives_two_legs(spark):
    _, tx = _tables(spark)
    legs = sorted((r.leg, r.account_id, r.delta)
                  for r in ledger.posting_legs(tx).where("tx_id = 6").collect())
    assert legs == [("credit", 10, D("40.00")), ("debit", 10, D("-40.00"))]


def test_timeline_ends_at_applied_balance(spark):
    accounts, tx = _tables(spark)
    timeline = ledger.balance_timeline(accounts, tx).collect()
    last = {}
    for r in sorted(timeline, key=lambda r: (r.created_at, r.tx_id, r.leg != "debit")):
        last[r.account_id] = r.balance_after
    applied = {r.account_id: r.balance for r in ledger.apply_balances(accounts, tx).collect()}
    for account, balance in last.items():
        assert applied[account] == balance


def test_guarded_ledger(spark):
    ops = spark.createDataFrame([
        (1, 1, "A", "deposit", D("5.00")),
        (2, 1, "A", "open", None),
        (3, 1, "A", "deposit", D("100.00")),
        (4, 1, "A", "withdraw", D("100.01")),
        (5, 1, "A", "withdraw", D("100.00")),
        (6, 1, "A", "withdraw", D("-3.00")),
        (7, 1, "A", "open", None),
        (8, 2, "A", "withdraw", D("1.00")),
        (9, 1, "A", "deposit", None),
        (10, 1, "A", "Deposit", D("1.00")),
        (11, None, "A", "open", None),
        (12, 1, None, "open", None),
        (13, 2, "B", "open", D("0.00")),
        (14, 2, "B", "deposit", D("15000.00")),
        (15, 2, "B", "withdraw", D("15001.00")),
    ], LEDGER_OPS)
    got = {r.seq: (r.status, r.balance_after)
           for r in ledger.guarded_ledger(ops, partitions=3).collect()}
    assert got == {
        1: ("no_account", None), 2: ("ok", D("0.00")), 3: ("ok", D("100.00")),
        4: ("insufficient_funds", D("100.00")), 5: ("ok", D("0.00")),
        6: ("ok", D("3.00")), 7: ("ok", D("0.00")), 8: ("no_account", None),
        9: ("invalid_amount", D("0.00")), 10: ("unknown_op", D("0.00")),
        11: ("no_account", None), 12: ("no_account", None),
        13: ("ok", D("0.00")), 14: ("ok", D("15000.00")),
        15: ("insufficient_funds", D("15000.00")),
    }


def test_late_transactions_with_uneven_ids_and_small_ranges(spark):
    from kopek.operators import reports
    ts = dt.datetime
    # Ids are clustered with a large gap; the few rows fall into several ranges.
    rows = [(1, ts(2024, 1, 1, 10)), (2, ts(2024, 1, 1, 12)), (3, ts(2024, 1, 1, 10, 30)),
            (4, None), (1000, ts(2024, 1, 1, 11)), (1001, ts(2024, 1, 2)),
            (1002, ts(2024, 1, 1, 22, 59, 59)), (1002, ts(2024, 1, 1, 22, 59, 59)),
            (900000, ts(2024, 1, 1, 23, 0, 0))]
    tx = spark.createDataFrame([(i, 1, 2, D("1.00"), "transfer", t) for i, t in rows],
                               BANK_TRANSACTIONS)
    got = {r.tx_id: (r.prior_max, r.lag_seconds)
           for r in reports.late_transactions(tx, partitions=4).collect()}
    # A lag of exactly one hour (ids 1000 and 900000) does not exceed the threshold.
    assert got == {3: (ts(2024, 1, 1, 12), 5400), 1002: (ts(2024, 1, 2), 3601)}


def test_guarded_ledger_small_example(spark):
    ops = spark.createDataFrame([
        (1, 7, "40817810000000000001", "open", None),
        (2, 7, "40817810000000000001", "deposit", D("50000.00")),
        (3, 7, "40817810000000000001", "withdraw", D("23000.00")),
    ], LEDGER_OPS)
    got = [(r.seq, r.status, r.balance_after)
           for r in ledger.guarded_ledger(ops).orderBy("seq").collect()]
    assert got == [(1, "ok", D("0.00")), (2, "ok", D("50000.00")), (3, "ok", D("27000.00"))]


def test_unknown_call_keeps_the_balance_in_a_later_seq_range(spark):
    ops = spark.createDataFrame([(1, 7, "A", "open", None), (2, 7, "A", "deposit", D("10.00")),
                                 (11, 7, "A", None, None)], LEDGER_OPS)
    results = ledger.guarded_ledger(ops, seq_bucket=10)
    assert {r.seq: r.balance_after for r in results.collect()}[11] == D("10.00")
    summary = ledger.ledger_account_summary(results).first()
    assert (summary.calls, summary.unknown_op, summary.final_balance) == (3, 1, D("10.00"))
