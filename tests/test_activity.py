"""Account and client activity on hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from kopek import jobs
from kopek.operators import analytics, reports
from kopek.schemas import TABLES
from kopek.sources.tables import scan_table

D, TS = Decimal, dt.datetime


@pytest.fixture(scope="module")
def bank(spark):
    """Holders, accounts and transactions: account 3 has no owner, 4 is idle, 99 is unknown."""
    holders = spark.createDataFrame([
        (7, "Anna", None, "F", None, dt.date(2024, 1, 1)),
        (8, "Boris", None, "M", None, dt.date(2024, 3, 2)),
        (9, "Vera", None, "F", None, dt.date(2024, 1, 1))], TABLES["account_holders"])
    accounts = spark.createDataFrame([
        (1, 7, 1, 1, "N1", D("0.00"), "RUB", None), (2, 8, 1, 2, "N2", D("0.00"), "RUB", None),
        (3, None, 1, None, "N3", D("0.00"), "RUB", None),
        (4, 7, 1, 1, "N4", D("0.00"), "RUB", None)], TABLES["accounts"])
    tx = spark.createDataFrame([
        (1, 1, 2, D("10.00"), "transfer", TS(2024, 3, 1, 10)),
        (1, 1, 2, D("10.00"), "transfer", TS(2024, 3, 1, 10)),
        (2, 2, 1, D("5.00"), "payment", TS(2024, 3, 1, 9)),
        (3, None, 1, D("7.00"), "cash_deposit", TS(2024, 3, 1, 9)),
        (4, 1, 1, D("1.00"), "transfer", None),
        (5, 3, None, D("2.00"), "cash_withdrawal", TS(2024, 3, 1, 12)),
        (6, 99, 2, D("4.00"), "transfer", TS(2024, 3, 1, 8))], TABLES["bank_transactions"])
    return holders, accounts, tx


def test_each_account_meets_its_transactions_once(bank):
    _, accounts, tx = bank
    got = sorted((r.account_id, r.tx_id) for r in analytics.account_activity(accounts, tx).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 6), (3, 5)]


def test_numbers_follow_time_then_id(bank):
    _, accounts, tx = bank
    got = {(r.account_id, r.row_num): r.tx_id
           for r in analytics.rank_account_transactions(accounts, tx).collect()}
    assert got == {(1, 1): 2, (1, 2): 3, (1, 3): 1, (1, 4): 4, (2, 1): 6, (2, 2): 2, (2, 3): 1,
                   (3, 1): 5}


def test_first_and_last_transaction(bank):
    _, accounts, tx = bank
    first = {r.account_id: r.tx_id
             for r in analytics.first_transaction_per_account(accounts, tx).collect()}
    last = {r.account_id: (r.tx_id, r.amount, r.tx_type, r.created_at)
            for r in analytics.last_transaction_per_account(accounts, tx).collect()}
    assert first == {1: 2, 2: 6, 3: 5}
    transfer = (1, D("10.00"), "transfer", TS(2024, 3, 1, 10))
    assert last == {1: transfer, 2: transfer,
                    3: (5, D("2.00"), "cash_withdrawal", TS(2024, 3, 1, 12))}


def test_readable_view_names_senders(spark, bank):
    for name, df in zip(("people", "owned", "feed_rows"), bank):
        df.createOrReplaceTempView(name)
    view = analytics.register_readable_view(spark, "feed_rows", "owned", "people", name="readable")
    assert {r.tx_id: r.sender_name for r in view.collect()} == {
        1: "Anna", 2: "Boris", 3: "Банкомат", 4: "Anna", 5: "Банкомат", 6: "Банкомат"}
    assert view.count() == 6


def test_first_activity_of_clients(bank):
    got = {r.client_id: (r.tx_id, r.days_to_first)
           for r in analytics.client_first_activity(*bank).collect()}
    assert got == {7: (2, 60), 8: (6, -1)}


def test_turnover_of_branches(spark, bank):
    _, accounts, _ = bank
    branches = spark.createDataFrame([(1, "Tver", None, None)], TABLES["branches"])
    march, april = TS(2024, 3, 31, 23), TS(2024, 4, 1)
    valued = spark.createDataFrame(
        [(1, 2, D("10.00"), march), (2, 1, D("5.00"), march), (None, 1, D("7.00"), march),
         (1, 4, D("1.00"), april), (3, None, D("2.00"), march), (99, 2, D("4.00"), april)],
        "from_account_id long, to_account_id long, amount_rub decimal(15,2), created_at timestamp_ntz")
    got = {tuple(r) for r in reports.branch_turnover_rub(valued, accounts, branches).collect()}
    assert got == {(1, "2024-03", "Tver", D("10.00"), D("12.00")),
                   (1, "2024-04", "Tver", D("1.00"), D("1.00")),
                   (2, "2024-03", None, D("5.00"), D("10.00")),
                   (2, "2024-04", None, D("0.00"), D("4.00")),
                   (None, "2024-03", None, D("2.00"), D("0.00"))}


def test_retention_counts_clients_once_a_month(spark, bank):
    holders, accounts, tx = bank
    later = spark.createDataFrame([
        (10, 1, None, D("1.00"), "fee", TS(2024, 5, 31, 23)),
        (11, 4, None, D("1.00"), "fee", TS(2024, 5, 1))], TABLES["bank_transactions"])
    got = {tuple(r) for r in
           analytics.client_retention(holders, accounts, tx.unionByName(later)).collect()}
    assert got == {("2024-03", 0, 2, 2, 1.0), ("2024-03", 2, 2, 1, 0.5)}


def test_cube_places_and_totals(spark, bank):
    _, accounts, _ = bank
    branches = spark.createDataFrame([(1, "Tver", None, None), (2, "Omsk", None, None)],
                                     TABLES["branches"])
    products = spark.createDataFrame([(1, "Card", None)], TABLES["products"])
    march = TS(2024, 3, 31, 23)
    valued = spark.createDataFrame(
        [(1, 1, 2, "transfer", D("10.00"), march), (2, 99, 2, "transfer", D("5.00"), march),
         (3, None, 1, None, D("7.00"), march), (4, 3, 1, "transfer", D("1.00"), march),
         (5, None, None, "fee", D("-2.00"), march)],
        "tx_id long, from_account_id long, to_account_id long, tx_type string, "
        "amount_rub decimal(15,2), created_at timestamp_ntz")
    cube = reports.turnover_cube(valued, accounts, branches, products).collect()
    assert {(r.city, r.product_name, r.tx_type, r.tx_count, r.amount_rub_total)
            for r in cube if r.level == 0} == {
        ("Tver", "Card", "transfer", 1, D("10.00")), ("Omsk", "Card", "transfer", 1, D("5.00")),
        ("Tver", "Card", None, 1, D("7.00")), (None, "Card", "transfer", 1, D("1.00")),
        (None, None, "fee", 1, D("-2.00"))}
    assert {r.level for r in cube} == set(range(16))
    for level in range(16):
        rows = [r for r in cube if r.level == level]
        assert sum(r.tx_count for r in rows) == 5
        assert sum(r.amount_rub_total for r in rows) == D("21.00")


def test_unusual_amounts_compare_with_earlier_ones(spark):
    times = [TS(2024, 3, day) for day in (1, 2, 3, 4, 5, 6, 6, 8)]
    amounts = ["1.00", "1.00", "1.00", "1.00", "1.01", "10.02", "10.03", "25.06"]
    tx = spark.createDataFrame(
        [(i, 5, None, D(a), "fee", t) for i, (a, t) in enumerate(zip(amounts, times), 1)]
        + [(9, 5, None, D("-900.00"), "fee", times[0]), (10, 5, None, D("900.00"), "fee", None),
           (11, 6, None, D("900.00"), "fee", times[0])], TABLES["bank_transactions"])
    # The sixth equals ten times the mean of 1.002 exactly; it then counts for the seventh.
    assert reports.unusual_amounts(tx).collect() == []
    got = reports.unusual_amounts(tx.where("tx_id <> 6")).collect()
    assert [(r.tx_id, r.history_count, r.usual_amount) for r in got] == [(7, 5, D("1.00"))]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_stored_activity_matches_a_plain_sort(spark, sf0001, zone):
    """Numbers, first and last transactions against sorted Python lists, in any session zone."""
    accounts = {r.account_id for r in scan_table(spark, sf0001, "accounts").collect()}
    history = defaultdict(set)
    for r in scan_table(spark, sf0001, "bank_transactions").collect():
        for account in {r.from_account_id, r.to_account_id} & accounts:
            history[account].add((r.created_at is None, r.created_at or dt.datetime.min, r.tx_id))
    ordered = {account: [tx_id for *_, tx_id in sorted(rows)] for account, rows in history.items()}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ranked = {(r.account_id, r.row_num): r.tx_id
                  for r in jobs.rank_account_transactions(spark, sf0001).collect()}
        first = {r.account_id: r.tx_id
                 for r in jobs.first_transaction_per_account(spark, sf0001).collect()}
        last = {r.account_id: (r.created_at, r.tx_id)
                for r in jobs.last_transaction_per_account(spark, sf0001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ranked == {(account, i): tx_id for account, ids in ordered.items()
                      for i, tx_id in enumerate(ids, 1)}
    assert first == {account: ids[0] for account, ids in ordered.items()}
    assert last == {account: max(row[1:] for row in rows) for account, rows in history.items()}


def test_senders_are_named_or_labelled(spark, bank):
    holders, accounts, tx = bank
    label = analytics.ATM_DEPOSIT_LABEL
    got = {r.tx_id: r.sender_name
           for r in analytics.transactions_with_sender(tx, accounts, holders).collect()}
    # Neither cash, an account without an owner nor an unknown account has a name.
    assert got == {1: "Anna", 2: "Boris", 3: label, 4: "Anna", 5: label, 6: label}
    totals = {r.sender_name: r.total_sent
              for r in analytics.sender_totals(tx, accounts, holders).collect()}
    assert totals == {"Anna": D("11.00"), "Boris": D("5.00"), label: D("13.00")}
    top = [tuple(r) for r in analytics.top_senders(tx, accounts, holders, k=2).collect()]
    assert top == [(1, label, D("13.00")), (2, "Anna", D("11.00"))]


def test_readable_listing_of_one_type(spark, bank):
    for name, table in zip(("made_holders", "made_accounts", "made_tx"), bank, strict=True):
        table.createOrReplaceTempView(name)
    view = analytics.register_readable_view(spark, "made_tx", "made_accounts", "made_holders",
                                            "made_listing")
    got = [(r.tx_id, r.sender_name) for r in
           analytics.readable_view_by_type(view, "transfer", 2).collect()]
    assert got == [(1, "Anna"), (4, "Anna")]
    [row] = analytics.readable_view_by_type(view).collect()
    assert (row.tx_id, row.sender_name, row.amount) == (5, analytics.ATM_LABEL, D("2.00"))
