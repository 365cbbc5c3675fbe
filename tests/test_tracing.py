"""Traced funds, version differences and likely duplicates against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from kopek.operators import clients, ledger, maintenance
from kopek.schemas import DM_TRANSACTIONS_RUB, TABLES

START = dt.datetime(2025, 1, 1)


def queue(accounts, tx):
    """Cents paid for, one sum in after the other, from a walk over both queues."""
    sides = defaultdict(lambda: ([], []))
    for account, balance in accounts:
        if balance:
            sides[account][balance < 0].append(((False, START, -1), abs(balance), None, None))
    known = {account for account, _ in accounts}
    for tx_id, source, target, amount, kind, at in set(tx):
        legs = []
        if kind in ("cash_deposit", "transfer"):
            legs.append((target, amount))
        if kind in ("cash_withdrawal", "transfer", "payment"):
            legs.append((source, -amount))
        for account, delta in legs:
            if account in known and delta:
                order = (True, at is None, at or START, tx_id)
                sides[account][delta < 0].append((order, abs(delta), tx_id, at))
    found = []
    for account, (money_in, money_out) in sides.items():
        money_in.sort(key=lambda x: x[0])
        money_out.sort(key=lambda x: x[0])
        i, j, left_in, left_out = 0, 0, Decimal(0), Decimal(0)
        while True:
            if not left_in:
                if i == len(money_in):
                    break
                left_in, i = money_in[i][1], i + 1
            if not left_out:
                if j == len(money_out):
                    break
                left_out, j = money_out[j][1], j + 1
            paid = min(left_in, left_out)
            left_in, left_out = left_in - paid, left_out - paid
            came, went = money_in[i - 1], money_out[j - 1]
            held = None if None in (came[3], went[3]) else (went[3] - came[3]) // dt.timedelta(seconds=1)
            found.append((account, came[2], went[2], paid, held))
    return Counter(found)


@pytest.mark.parametrize("partitions", [1, 7])
def test_first_money_in_pays_first(spark, partitions):
    rng = random.Random(partitions)
    accounts = [(1, Decimal("50.00")), (2, Decimal("-30.00")), (3, None), (4, Decimal("9.99"))]
    tx = []
    for tx_id in range(600):
        at = None if rng.random() < 0.03 else START + dt.timedelta(microseconds=rng.randrange(10**12))
        ends = [rng.choices([1, 2, 3, 5, None], [20, 2, 2, 1, 1])[0] for _ in range(2)]
        kind = rng.choice(["transfer", "payment", "cash_deposit", "cash_withdrawal", "fee", None])
        amount = Decimal(rng.choice([0, 1, 100, 2599, 100000, -500])) / 100
        tx += [(tx_id, *ends, amount, kind, at)] * rng.choice([1, 1, 1, 2])
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = ledger.trace_of_funds(
            spark.createDataFrame(accounts, "account_id long, balance decimal(15,2)"),
            spark.createDataFrame(tx, TABLES["bank_transactions"])).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert Counter(map(tuple, got)) == queue(accounts, tx)


def test_both_queues_are_numbered_and_sorted_together(spark, monkeypatch):
    accounts = [(1, Decimal("50.00")), (2, Decimal("-30.00")), (2, Decimal("-30.00")), (None, Decimal("7.00"))]
    tx = [(i, 1 + i % 2, 2 - i % 2, Decimal(i), "transfer", START + dt.timedelta(hours=i // 3))
          for i in range(40)]
    frames, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df: frames.append(df) or checkpoint(df))
    paid = ledger.trace_of_funds(
        spark.createDataFrame(accounts, "account_id long, balance decimal(15,2)"),
        spark.createDataFrame(tx, TABLES["bank_transactions"]))
    # An account that is listed twice, or without an id, changes nothing.
    assert Counter(map(tuple, paid.collect())) == queue(accounts[:2], tx)
    ends, last = (df._jdf.queryExecution().sparkPlan().toString() for df in (frames[0], paid))
    assert len(re.findall(r"hashpartitioning\(.*_bucket#\d+L, \d+\), REPARTITION", ends)) == 1
    assert last.count("Window [") == 1


def test_versions_differ_only_where_rows_do(spark):
    row = lambda i, rub, currency="USD": (i, START, "transfer", currency, Decimal("1.00"), Decimal(rub))
    old = [row(i, 90) for i in range(50)]
    new = [*old[:10], row(10, 91), row(11, 90, None), *old[13:], row(70, 5)]
    frames = [spark.createDataFrame(rows, DM_TRANSACTIONS_RUB) for rows in (old, new)]
    got = {r.tx_id: tuple(r)[1:] for r in maintenance.mart_version_diff(*frames, 5).collect()}
    assert got == {10: ("changed", ["amount_rub"], 90, 91), 11: ("changed", ["currency"], 90, 90),
                   12: ("removed", None, 90, None), 70: ("added", None, None, 5)}
    back = {r.tx_id: r.change for r in maintenance.mart_version_diff(*frames[::-1]).collect()}
    assert back == {10: "changed", 11: "changed", 12: "added", 70: "removed"}
    assert maintenance.mart_version_diff(frames[0], frames[0]).count() == 0


def test_stored_versions_are_hashed_once(spark, tmp_path):
    row = lambda i, rub: (i, START, "transfer", "USD", Decimal("1.00"), Decimal(rub))
    stored = []
    # Rows without an id are in no range, and equal rows that come twice are no change.
    for name, rows in (("old", [row(1, 5), row(2, 5), row(2, 5)]),
                       ("new", [row(1, 6), row(2, 5), row(2, 5), row(None, 7)])):
        spark.createDataFrame(rows, DM_TRANSACTIONS_RUB).write.parquet(str(tmp_path / name))
        stored.append(spark.read.parquet(str(tmp_path / name)))
    differ = maintenance.mart_version_diff(*stored)
    assert [tuple(r) for r in differ.collect()] == [(1, "changed", ["amount_rub"], 5, 6)]
    # What is left to do reads each version once: the ranges that differ are known.
    assert differ._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_no_likely_duplicate_is_missed(spark, most):
    rng = random.Random(most)
    names = ["Иванов Иван Иванович", "Anna Lee", "Семёнов Пётр", "aab", "ab", "a", "", "ababab abab"]
    rows = []
    for client_id in range(1, 260):
        name = list(rng.choice(names))
        for _ in range(rng.randint(0, most + 1)):
            at = rng.randint(0, len(name))
            name[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "и", " ", "Ё"])
        name = "".join(name)
        born = None if rng.random() < 0.05 else dt.date(1990, 1, rng.randint(1, 4))
        rows.append((client_id, unicodedata.normalize("NFD", name) if client_id % 2 else name, born))
    key = {c: re.sub(r"\s+", " ", unicodedata.normalize("NFC", n).strip()).lower() for c, n, _ in rows}
    wanted = set()
    for a, _, born_a in rows:
        for b, _, born_b in rows:
            if a < b and born_a and born_b and abs((born_a - born_b).days) <= 1:
                apart = distance(key[a], key[b])
                if apart <= most:
                    wanted.add((a, b, apart, abs((born_a - born_b).days)))
    got = clients.likely_duplicates(
        spark.createDataFrame(rows, "client_id long, full_name string, birth_date date"), most).collect()
    assert len(got) == len(wanted) and set(map(tuple, got)) == wanted
