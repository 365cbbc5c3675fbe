"""Loops, influence, bursts, last known rates and stored statements against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kopek import jobs
from kopek.operators import analytics, fx, network
from kopek.schemas import TABLES
from kopek.sources import storage, tiles

START = dt.datetime(2025, 1, 1)
CENT = Decimal("0.01")


def transactions(seed: int, n: int, accounts: int) -> list[tuple]:
    """Made-up transactions: repeated deliveries, missing ends, and one account in a third of them."""
    rng = random.Random(seed)
    rows = []
    for tx_id in range(n):
        ends = [rng.choice([1, None, *range(1, accounts + 1)] if rng.random() < 0.7 else [1])
                for _ in range(2)]
        at = START + dt.timedelta(seconds=rng.choice([0, 1800, 3600, rng.randrange(10**7)]),
                                  microseconds=rng.choice([0, 0, 1]))
        rows += [(tx_id, *ends, Decimal(rng.randrange(-500, 90000)) / 100,
                  rng.choice(["transfer", "fee", None]), at)] * rng.choice([1, 1, 2])
    return rows


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def account_rows(spark, currencies):
    return frame(spark, "accounts", [(i, i, None, None, str(i), None, currency, None)
                                     for i, currency in currencies.items()])


def test_loops_match_all_triples(spark):
    rows = transactions(1, 400, 14)
    valued = (frame(spark, "bank_transactions", rows).distinct()
              .withColumn("amount_rub", F.col("amount") * 2))
    links = defaultdict(list)
    for _, a, b, amount, _, _ in set(rows):
        if a and b and a != b and amount > 0:
            links[a, b].append(2 * amount)
    expected = set()
    for a, b, c in permutations(range(1, 15), 3):
        sides = [links[a, b], links[b, c], links[c, a]]
        if a < min(b, c) and all(sides):
            expected.add((a, b, c, sum(map(len, sides)), min(map(sum, sides))))
    found = [tuple(r) for r in network.money_loops(valued).collect()]
    assert len(found) == len(expected) > 100
    assert set(found) == expected
    assert network.money_loops(valued.where("false")).count() == 0


@pytest.mark.parametrize("rows", [
    transactions(2, 300, 60),
    # Two accounts that pay each other, fed by a third: influence swings between them.
    [(1, 1, 2, Decimal(1), None, START), (2, 2, 1, Decimal(1), None, START),
     (3, 3, 1, Decimal(1), None, START)]])
def test_influence_solves_its_equation(spark, rows):
    pairs = [(a, b) for _, a, b, *_ in set(rows) if a and b and a != b]
    names = sorted({x for pair in pairs for x in pair})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for a, b in pairs:
        passed[at[b], at[a]] += 1
    sent = passed.sum(axis=0)
    passed = np.where(sent > 0, passed / np.maximum(sent, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    found = {r.account_id: r.influence for r in network.account_influence(
        frame(spark, "bank_transactions", rows)).collect()}
    assert sorted(found) == names
    assert sum(found.values()) == pytest.approx(1)
    for name, value in found.items():
        assert value == pytest.approx(exact[at[name]], rel=0.01)


def test_influence_settles_in_few_rounds(spark):
    """Once all accounts gain by about the same factor, what is still to come is known."""
    found = network.account_influence(
        frame(spark, "bank_transactions", transactions(2, 300, 60)), max_rounds=16).collect()
    assert sum(r.influence for r in found) == pytest.approx(1)


def test_influence_of_nobody(spark):
    assert network.account_influence(frame(spark, "bank_transactions", [])).count() == 0


@pytest.mark.parametrize("gap", [3600, 7, 100_000])
def test_bursts_match_a_walk_in_time(spark, gap):
    rows = transactions(gap, 800, 9) + [(9999, 1, 2, Decimal(1), None, None)]
    per_account = defaultdict(list)
    for _, a, b, amount, _, at in set(rows):
        for account in {a, b} - {None}:
            if at:
                per_account[account].append((at, amount))
    expected = []
    for account, moves in per_account.items():
        moves.sort()
        runs = [[moves[0]]]
        for before, move in zip(moves, moves[1:], strict=False):
            if move[0] - before[0] > dt.timedelta(seconds=gap):
                runs.append([])
            runs[-1].append(move)
        expected += [(account, run[0][0], run[-1][0], len(run), sum(m[1] for m in run))
                     for run in runs if len(run) >= 3]
    found = analytics.activity_bursts(frame(spark, "bank_transactions", rows), gap).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_last_known_rate_is_the_latest_before(spark):
    currencies = {1: "USD", 2: "RUB", 3: "EUR", 4: None, 5: "usd"}
    day = START.date()
    stored = [(1, "USD", Decimal("80.1234"), day - dt.timedelta(400)),
              (2, "USD", Decimal("90.5"), day + dt.timedelta(20)),
              (3, "USD", Decimal("91.5"), day + dt.timedelta(20)),
              (4, "USD", Decimal("70"), day + dt.timedelta(5000)),
              (5, "EUR", Decimal("100"), day + dt.timedelta(50)),
              (6, None, Decimal("1"), day), (7, "EUR", Decimal("2"), None)]
    rows = transactions(5, 500, 5)
    tables = (frame(spark, "bank_transactions", rows), account_rows(spark, currencies),
              frame(spark, "currency_rates", stored))
    rates = {(code, on): (rate, on) for _, code, rate, on in stored if code and on}
    expected = set()
    for tx_id, a, b, amount, _, at in set(rows):
        currency = currencies.get(a) or currencies.get(b)
        if currency == "RUB":
            continue
        known = [r for (code, on), r in rates.items() if code == currency and on <= at.date()]
        rate, on = max(known, key=lambda r: r[1]) if known else (None, None)
        exact = rates.get((currency, at.date()), (Decimal(90),))[0]
        value = lambda r: (amount * r).quantize(CENT, ROUND_HALF_UP)
        expected.add((tx_id, currency, value(exact), on, (at.date() - on).days if on else None,
                      value(rate) if on else None))
    found = fx.last_known_rate_value(*tables).collect()
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected
    empty = fx.last_known_rate_value(tables[0].where("false"), *tables[1:])
    assert empty.count() == 0


def test_a_missing_time_fails_where_the_mart_does(spark):
    rows = [(1, 1, 2, Decimal(-1), None, None)]
    with pytest.raises(ValueError, match="NULL created_at"):
        fx.check_times(frame(spark, "bank_transactions", rows))


def test_statements_are_read_from_few_files(spark, sf0001):
    stored = jobs.account_statements(spark, sf0001)
    files = len(stored.inputFiles())
    assert files >= 64
    tx = spark.read.parquet(f"{sf0001}/bank_transactions.parquet").distinct().collect()
    known = {r.account_id for r in spark.read.parquet(f"{sf0001}/accounts.parquet").collect()}
    expected = Counter()
    for r in tx:
        a, b = r.from_account_id, r.to_account_id
        for account in {a, b} & known:
            way = "self" if a == b else "out" if account == a else "in"
            expected[account, r.tx_id, r.created_at, way, a if way == "in" else b, r.amount] += 1
    columns = ["account_id", "tx_id", "created_at", "direction", "counterparty_id", "amount"]
    assert stored.columns == [*columns, "amount_rub"]
    rows = stored.collect()
    assert Counter(tuple(r)[:6] for r in rows) == expected
    day = rows[0].created_at.date()
    other, number = rows[0].account_id, (day - dt.date(1970, 1, 1)).days
    table = storage.read_published(spark, storage.warehouse_root(spark), "account_statements")
    for wanted, tile, keep in [
            ({"account_id": 1}, ("account", 1), lambda r: r.account_id == 1),
            ({"account_id": other}, ("account", other), lambda r: r.account_id == other),
            ({"day": day}, ("day", number), lambda r: r.created_at.date() == day)]:
        found = jobs.read_statements(spark, **wanted)
        # Every file of the tiles that planning leaves over, whether or not a row in it matches.
        opened = table.where(tiles.holds(*tile)).select("_metadata.file_path").distinct().count()
        planned = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull" in planned
        assert 0 < opened <= files / 4
        assert Counter(found.collect()) == Counter(r for r in rows if keep(r))
