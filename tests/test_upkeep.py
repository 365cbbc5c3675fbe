"""Merging clients and keeping account versions, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from kopek.operators import clients, maintenance
from kopek.schemas import ACCOUNT_HISTORY, TABLES


def test_clients_with_one_email_are_merged_once(spark):
    day = dt.date(2024, 1, 1)
    # Made-up people and addresses.
    holders = spark.createDataFrame([
        (5, "Anna", " A@example.org", None, None, day), (3, "Anna B", "a@EXAMPLE.org\t", "F", None, None),
        (4, "Boris", None, "M", None, day), (6, "Vera", " ", "F", None, day),
        (7, "Oleg", "", None, None, day)], TABLES["account_holders"])
    accounts = spark.createDataFrame([
        (n, owner, 1, 1, f"N{n}", D("0.00"), "RUB", None)
        for n, owner in enumerate([5, 3, 5, None, 99, 6])], TABLES["accounts"])
    merged = clients.merge_duplicate_clients(holders, accounts).cache()
    found = {r.client_id: r for r in merged.collect()}
    assert {i: (r.merged_ids, r.accounts) for i, r in found.items()} == {
        3: ([3, 5], 3), 4: ([4], 0), 6: ([6], 1), 7: ([7], 0)}
    assert tuple(found[3])[1:6] == ("Anna B", "a@EXAMPLE.org\t", "F", None, day)

    moved = clients.reassign_accounts(accounts, merged)
    assert [r.client_id for r in moved.orderBy("account_id").collect()] == [3, 3, 3, None, 99, 6]
    again = clients.merge_duplicate_clients(merged.select(*holders.columns), moved)
    assert sorted(map(tuple, again.drop("merged_ids").collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, merged.drop("merged_ids").collect()), key=lambda r: r[0])


def test_account_versions_never_overlap(spark):
    def load(history, day, *rows):
        snapshot = spark.createDataFrame(
            rows, "account_id long, client_id long, currency string, balance decimal(15,2)")
        return maintenance.next_history(history, snapshot, day)

    one, two, three = (dt.date(2025, month, 1) for month in (1, 2, 3))
    same, gone, changed = (1, None, None, None), (2, 7, "RUB", D("1.00")), (3, 7, "RUB", D("1.00"))
    later = (3, 7, "RUB", D("2.00"))
    history = load(spark.createDataFrame([], ACCOUNT_HISTORY), one, same, gone, changed)
    history = load(history, two, same, later)
    want = {(*same, one, None), (*gone, one, two), (*changed, one, two), (*later, two, None)}
    assert set(map(tuple, history.collect())) == want
    assert sorted(map(str, load(history, two, same, later).collect())) == \
        sorted(map(str, history.collect()))
    # Another snapshot of the same day replaces the versions that began on it.
    assert set(map(tuple, load(history, two, same, changed).collect())) == \
        (want - {(*later, two, None)}) | {(*changed, two, None)}
    # An account that comes back starts a new version.
    assert (*gone, three, None) in set(map(tuple, load(history, three, same, gone, later).collect()))
