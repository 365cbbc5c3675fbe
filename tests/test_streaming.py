"""Streams fed in stages and restarted on their checkpoint equal the batch jobs."""

from __future__ import annotations

import glob
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from kopek.operators import fx, ledger, reports
from kopek.sources.tables import scan_table
from kopek.streaming import jobs as streams


def _deliver(piece, path):
    """Write ``piece`` as one Parquet file at ``path`` inside the watched folder."""
    staging = tempfile.mkdtemp(prefix="kopek-piece-")
    piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "p"))
    (part,) = glob.glob(os.path.join(staging, "p", "part-*.parquet"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copy(part, path + ".parquet")


def _stage(df, folder, key, parts):
    """Split ``df`` by ranges of ``key`` into ``parts`` files written in order."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    files = []
    for i in range(parts):
        piece = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i:03d}")
        files.append((piece, path))
    return files


def _run_in_two_stages(spark, df, key, start_query):
    """Deliver half of the files, stop, deliver the rest plus a repeated file, restart."""
    work = tempfile.mkdtemp(prefix="kopek-stream-")
    source = os.path.join(work, "source")
    sink = os.path.join(work, "sink")
    ckpt = os.path.join(work, "checkpoint")
    files = _stage(df, source, key, 4)
    for piece, path in files[:2]:
        _deliver(piece, path)
    start_query(source, sink, ckpt)
    for piece, path in files[2:]:
        _deliver(piece, path)
    # The first file is delivered a second time, as a repeated delivery.
    _deliver(files[0][0], os.path.join(source, "part-900-again"))
    start_query(source, sink, ckpt)
    return sink


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return {n: scan_table(spark, sf0001, n)
            for n in ["bank_transactions", "accounts", "currency_rates", "ledger_ops"]}


def test_stream_mart_restart(spark, tables):
    tx, accounts, rates = tables["bank_transactions"], tables["accounts"], tables["currency_rates"]
    sink = _run_in_two_stages(spark, tx, "tx_id", lambda s, k, c: streams.stream_fx_mart(
        spark, s, accounts, rates, k, c, max_files_per_trigger=1))
    got = streams.read_stream_mart(spark, sink)
    assert got.count() == got.select("tx_id").distinct().count()
    assert spark_rows(got) == spark_rows(fx.fx_mart_daily(tx, accounts, rates))


def test_stream_turnover_restart(spark, tables):
    tx, accounts, rates = tables["bank_transactions"], tables["accounts"], tables["currency_rates"]
    sink = _run_in_two_stages(spark, tx, "tx_id", lambda s, k, c: streams.stream_daily_turnover(
        spark, s, accounts, rates, k, c, max_files_per_trigger=1, snapshot_every=2))
    want = reports.daily_turnover_rub(fx.fx_mart_daily(tx, accounts, rates))
    assert spark_rows(streams.read_daily_turnover(spark, sink)) == spark_rows(want)


def test_stream_balances_restart(spark, tables):
    tx, accounts = tables["bank_transactions"], tables["accounts"]
    sink = _run_in_two_stages(spark, tx, "tx_id", lambda s, k, c: streams.stream_balances(
        spark, s, accounts, k, c, max_files_per_trigger=1, snapshot_every=2))
    want = ledger.apply_balances(accounts, tx)
    current = streams.read_balances(spark, sink, accounts)
    assert spark_rows(current) == spark_rows(want)
    # Five micro-batches: the second snapshot covers the first four.
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch#\d+L > 3", plan)


def test_stream_quality_counts_restart(spark, tables):
    tx = tables["bank_transactions"]
    sink = _run_in_two_stages(spark, tx, "tx_id", lambda s, k, c: streams.stream_quality_counts(
        spark, s, k, c, max_files_per_trigger=1))
    got = streams.read_quality_counts(spark, sink).first()
    distinct = tx.dropDuplicates(["tx_id"])
    first_quarter = _stage(tx, "unused", "tx_id", 4)[0][0].count()
    assert got["rows_read"] == tx.count() + first_quarter
    assert got["distinct_tx"] == distinct.count()
    assert got["nonpositive"] == distinct.where("amount <= 0").count()
    assert got["self_transfer"] == distinct.where("from_account_id = to_account_id").count()


def test_stream_ledger_restart(spark, tables):
    ops = tables["ledger_ops"]
    work = tempfile.mkdtemp(prefix="kopek-ledger-")
    source, sink, ckpt = (os.path.join(work, p) for p in ("source", "sink", "checkpoint"))
    files = _stage(ops, source, "seq", 4)
    for piece, path in files[:2]:
        _deliver(piece, path)
    streams.stream_ledger(spark, source, sink, ckpt, max_files_per_trigger=1)
    for piece, path in files[2:]:
        _deliver(piece, path)
    streams.stream_ledger(spark, source, sink, ckpt, max_files_per_trigger=1)
    assert spark_rows(streams.read_ledger(spark, sink)) == spark_rows(ledger.guarded_ledger(ops))


def test_stream_ledger_repeats_a_failed_batch(spark, tables):
    """A micro-batch whose end was not recorded runs again from the balances before it."""
    ops = tables["ledger_ops"]
    work = tempfile.mkdtemp(prefix="kopek-ledger-")
    source, sink, ckpt = (os.path.join(work, p) for p in ("source", "sink", "checkpoint"))
    for piece, path in _stage(ops, source, "seq", 3):
        _deliver(piece, path)
        query = streams.stream_ledger(spark, source, sink, ckpt, max_files_per_trigger=1,
                                      snapshot_every=2)
        # Accounts are not replayed one by one by a stateful operator.
        assert not query.lastProgress["stateOperators"]
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    streams.stream_ledger(spark, source, sink, ckpt, max_files_per_trigger=1, snapshot_every=2)
    assert spark_rows(streams.read_ledger(spark, sink)) == spark_rows(ledger.guarded_ledger(ops))


def test_stream_balances_keep_running_until_stopped(spark, tables):
    tx, accounts = tables["bank_transactions"], tables["accounts"]
    work = tempfile.mkdtemp(prefix="kopek-live-")
    source, sink, ckpt = (os.path.join(work, p) for p in ("source", "sink", "checkpoint"))
    files = _stage(tx, source, "tx_id", 2)
    _deliver(*files[0])
    query = streams.stream_balances(spark, source, accounts, sink, ckpt, every="1 second")
    try:
        query.processAllAvailable()
        _deliver(*files[1])
        query.processAllAvailable()
    finally:
        query.stop()
    want = ledger.apply_balances(accounts, tx)
    assert spark_rows(streams.read_balances(spark, sink, accounts)) == spark_rows(want)
