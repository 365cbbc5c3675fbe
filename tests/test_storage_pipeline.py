"""Stored tables, publishing, the gate and the daily refresh."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import kopek
from compare import spark_rows
from kopek import jobs, schemas
from kopek.operators import analytics, fx, maintenance, quality
from kopek.plans import pipeline
from kopek.sources import storage
from kopek.sources.tables import SchemaMismatch, scan_table


def _fresh_root():
    return tempfile.mkdtemp(prefix="kopek-wh-")


def test_failed_publish_keeps_previous_version(spark, sf0001):
    root = _fresh_root()
    tx, accounts, rates = (scan_table(spark, sf0001, n) for n in
                           ("bank_transactions", "accounts", "currency_rates"))
    first = storage.publish_version(spark, fx.fx_mart_daily(tx.where("tx_id <= 100"),
                                                             accounts, rates), root, "mart")
    assert first.count() == 100
    bad_tx = tx.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    with pytest.raises(Exception):
        storage.publish_version(spark, fx.fx_mart_daily(bad_tx, accounts, rates), root, "mart")
    assert storage.read_published(spark, root, "mart").count() == 100
    storage.publish_version(spark, fx.fx_mart_daily(tx, accounts, rates), root, "mart")
    assert storage.read_published(spark, root, "mart").count() == tx.select("tx_id").distinct().count()


def test_scan_refuses_other_types(spark):
    folder = tempfile.mkdtemp(prefix="kopek-scan-")
    spark.createDataFrame([(1, "x")], "tx_id string, tx_type string").write.parquet(
        os.path.join(folder, "bank_transactions.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, folder, "bank_transactions")


def test_month_read_scans_one_partition(spark, sf0001):
    root = _fresh_root()
    tx, accounts, rates = (scan_table(spark, sf0001, n) for n in
                           ("bank_transactions", "accounts", "currency_rates"))
    mart = fx.fx_mart_daily(tx, accounts, rates)
    storage.publish_version(spark, maintenance.with_month(mart), root, "by_month",
                            partition_by=["month"])
    path = storage.published_path(spark, root, "by_month")
    month = maintenance.read_month(spark, path, "2023-05")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    want = mart.where(F.date_format("created_at", "yyyy-MM") == "2023-05")
    assert spark_rows(month.drop("month")) == spark_rows(want)


def test_view_sees_current_rows(spark, sf0001):
    tx = scan_table(spark, sf0001, "bank_transactions")
    tx.where("tx_id <= 50").createOrReplaceTempView("tx_now")
    scan_table(spark, sf0001, "accounts").createOrReplaceTempView("acc_now")
    scan_table(spark, sf0001, "account_holders").createOrReplaceTempView("holders_now")
    analytics.register_readable_view(spark, "tx_now", "acc_now", "holders_now", name="v_now")
    assert spark.table("v_now").count() == 50
    tx.where("tx_id <= 80").createOrReplaceTempView("tx_now")
    assert spark.table("v_now").count() == 80


def test_average_snapshot_is_materialised(spark, sf0001):
    snap = jobs.global_average_snapshot(spark, sf0001)
    value = snap.first()["global_avg"]
    plan = spark.table("temp_avg_amount")._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in plan
    assert spark.sql("SELECT global_avg FROM temp_avg_amount").first()[0] == value


def test_defaults_fill_only_missing_columns(spark):
    batch = spark.createDataFrame([(1, None, 2, 3, "0001")],
                                  "account_id bigint, client_id bigint, product_id bigint, "
                                  "branch_id bigint, account_number string")
    row = maintenance.apply_defaults(batch, "accounts", dt.date(2025, 1, 2)).first()
    assert row["client_id"] is None
    assert (row["balance"], row["currency"], row["opened_at"]) == \
        (Decimal("0.00"), "RUB", dt.date(2025, 1, 2))


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_are_consecutive(spark, sf0001, parts):
    holders = scan_table(spark, sf0001, "account_holders")
    order = [F.col("registration_date").asc_nulls_last(), F.col("client_id").asc()]
    keyed = maintenance.assign_surrogate_keys(holders, order, start=5, partitions=parts)
    ids = sorted(r.new_id for r in keyed.collect())
    assert ids == list(range(5, 5 + holders.count()))


def test_rerunning_a_merge_changes_nothing(spark, sf0001):
    tx, accounts, rates = (scan_table(spark, sf0001, n) for n in
                           ("bank_transactions", "accounts", "currency_rates"))
    # An earlier load of the smaller half of ids, and the rest as a later batch.
    median = tx.approxQuantile("tx_id", [0.5], 0.0)[0]
    earlier, later = tx.where(F.col("tx_id") <= median), tx.where(F.col("tx_id") > median)
    once = maintenance.mart_upsert(fx.fx_mart_daily(earlier, accounts, rates), later,
                                   accounts, rates)
    twice = maintenance.mart_upsert(once, later, accounts, rates)
    assert spark_rows(once) == spark_rows(twice) == spark_rows(fx.fx_mart_daily(tx, accounts, rates))


def test_gate_counts_every_rule_and_names_the_first(spark, sf0001):
    tables = {n: scan_table(spark, sf0001, n)
              for n in ("bank_transactions", "account_holders", "accounts")}
    rows = quality.gate_report(spark, tables).collect()
    assert [r.rule_no for r in rows] == [1, 2, 3]
    failed = [r for r in rows if r.failed]
    with pytest.raises(quality.QualityGateFailed) as err:
        quality.enforce_gate(rows)
    assert err.value.rule_no == failed[0].rule_no


def _clean_copy(spark, base, folder):
    """Copies of the tables with every gate rule satisfied."""
    for name in schemas.BASE_TABLES + ["ledger_ops"]:
        df = scan_table(spark, base, name)
        if name == "bank_transactions":
            df = df.where("amount > 0")
        if name == "account_holders":
            df = df.withColumn("email", F.coalesce(F.nullif("email", F.lit("")),
                                                   F.concat(F.lit("c"), F.col("client_id").cast("string"))))
        if name == "accounts":
            df = df.withColumn("balance", F.coalesce("balance", F.lit(0).cast(schemas.MONEY)))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_daily_refresh_publishes_only_when_gate_passes(spark, sf0001):
    root = _fresh_root()
    clean = tempfile.mkdtemp(prefix="kopek-clean-")
    _clean_copy(spark, sf0001, clean)
    as_of = dt.date(2026, 1, 1)
    report = {r.step: (r.status, r.row_count)
              for r in pipeline.daily_bank_refresh(spark, clean, as_of, root=root).collect()}
    published = storage.read_published(spark, root, pipeline.MART)
    assert report["gate"] == ("passed", 0)
    assert report["publish"] == ("published", published.count())
    first_path = storage.published_path(spark, root, pipeline.MART)

    dirty = {r.step: (r.status, r.row_count)
             for r in pipeline.daily_bank_refresh(spark, sf0001, as_of, root=root).collect()}
    assert dirty["gate"][0] == "failed"
    assert dirty["publish"] == ("kept_previous", published.count())
    assert storage.published_path(spark, root, pipeline.MART) == first_path
    with pytest.raises(quality.QualityGateFailed):
        pipeline.daily_bank_refresh(spark, sf0001, as_of, root=root, raise_on_failure=True)

    again = {r.step: r for r in pipeline.daily_bank_refresh(spark, clean, as_of, root=root).collect()}
    assert again["publish"].status == "published"
    rerun = storage.read_published(spark, root, pipeline.MART)
    assert spark_rows(rerun) == spark_rows(published)


def test_catalog_tables_apply_defaults_on_insert(spark, sf0001):
    from kopek.sources import catalog
    root = _fresh_root()
    catalog.create_tables(spark, root, database="bank_test", tables=["accounts"])
    spark.sql("INSERT INTO bank_test.accounts (account_id, client_id, account_number) "
              "VALUES (1, NULL, '0001')")
    row = spark.table("bank_test.accounts").first()
    assert row["client_id"] is None
    assert (row["balance"], row["currency"]) == (Decimal("0.00"), "RUB")
    assert row["opened_at"] == dt.date.today()
    counts = {r.table_name: r.row_count for r in catalog.load_tables(
        spark, {"accounts": scan_table(spark, sf0001, "accounts")}, database="bank_test").collect()}
    assert counts == {"accounts": scan_table(spark, sf0001, "accounts").count()}


def test_table_views_see_appended_files(spark, sf0001):
    from kopek.sources.tables import register_table_view
    folder = tempfile.mkdtemp(prefix="kopek-view-")
    tx = scan_table(spark, sf0001, "bank_transactions")
    target = os.path.join(folder, "bank_transactions.parquet")
    tx.where("tx_id <= 10").write.parquet(target)
    register_table_view(spark, folder, "bank_transactions")
    assert spark.table("bank_transactions").count() == tx.where("tx_id <= 10").count()
    tx.where("tx_id > 10 AND tx_id <= 15").write.mode("append").parquet(target)
    assert spark.table("bank_transactions").count() == tx.where("tx_id <= 15").count()


def test_command_line_writes_a_job_result(spark, sf0001, capsys):
    from kopek.__main__ import main
    assert main(["--list"]) == 0
    assert "fx_mart_daily" in capsys.readouterr().out.split()
    out = os.path.join(tempfile.mkdtemp(prefix="kopek-cli-"), "top")
    assert main(["top_senders", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_gate_job_ends_with_an_error_status(sf0001, capsys):
    from kopek.__main__ import main
    assert main(["dq_gate", sf0001]) == 1
    assert "violations" in capsys.readouterr().out


def test_reset_that_fails_midway_leaves_all_tables_full(spark, sf0001, monkeypatch):
    root, names = _fresh_root(), ["branches", "products", "accounts"]
    sizes = {n: storage.publish_version(spark, scan_table(spark, sf0001, n), root, n).count()
             for n in names}
    write = storage.write_version

    def fail_at_last(df, root, name, *rest):
        if name == names[-1]:
            raise OSError("disk full")
        return write(df, root, name, *rest)

    monkeypatch.setattr(storage, "write_version", fail_at_last)
    with pytest.raises(OSError):
        storage.reset_tables(spark, root, names, schemas.TABLES, schemas.PRIMARY_KEYS)
    assert {n: storage.read_published(spark, root, n).count() for n in names} == sizes
    monkeypatch.undo()
    storage.reset_tables(spark, root, names, schemas.TABLES, schemas.PRIMARY_KEYS)
    assert {storage.read_published(spark, root, n).count() for n in names} == {0}


def test_submitted_settings_survive(tmp_path):
    code = ("from kopek import build_session; s = build_session(); "
            "print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'), "
            "s.conf.get('spark.sql.files.maxPartitionBytes'), s.conf.get('spark.sql.ansi.enabled'))")
    submitted = ("--master local[3] --conf spark.ui.enabled=false --conf "
                 "spark.sql.shuffle.partitions=13 --conf spark.sql.files.maxPartitionBytes=7m "
                 "pyspark-shell")
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True,
                           env=os.environ | {"PYSPARK_SUBMIT_ARGS": submitted, "PYTHONPATH":
                                             os.path.dirname(os.path.dirname(kopek.__file__))})
    assert found.stdout.split()[-4:] == ["local[3]", "13", "7m", "true"]
