"""Generated tables keep the bank's invariants and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from kopek.operators import quality
from kopek.sources import synthetic

AS_OF = dt.date(2025, 6, 30)


def _tables(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        tables = synthetic.synthetic_bank_data(spark, 300, 3000, seed=7, as_of=AS_OF)
        return {k: v.cache() for k, v in tables.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_generated_tables_pass_quality_rules(spark):
    tables = _tables(spark, 8)
    report = {(r.rule, r.table_name, r.column_name): r.violations
              for r in quality.report(spark, tables, quality.all_rules()).collect()}
    assert all(v == 0 for v in report.values()), report


def test_transaction_shapes(spark):
    tables = _tables(spark, 8)
    tx, accounts = tables["bank_transactions"], tables["accounts"]
    assert tx.count() == 3000
    assert tx.where("tx_type = 'cash_deposit' AND from_account_id IS NOT NULL").count() == 0
    assert tx.where("tx_type = 'cash_withdrawal' AND to_account_id IS NOT NULL").count() == 0
    assert tx.where("from_account_id = to_account_id").count() == 0
    opened = accounts.select("account_id", "opened_at")
    late_enough = (tx.join(opened.withColumnRenamed("account_id", "from_account_id"),
                           "from_account_id", "left")
                   .where(F.col("opened_at").isNotNull()
                          & (F.to_date("created_at") < F.col("opened_at"))))
    assert late_enough.count() == 0
    assert tx.where(F.col("created_at") > F.lit(dt.datetime(2025, 6, 30))).count() == 0
    per_client = accounts.groupBy("client_id").count()
    assert per_client.agg(F.min("count"), F.max("count")).first() == (1, 4) or \
        per_client.agg(F.max("count")).first()[0] <= 4
    rates = tables["currency_rates"]
    assert rates.count() == 730
    assert rates.agg(F.max("effective_date")).first()[0] == AS_OF - dt.timedelta(days=1)


def test_same_rows_for_any_partitioning(spark):
    a = _tables(spark, 3)
    b = _tables(spark, 11)
    for name in a:
        assert spark_rows(a[name]) == spark_rows(b[name]), name
