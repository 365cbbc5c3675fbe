"""The daily refresh: read the bank tables, rebuild the mart, gate it, publish it.

Run it from a scheduler once a day::

    python -m kopek.plans.pipeline <folder of tables> [--as-of YYYY-MM-DD]

It builds the rouble mart as a new, unpublished version, counts all three
gate rules, and only when every rule passes switches readers of
``dm_transactions_rub`` to the new version.  Otherwise the previous mart stays
published and unchanged.  The run report is written either way, and a failed
gate ends the run with an error naming the first violated rule.  Reruns for
the same inputs publish an identical mart.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kopek import schemas
from kopek.operators import fx, quality
from kopek.sources import storage
from kopek.sources.tables import scan_table

MART = "dm_transactions_rub"
REPORT = "daily_refresh_report"

REPORT_SCHEMA = T.StructType([
    T.StructField("step_no", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def daily_bank_refresh(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                       root: str | None = None,
                       raise_on_failure: bool = False) -> DataFrame:
    """Run the daily refresh and return its four-step report.

    With ``raise_on_failure`` a failed gate raises QualityGateFailed after the
    report has been written, as the command-line run does.
    """
    as_of = as_of or dt.date.today()
    root = root or storage.warehouse_root(spark)
    tx = scan_table(spark, base_dir, "bank_transactions")
    accounts = scan_table(spark, base_dir, "accounts")
    rates = scan_table(spark, base_dir, "currency_rates")
    holders = scan_table(spark, base_dir, "account_holders")

    stored_rows = tx.count()
    mart_path = storage.write_version(fx.fx_mart_daily(tx, accounts, rates), root, MART)
    mart_rows = spark.read.schema(schemas.DM_TRANSACTIONS_RUB).parquet(mart_path).count()

    gate = quality.gate_report(spark, {"bank_transactions": tx, "account_holders": holders,
                                       "accounts": accounts}).collect()
    failed = [r for r in gate if r["failed"]]
    steps = [(1, "read", "ok", stored_rows), (2, "mart", "ok", mart_rows)]
    if failed:
        steps.append((3, "gate", "failed", failed[0]["violations"]))
        previous = storage.published_path(spark, root, MART)
        kept = (spark.read.schema(schemas.DM_TRANSACTIONS_RUB).parquet(previous).count()
                if previous else 0)
        steps.append((4, "publish", "kept_previous", kept))
    else:
        steps.append((3, "gate", "passed", 0))
        storage.publish(spark, root, MART, mart_path, row_count=mart_rows,
                        note=f"daily refresh {as_of.isoformat()}")
        steps.append((4, "publish", "published", mart_rows))

    report = storage.publish_version(spark, spark.createDataFrame(steps, REPORT_SCHEMA).coalesce(1),
                                     root, REPORT, schema=REPORT_SCHEMA).orderBy("step_no")
    if failed and raise_on_failure:
        quality.enforce_gate(gate)
    return report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    from kopek.session import build_session
    spark = build_session(args.master)
    daily_bank_refresh(spark, args.tables, args.as_of, raise_on_failure=True).show()


if __name__ == "__main__":
    main()
