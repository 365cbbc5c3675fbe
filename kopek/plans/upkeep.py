"""Keeping published tables current as corrections and new snapshots arrive.

Both jobs write a complete new version and then switch readers to it, so a
failed run leaves the published table as it was, and a repeated one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek import schemas
from kopek.functions.money import convert_amount, transaction_day
from kopek.operators import fx
from kopek.operators.maintenance import next_history
from kopek.sources import storage


def revalue_mart(spark: SparkSession, root: str, name: str, rates: DataFrame) -> DataFrame:
    """Value the published mart ``name`` at ``rates`` anew; return the rows that changed.

    ``rates`` are all rates known now.  The mart already holds each
    transaction's currency and amount, so neither the feed nor the accounts
    are read, and the rows are not shuffled.
    """
    mart = storage.read_published(spark, root, name, schemas.DM_TRANSACTIONS_RUB)
    if mart is None:
        raise ValueError(f"no mart is published as {name}")
    valued = fx.lookup_daily_rate(mart.withColumn("tx_day", transaction_day(F.col("created_at"))),
                                  rates, require_rate=True)
    valued = valued.withColumn("rub_after", convert_amount(
        F.col("original_amount"), F.col("currency"), F.col("rate")).cast(schemas.MONEY))
    storage.publish_version(spark, valued.withColumn("amount_rub", F.col("rub_after"))
                            .select(*mart.columns), root, name)
    return (valued.where(~F.col("amount_rub").eqNullSafe(F.col("rub_after")))
            .select("tx_id", "currency", F.col("amount_rub").alias("rub_before"), "rub_after"))


def load_account_snapshot(spark: SparkSession, root: str, name: str, snapshot: DataFrame,
                          loaded_on: dt.date) -> DataFrame:
    """Bring the account history ``name`` up to ``snapshot``; return the whole history."""
    history = storage.read_published(spark, root, name, schemas.ACCOUNT_HISTORY)
    if history is None:
        history = spark.createDataFrame([], schemas.ACCOUNT_HISTORY)
    return storage.publish_version(spark, next_history(history, snapshot, loaded_on), root, name,
                                   schema=schemas.ACCOUNT_HISTORY)
