"""Approximate aggregates for very large feeds.

* Distinct active accounts per day: HyperLogLog sketches.
* Rouble amount quantiles per type: Greenwald-Khanna summaries
  (``percentile_approx``) with rank error 1/accuracy.
* Most frequent senders: a frequent-items sketch (``approx_top_k``), so no exact
  count per account is ever formed across the whole feed.

All of them combine on every input partition, so what is shuffled is a sketch
per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.operators.common import dedupe_transactions


def approx_active_accounts_daily(tx: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct accounts taking part in each day's transactions.

    With 2^14 registers the standard error is 0.8% on days with many accounts;
    the sketch lists its values while they are few, so small days are as good
    as exact.  A day whose transactions name no account has 0.
    """
    ids = (tx.select(F.to_date("created_at").alias("day"),
                     F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"))
           .where(F.col("day").isNotNull()))
    sketch = F.hll_sketch_agg("account_id", F.lit(log2_registers))
    return ids.groupBy("day").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
                                  .cast("double").alias("active_accounts"))


def approx_amount_quantiles(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of amount_rub per exact tx_type."""
    q = F.percentile_approx(F.col("amount_rub").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (mart.groupBy("tx_type").agg(q.alias("q"))
            .select("tx_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_senders(tx: DataFrame, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``n`` sending accounts with the largest estimated transaction counts.

    The sketch follows at most ``tracked`` accounts at a time; an estimate is
    off by at most about 3.5/``tracked`` of all transactions with a sender.
    """
    senders = (dedupe_transactions(tx, ["from_account_id"])
               .where(F.col("from_account_id").isNotNull()))
    return (senders.agg(F.expr(f"approx_top_k(from_account_id, {n}, {tracked})").alias("top"))
            .select(F.inline("top"))
            .select(F.col("item").alias("from_account_id"),
                    F.col("count").cast("bigint").alias("est_count")))
