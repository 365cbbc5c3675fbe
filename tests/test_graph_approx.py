"""Graph jobs against brute force, approximate jobs against their error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from kopek import jobs
from kopek.operators import graph
from kopek.schemas import BANK_TRANSACTIONS


def _union_find_labels(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(vs) for vs in groups.values() for v in vs}


def test_components_small_graph(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(1, 5, 3), (2, 3, 9), (3, 9, 5), (4, 7, 8), (5, 8, 8), (6, None, 7),
            (7, 4, None), (8, 20, 11), (9, 11, 2), (10, 2, 30), (10, 2, 30), (11, 6, 6)]
    tx = spark.createDataFrame([(i, a, b, Decimal("1.00"), "transfer", ts) for i, a, b in rows],
                               BANK_TRANSACTIONS)
    got = {r.account_id: r.component_id for r in graph.account_components(tx).collect()}
    # 4 and 6 take part only in one-sided or self transactions: no vertex.
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7, 2: 2, 11: 2, 20: 2, 30: 2}


def test_a_large_centre_is_split(spark):
    """The join that meets a star's centre is spread over tasks, and its result is right."""
    names = ["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.autoBroadcastJoinThreshold",
             "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in names}
    star = spark.range(2, 200_000, numPartitions=8).select(F.lit(1).cast("long").alias("u"),
                                                           F.col("id").alias("v"))
    others = spark.range(2, 2000).select(F.col("id").alias("u"), F.lit(1).cast("long").alias("v"))
    pairs = star.unionByName(others)
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    try:
        for name, value in zip(names, ["50KB", "50KB", "-1", "-1"], strict=True):
            spark.conf.set(name, value)
        joined = graph._with_smallest(pairs, smallest)
        assert len(joined.collect()) == 199_998 + 1998
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
        assert "Sort [u#" not in plan
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_components_match_union_find(spark, sf001):
    edges = duckdb.sql(
        f"SELECT from_account_id, to_account_id FROM '{sf001}/bank_transactions.parquet' "
        "WHERE from_account_id IS NOT NULL AND to_account_id IS NOT NULL "
        "AND from_account_id <> to_account_id").fetchall()
    want = _union_find_labels(edges)
    got = {r.account_id: r.component_id for r in jobs.account_components(spark, sf001).collect()}
    assert got == want


def test_active_accounts_within_five_percent(spark, sf001):
    exact = dict(duckdb.sql(
        f"SELECT CAST(created_at AS DATE), COUNT(DISTINCT a) FROM ("
        f"  SELECT created_at, from_account_id AS a FROM '{sf001}/bank_transactions.parquet'"
        f"  UNION ALL SELECT created_at, to_account_id FROM '{sf001}/bank_transactions.parquet')"
        " WHERE created_at IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day: r.active_accounts for r in jobs.approx_active_accounts_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, value in exact.items():
        assert abs(got[day] - value) <= 0.05 * value


def test_amount_quantiles_within_rank_error(spark, sf001):
    mart = jobs.fx_mart_daily(spark, sf001).collect()
    by_type = collections.defaultdict(list)
    for r in mart:
        by_type[r.tx_type].append(float(r.amount_rub))
    got = {r.tx_type: r for r in jobs.approx_amount_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_type)
    for tx_type, values in by_type.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[tx_type][col]
            exact = values[max(0, math.ceil(q * n) - 1)]
            share = sum(1 for x in values if x <= v) / n
            assert v == exact or (q - 0.01 <= share <= q + 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_senders_within_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    counts = dict(duckdb.sql(
        f"SELECT from_account_id, COUNT(*) FROM (SELECT DISTINCT * FROM '{base}/bank_transactions.parquet')"
        " WHERE from_account_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r.from_account_id: r.est_count for r in jobs.approx_top_senders(spark, base).collect()}
    assert len(got) == 10
    for account, est in got.items():
        assert abs(est - counts[account]) <= 0.001 * n
    for account, c in counts.items():
        if c > tenth + 0.002 * n:
            assert account in got


def test_active_accounts_keep_days_without_accounts(spark):
    from kopek.operators import approx
    ts = dt.datetime
    rows = [(1, 5, 6, ts(2024, 1, 1, 10)), (2, 5, 7, ts(2024, 1, 1, 11)),
            (3, None, None, ts(2024, 1, 2, 9)), (4, 8, None, None)]
    tx = spark.createDataFrame([(i, a, b, Decimal("1.00"), "transfer", t) for i, a, b, t in rows],
                               BANK_TRANSACTIONS)
    got = {r.day: r.active_accounts for r in approx.approx_active_accounts_daily(tx).collect()}
    assert got == {dt.date(2024, 1, 1): 3.0, dt.date(2024, 1, 2): 0.0}


def test_active_accounts_on_small_and_large_days(spark):
    from pyspark.sql import functions as F
    from kopek.operators import approx
    large = spark.range(50_000).select(F.lit(1).alias("day"), "id")
    tx = large.union(spark.range(20).select(F.lit(2), "id")).select(
        F.make_timestamp_ntz(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))
        .alias("created_at"), F.col("id").alias("from_account_id"),
        F.lit(None).cast("bigint").alias("to_account_id"))
    got = {r.day.day: r.active_accounts for r in approx.approx_active_accounts_daily(tx).collect()}
    assert got[2] == 20
    assert abs(got[1] - 50_000) <= 2_500
