"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck
from kopek import jobs, reference_sql


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), reference_sql.load(name))


TIME_SENSITIVE = ["late_transactions", "fallback_rate_usage", "daily_turnover_rub",
                  "balance_timeline", "mart_by_month"]
