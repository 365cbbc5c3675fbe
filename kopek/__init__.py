"""kopek: banking analytics on Spark.

Builds a single-currency (rouble) transaction mart from multi-currency
transactions, answers client and account questions, keeps account balances
current in batch and as a stream, checks data quality before publishing and
generates reproducible synthetic bank tables.  Every job is a function from
DataFrames to a DataFrame, so Catalyst plans and optimises it as a whole.
"""

from kopek.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
