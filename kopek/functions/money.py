"""Column expressions for money, dates and names.

All but the name normaliser are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.schemas import MONEY, MONEY_SUM

# Rouble currency code and the fixed rate used when a day has no rate.
BASE_CURRENCY = "RUB"
FALLBACK_RATE = 90


def coalesce_fallback(*columns) -> Column:
    """First non-NULL of the given columns or literals."""
    return F.coalesce(*[c if isinstance(c, Column) else F.lit(c) for c in columns])


def round_money(value: Column, dtype=MONEY) -> Column:
    """Round half-up to two places in exact decimal arithmetic.

    ``round`` on a decimal rounds HALF_UP; the cast keeps the declared money
    type and, with ANSI mode on, raises if the value does not fit.
    """
    return F.round(value, 2).cast(dtype)


def convert_amount(amount: Column, currency: Column, rate: Column,
                   base: str = BASE_CURRENCY) -> Column:
    """Amount in the base currency: unchanged for the base, else amount x rate.

    A NULL rate gives NULL; the comparison is exact, so 'rub' is not roubles.
    """
    return F.when(currency == F.lit(base), amount.cast(MONEY)).otherwise(
        round_money(amount * rate))


def transaction_day(ts: Column) -> Column:
    """Calendar day of a timestamp without zone."""
    return F.to_date(ts)


def shift_date(as_of: Column, days) -> Column:
    """The run date moved by a number of days (negative goes back)."""
    return F.date_add(as_of, days)


def latest_opening_date(a: Column, b: Column) -> Column:
    """The later of two dates, or the only one that is not NULL."""
    return F.greatest(a, b)


def month_of(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp's calendar day (no time zone enters)."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def hour_number(ts: Column) -> Column:
    """Hours since 1970-01-01 of a zone-less timestamp's wall-clock time."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)


def interval_seconds(interval: Column) -> Column:
    """Seconds, with fraction, of a day-time interval."""
    return (F.extract(F.lit("DAY"), interval) * 86400
            + F.extract(F.lit("HOUR"), interval) * 3600
            + F.extract(F.lit("MINUTE"), interval) * 60
            + F.extract(F.lit("SECOND"), interval))


def money_sum(value: Column) -> Column:
    """Sum of money as DECIMAL(25,2), 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


@F.pandas_udf(T.StringType())
def _name_key_batch(names: pd.Series) -> pd.Series:
    composed = names.str.normalize("NFC")
    return composed.str.split().str.join(" ").str.lower()


def name_key(name: Column) -> Column:
    """Normalised form of a person's name, used to find namesakes.

    Unicode NFC, outer white space removed, inner runs of white space made one
    space, then lower case by Unicode rules; 'ё' and 'е' stay different.
    Spark has no Unicode normaliser, so this one step runs as an
    Arrow-batched pandas UDF.
    """
    return _name_key_batch(name)
