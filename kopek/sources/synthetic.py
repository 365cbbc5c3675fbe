"""Reproducible synthetic bank tables of any size.

Every value is drawn from a 64-bit hash of (seed, column, row id), not from
``rand()``: the same seed, sizes and run date give the same rows whatever
the number of partitions or executors.  All tables are built with
``spark.range`` and joins, so generation scales with the cluster.

Shapes follow the bank's own generator: 1-4 accounts per client with a
RUB/USD/EUR mix of 80/10/10, balances up to 1,000,000, accounts opened in the
last four years, transactions of five weighted types whose endpoints are
valid and different and whose time lies between the later opening date of
the accounts involved and the run date, and a year of daily USD and EUR
rates ending the day before the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek import schemas
from kopek.functions.money import latest_opening_date, shift_date
from kopek.operators.common import left_join_nullable
from kopek.operators.maintenance import assign_surrogate_keys

# Product catalogue: name and yearly interest rate in percent.
PRODUCTS = [
    ("Everyday account", "0.10"),
    ("Travel card", "0.00"),
    ("Term deposit, one year", "14.25"),
    ("Overdraft line", "24.50"),
]

# Transaction types and their weights out of 100.
TX_TYPE_WEIGHTS = [("transfer", 50), ("salary", 10), ("payment", 20),
                   ("cash_withdrawal", 10), ("cash_deposit", 10)]

# Account currencies and their weights out of 100.
CURRENCY_WEIGHTS = [("RUB", 80), ("USD", 10), ("EUR", 10)]

# Small word lists for names and places; the combinations give variety.
MALE_FIRST = ["Ivan", "Pyotr", "Sergei", "Andrei", "Dmitri", "Oleg", "Pavel", "Yuri"]
FEMALE_FIRST = ["Anna", "Maria", "Olga", "Irina", "Elena", "Tatiana", "Daria", "Nina"]
SURNAMES = ["Volkov", "Sokolov", "Morozov", "Lebedev", "Kozlov", "Novikov", "Orlov", "Belov"]
CITIES = ["Tver", "Kazan", "Samara", "Omsk", "Perm", "Tula", "Kursk", "Orel"]
STREETS = ["Lesnaya", "Sadovaya", "Tsentralnaya", "Shkolnaya", "Rechnaya", "Polevaya"]


def uniform(seed: int, column: str, row_id: Column) -> Column:
    """A deterministic draw in [0, 1) for one (seed, column, row)."""
    bits = F.xxhash64(F.lit(seed), F.lit(column), row_id)
    return (F.shiftright(bits, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def _pick(words: list[str], u: Column) -> Column:
    index = (u * len(words)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(w) for w in words]), index)


def _weighted(choices: list[tuple[str, int]], u: Column) -> Column:
    total = sum(w for _, w in choices)
    expr, bound = None, 0
    for value, weight in choices:
        bound += weight
        cond = u < bound / total
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(choices[-1][0]))


def _between(u: Column, lo: float, hi: float) -> Column:
    return F.lit(lo) + u * F.lit(hi - lo)


def generate_branches(spark: SparkSession, n: int = 5, seed: int = 0) -> DataFrame:
    """Branches with a city, an address and a Physical or Digital type."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "branch_id")
    bid = F.col("branch_id")
    return ids.select(
        bid.alias("branch_id"),
        _pick(CITIES, uniform(seed, "city", bid)).alias("city"),
        F.concat(F.lit("ul. "), _pick(STREETS, uniform(seed, "street", bid)), F.lit(", d. "),
                 (uniform(seed, "house", bid) * 200 + 1).cast("int").cast("string"))
        .alias("address"),
        _weighted([("Physical", 1), ("Digital", 1)], uniform(seed, "type", bid))
        .alias("branch_type"))


def generate_products(spark: SparkSession) -> DataFrame:
    """The fixed product catalogue."""
    rows = [(i + 1, name, rate) for i, (name, rate) in enumerate(PRODUCTS)]
    return (spark.createDataFrame(rows, "product_id bigint, product_name string, rate string")
            .select("product_id", "product_name",
                    F.col("rate").cast(schemas.INTEREST).alias("interest_rate")))


def generate_clients(spark: SparkSession, n: int, seed: int, as_of: dt.date) -> DataFrame:
    """Clients with a gendered name, a unique email, age 18-80, registered in the last 5 years."""
    cid = F.col("client_id")
    male = uniform(seed, "gender", cid) < 0.5
    first = F.when(male, _pick(MALE_FIRST, uniform(seed, "first", cid))) \
        .otherwise(_pick(FEMALE_FIRST, uniform(seed, "first", cid)))
    surname = F.concat(_pick(SURNAMES, uniform(seed, "surname", cid)),
                       F.when(male, F.lit("")).otherwise(F.lit("a")))
    run = F.lit(as_of)
    return spark.range(1, n + 1).withColumnRenamed("id", "client_id").select(
        cid.alias("client_id"),
        F.concat_ws(" ", first, surname).alias("full_name"),
        F.concat(F.lit("client"), cid.cast("string"), F.lit("@example.com")).alias("email"),
        F.when(male, "M").otherwise("F").alias("gender"),
        shift_date(run, -_between(uniform(seed, "age", cid), 18 * 365, 80 * 365).cast("int"))
        .alias("birth_date"),
        shift_date(run, -_between(uniform(seed, "registered", cid), 0, 5 * 365).cast("int"))
        .alias("registration_date"))


def generate_accounts(clients: DataFrame, n_products: int, n_branches: int, seed: int,
                      as_of: dt.date) -> DataFrame:
    """1-4 accounts per client, numbered consecutively by (client, slot)."""
    cid = F.col("client_id")
    slots = clients.select(cid, F.explode(F.sequence(
        F.lit(1), (uniform(seed, "accounts", cid) * 4).cast("int") + 1)).alias("slot"))
    numbered = assign_surrogate_keys(slots, [cid.asc(), F.col("slot").asc()], key="account_id")
    aid = F.col("account_id")
    return numbered.select(
        aid.alias("account_id"), cid.alias("client_id"),
        ((uniform(seed, "product", aid) * n_products).cast("bigint") + 1).alias("product_id"),
        ((uniform(seed, "branch", aid) * n_branches).cast("bigint") + 1).alias("branch_id"),
        F.lpad(aid.cast("string"), 20, "0").alias("account_number"),
        _between(uniform(seed, "balance", aid), 0, 1_000_000).cast(schemas.MONEY).alias("balance"),
        _weighted(CURRENCY_WEIGHTS, uniform(seed, "currency", aid)).alias("currency"),
        shift_date(F.lit(as_of), -_between(uniform(seed, "opened", aid), 0, 4 * 365).cast("int"))
        .alias("opened_at"))


def generate_transactions(spark: SparkSession, accounts: DataFrame, n: int, seed: int,
                          as_of: dt.date) -> DataFrame:
    """Weighted transactions between valid, different accounts, after both were opened.

    Deposits have no sender and withdrawals no receiver.  The receiver is
    the sender shifted by a non-zero offset modulo the account count, so the
    two always differ without retries.  Account ids must be 1..m.
    """
    m = accounts.count()
    tid = F.col("tx_id")
    tx_type = _weighted(TX_TYPE_WEIGHTS, uniform(seed, "type", tid))
    sender = (uniform(seed, "sender", tid) * m).cast("bigint") + 1
    offset = (uniform(seed, "offset", tid) * max(m - 1, 1)).cast("bigint") + 1
    receiver = F.pmod(sender - 1 + offset, F.lit(m)) + 1
    base = spark.range(1, n + 1).withColumnRenamed("id", "tx_id").select(
        tid, tx_type.alias("tx_type"),
        _between(uniform(seed, "amount", tid), 10, 50_000).cast(schemas.MONEY).alias("amount"),
        sender.alias("_s"), receiver.alias("_r"), uniform(seed, "time", tid).alias("_u"))
    with_ends = base.select(
        "tx_id", "tx_type", "amount", "_u",
        F.when(F.col("tx_type") != "cash_deposit", F.col("_s")).alias("from_account_id"),
        F.when(F.col("tx_type") != "cash_withdrawal",
               F.when(F.col("tx_type") == "cash_deposit", F.col("_s")).otherwise(F.col("_r")))
        .alias("to_account_id"))
    senders = accounts.select(F.col("account_id").alias("_f"), F.col("opened_at").alias("_of"))
    receivers = accounts.select(F.col("account_id").alias("_t"), F.col("opened_at").alias("_ot"))
    joined = left_join_nullable(left_join_nullable(with_ends, senders, "from_account_id", "_f"),
                                receivers, "to_account_id", "_t")
    # Zone-less arithmetic: midnight of the later opening day plus a share of
    # the seconds up to midnight of the run date.
    start_day = latest_opening_date(F.col("_of"), F.col("_ot"))
    span = F.datediff(F.lit(as_of), start_day).cast("bigint") * 86400
    created = (start_day.cast("timestamp_ntz")
               + F.make_dt_interval(secs=(F.col("_u") * span).cast("bigint")))
    return joined.select("tx_id", "from_account_id", "to_account_id", "amount", "tx_type",
                         created.alias("created_at"))


def generate_rates(spark: SparkSession, days: int, seed: int, as_of: dt.date) -> DataFrame:
    """Daily USD rates of 85-100 and EUR rates 5-15% above, up to the day before as_of."""
    day = F.col("id")
    usd = F.round(_between(uniform(seed, "usd", day), 85, 100), 4)
    eur = F.round(usd * _between(uniform(seed, "eur", day), 1.05, 1.15), 4)
    daily = spark.range(days).select(
        day, shift_date(F.lit(as_of), (day - F.lit(days)).cast("int")).alias("effective_date"),
        usd.alias("USD"), eur.alias("EUR"))
    long = daily.unpivot(["id", "effective_date"], ["USD", "EUR"], "currency_code", "rate")
    return long.select(
        (F.col("id") * 2 + F.when(F.col("currency_code") == "USD", 1).otherwise(2))
        .cast("bigint").alias("rate_id"),
        "currency_code", F.col("rate").cast(schemas.RATE).alias("rate_to_rub"), "effective_date")


def synthetic_bank_data(spark: SparkSession, n_clients: int, n_transactions: int,
                        seed: int, as_of: dt.date, n_branches: int = 5,
                        rate_days: int = 365) -> dict[str, DataFrame]:
    """All six base tables, keyed by table name."""
    clients = generate_clients(spark, n_clients, seed, as_of)
    products = generate_products(spark)
    branches = generate_branches(spark, n_branches, seed)
    accounts = generate_accounts(clients, len(PRODUCTS), n_branches, seed, as_of)
    return {
        "branches": branches,
        "products": products,
        "account_holders": clients,
        "accounts": accounts,
        "bank_transactions": generate_transactions(spark, accounts, n_transactions, seed, as_of),
        "currency_rates": generate_rates(spark, rate_days, seed, as_of),
    }
