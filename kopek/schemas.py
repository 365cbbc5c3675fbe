"""Declared schemas and constraints of the bank tables.

Parquet enforces none of the constraints below; they are metadata that the
quality jobs (kopek.operators.quality) count violations of.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(10, 4)
INTEREST = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(25, 2)
MEAN = T.DecimalType(19, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRANCHES = _struct(("branch_id", T.LongType()), ("city", T.StringType()),
                   ("address", T.StringType()), ("branch_type", T.StringType()))

PRODUCTS = _struct(("product_id", T.LongType()), ("product_name", T.StringType()),
                   ("interest_rate", INTEREST))

ACCOUNT_HOLDERS = _struct(("client_id", T.LongType()), ("full_name", T.StringType()),
                          ("email", T.StringType()), ("gender", T.StringType()),
                          ("birth_date", T.DateType()), ("registration_date", T.DateType()))

ACCOUNTS = _struct(("account_id", T.LongType()), ("client_id", T.LongType()),
                   ("product_id", T.LongType()), ("branch_id", T.LongType()),
                   ("account_number", T.StringType()), ("balance", MONEY),
                   ("currency", T.StringType()), ("opened_at", T.DateType()))

BANK_TRANSACTIONS = _struct(("tx_id", T.LongType()), ("from_account_id", T.LongType()),
                            ("to_account_id", T.LongType()), ("amount", MONEY),
                            ("tx_type", T.StringType()),
                            ("created_at", T.TimestampNTZType()))

CURRENCY_RATES = _struct(("rate_id", T.LongType()), ("currency_code", T.StringType()),
                         ("rate_to_rub", RATE), ("effective_date", T.DateType()))

LEDGER_OPS = _struct(("seq", T.LongType()), ("client_id", T.LongType()),
                     ("account_number", T.StringType()), ("op", T.StringType()),
                     ("amount", MONEY))

ACCOUNT_HISTORY = _struct(("account_id", T.LongType()), ("client_id", T.LongType()),
                          ("currency", T.StringType()), ("balance", MONEY_SUM),
                          ("valid_from", T.DateType()), ("valid_to", T.DateType()))

DM_TRANSACTIONS_RUB = _struct(("tx_id", T.LongType()), ("created_at", T.TimestampNTZType()),
                              ("tx_type", T.StringType()), ("currency", T.StringType()),
                              ("original_amount", MONEY), ("amount_rub", MONEY))

TABLES: dict[str, T.StructType] = {
    "branches": BRANCHES,
    "products": PRODUCTS,
    "account_holders": ACCOUNT_HOLDERS,
    "accounts": ACCOUNTS,
    "bank_transactions": BANK_TRANSACTIONS,
    "currency_rates": CURRENCY_RATES,
    "ledger_ops": LEDGER_OPS,
    "dm_transactions_rub": DM_TRANSACTIONS_RUB,
}

# The six base tables, in the order they are created and filled.
BASE_TABLES = ["branches", "products", "account_holders", "accounts",
               "bank_transactions", "currency_rates"]

# Surrogate key of each base table.
PRIMARY_KEYS = {
    "branches": "branch_id",
    "products": "product_id",
    "account_holders": "client_id",
    "accounts": "account_id",
    "bank_transactions": "tx_id",
    "currency_rates": "rate_id",
}

# Declared primary and unique keys, checked for repeated values.
UNIQUE_KEYS = [
    ("branches", "branch_id"),
    ("products", "product_id"),
    ("account_holders", "client_id"),
    ("account_holders", "email"),
    ("accounts", "account_id"),
    ("accounts", "account_number"),
    ("bank_transactions", "tx_id"),
    ("currency_rates", "rate_id"),
]

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("accounts", "client_id", "account_holders", "client_id"),
    ("accounts", "product_id", "products", "product_id"),
    ("accounts", "branch_id", "branches", "branch_id"),
    ("bank_transactions", "from_account_id", "accounts", "account_id"),
    ("bank_transactions", "to_account_id", "accounts", "account_id"),
]

# Columns declared NOT NULL or primary key.
REQUIRED_COLUMNS = [
    ("branches", "branch_id"),
    ("branches", "city"),
    ("products", "product_id"),
    ("products", "product_name"),
    ("account_holders", "client_id"),
    ("account_holders", "full_name"),
    ("accounts", "account_id"),
    ("accounts", "account_number"),
    ("bank_transactions", "tx_id"),
    ("bank_transactions", "amount"),
    ("currency_rates", "rate_id"),
]

# Declared text lengths: CHAR(1), VARCHAR(20), VARCHAR(3), VARCHAR(3).
LENGTH_BOUNDS = [
    ("account_holders", "gender", 1),
    ("accounts", "account_number", 20),
    ("accounts", "currency", 3),
    ("currency_rates", "currency_code", 3),
]

# Declared column defaults; "as_of" stands for the load date.
DEFAULTS = {
    "products": {"interest_rate": "0.00"},
    "account_holders": {"registration_date": "as_of"},
    "accounts": {"balance": "0.00", "currency": "RUB", "opened_at": "as_of"},
    "bank_transactions": {"created_at": "as_of"},
    "currency_rates": {"effective_date": "as_of"},
}
