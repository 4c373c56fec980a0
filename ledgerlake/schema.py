"""Declared schema of the bank's twelve tables.

Types, required columns, defaults, text sizes and keys are kept here as data so
that loading, validation and the reports all agree on one definition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(10, 4)
PRICE = T.DecimalType(15, 4)
ID = T.LongType()
TS = T.TimestampNTZType()

_TYPES = {
    "id": ID,
    "money": MONEY,
    "rate": RATE,
    "price": PRICE,
    "string": T.StringType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "ts": TS,
}

# Columns of each table in file order, with their declared kind.
COLUMNS: dict[str, list[tuple[str, str]]] = {
    "country": [("id", "id"), ("name", "string"), ("currency", "string"), ("withdrawal_rate", "rate")],
    "bank": [
        ("id", "id"), ("name", "string"), ("country_id", "id"), ("currency", "string"),
        ("withdrawal_limit", "money"),
    ],
    "stock_market": [("id", "id"), ("stock_name", "string"), ("unit_value", "price"), ("evolution_daily", "rate")],
    "bank_user": [
        ("id", "id"), ("name", "string"), ("sex", "string"), ("age", "int"), ("email", "string"),
        ("phone_number", "string"), ("address", "string"), ("start_date", "date"),
    ],
    "account": [
        ("id", "id"), ("owner", "id"), ("bank_id", "id"), ("status", "string"), ("start_date", "date"),
        ("iban", "string"), ("transfer_limit", "money"), ("withdrawal_limit", "money"),
        ("overdrawn_limit", "money"), ("balance", "money"), ("stock_value", "money"),
    ],
    "bank_card": [
        ("id", "id"), ("number", "string"), ("account_id", "id"), ("type", "string"),
        ("deposit_limit", "money"), ("withdrawal_limit", "money"), ("payment_limit", "money"),
        ("transaction_date", "date"), ("transaction_country_rate", "rate"), ("country_id", "id"),
    ],
    "portfolio": [
        ("id", "id"), ("account_id", "id"), ("stock_market_id", "id"), ("stock_name", "string"),
        ("unit_value", "price"), ("nb_shares", "int"), ("total_stock_value", "money"),
    ],
    "ledger_txn": [
        ("id", "id"), ("account_id", "id"), ("type_id", "id"), ("amount", "money"),
        ("transaction_date", "ts"),
    ],
    "withdrawal": [
        ("id", "id"), ("transaction_id", "id"), ("amount", "money"), ("rate", "rate"),
        ("transaction_date", "ts"),
    ],
    "transfer": [
        ("id", "id"), ("transaction_id", "id"), ("amount", "money"), ("reference", "string"),
        ("user_destination_id", "id"), ("transaction_date", "ts"),
    ],
    "audit_log": [
        ("id", "id"), ("user_id", "id"), ("type", "string"), ("amount", "money"),
        ("transaction_date", "ts"),
    ],
    "transfer_request": [
        ("request_id", "id"), ("from_account", "id"), ("to_account", "id"), ("amount", "money"),
        ("initiated_by", "id"), ("requested_at", "ts"),
    ],
}

TABLES: list[str] = list(COLUMNS)

# The only columns that may hold NULL; every other column is required.
NULLABLE: dict[str, set[str]] = {
    "bank_user": {"sex", "age", "phone_number", "address"},
    "bank_card": {"transaction_date", "country_id"},
    "audit_log": {"amount"},
}

# Declared defaults for columns an insert may omit.  None stands for "the
# time of the insert", which the caller passes in.
DEFAULTS: dict[str, dict[str, object]] = {
    "bank_user": {"start_date": dt.date(2024, 1, 1)},
    "account": {
        "status": "active",
        "start_date": dt.date(2024, 1, 1),
        "transfer_limit": Decimal("0.00"),
        "withdrawal_limit": Decimal("0.00"),
        "overdrawn_limit": Decimal("0.00"),
        "balance": Decimal("0.00"),
        "stock_value": Decimal("0.00"),
    },
    "bank_card": {
        "deposit_limit": Decimal("0.00"),
        "withdrawal_limit": Decimal("0.00"),
        "payment_limit": Decimal("0.00"),
        "transaction_country_rate": Decimal("1.0000"),
    },
    "stock_market": {"evolution_daily": Decimal("0.0000")},
    "portfolio": {"nb_shares": 0, "total_stock_value": Decimal("0.00")},
    "ledger_txn": {"transaction_date": None},
    "withdrawal": {"rate": Decimal("1.0000"), "transaction_date": None},
    "transfer": {"transaction_date": None},
    "audit_log": {"transaction_date": None},
}

# Declared sizes of text columns, in characters.
TEXT_SIZES: dict[str, dict[str, int]] = {
    "country": {"name": 100, "currency": 10},
    "bank": {"name": 100, "currency": 10},
    "bank_user": {"name": 150, "sex": 1, "email": 255, "phone_number": 20, "address": 255},
    "account": {"status": 20, "iban": 34},
    "bank_card": {"number": 20, "type": 30},
    "stock_market": {"stock_name": 100},
    "portfolio": {"stock_name": 100},
    "transfer": {"reference": 100},
    "audit_log": {"type": 50},
}

# Foreign keys: (table, column, parent table).  ledger_txn.type_id refers to
# the fixed transaction types below.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("bank", "country_id", "country"),
    ("bank_card", "country_id", "country"),
    ("account", "owner", "bank_user"),
    ("transfer", "user_destination_id", "bank_user"),
    ("audit_log", "user_id", "bank_user"),
    ("transfer_request", "initiated_by", "bank_user"),
    ("account", "bank_id", "bank"),
    ("bank_card", "account_id", "account"),
    ("portfolio", "account_id", "account"),
    ("ledger_txn", "account_id", "account"),
    ("transfer_request", "from_account", "account"),
    ("transfer_request", "to_account", "account"),
    ("portfolio", "stock_market_id", "stock_market"),
    ("withdrawal", "transaction_id", "ledger_txn"),
    ("transfer", "transaction_id", "ledger_txn"),
    ("ledger_txn", "type_id", "transaction_type"),
]

# Declared unique keys besides the primary keys.
UNIQUE_KEYS: list[tuple[str, str]] = [
    ("bank_user", "email"),
    ("account", "iban"),
    ("bank_card", "number"),
    ("withdrawal", "transaction_id"),
    ("transfer", "transaction_id"),
    ("transfer", "reference"),
]

# Allowed values of bank_user.sex, compared ignoring case and accents.
SEX_VALUES = ["M", "F", "O"]

# The fixed transaction types: id and name.
TRANSACTION_TYPES: dict[int, str] = {1: "Withdrawal", 2: "Deposit", 3: "Transfer"}
WITHDRAWAL, DEPOSIT, TRANSFER = 1, 2, 3

# Collation used where the source database compared text without regard to
# case or accents; white space stays significant.
CI_AI = "UNICODE_CI_AI"


def key_column(table: str) -> str:
    """The first column of a table, which identifies its rows."""
    return COLUMNS[table][0][0]


def struct(table: str) -> T.StructType:
    """Declared Spark schema of a table."""
    return T.StructType(
        [T.StructField(name, _TYPES[kind], True) for name, kind in COLUMNS[table]]
    )


def required_columns(table: str) -> list[str]:
    nullable = NULLABLE.get(table, set())
    return [name for name, _ in COLUMNS[table] if name not in nullable]


def ddl(table: str) -> str:
    """Declared schema as a DDL string, e.g. ``"id bigint, name string"``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in struct(table).fields)
