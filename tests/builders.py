"""Small hand-written tables for tests, typed with the declared schema."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake import schema
from ledgerlake.sources.tables import Bank

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, table: str, rows: list[dict]):
    cols = [c for c, _ in schema.COLUMNS[table]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema.struct(table))


def user(i, name=None, email=None, **kw):
    return {"id": i, "name": name or f"client {i}", "email": email or f"c{i}@bank.test",
            "start_date": dt.date(2024, 1, 1), **kw}


def account(i, owner, balance=0, stock_value=0, **kw):
    base = {"id": i, "owner": owner, "bank_id": 1, "status": "active", "start_date": dt.date(2024, 1, 1),
            "iban": f"XX{i:020d}", "transfer_limit": money(0), "withdrawal_limit": money(0),
            "overdrawn_limit": money(0), "balance": money(balance), "stock_value": money(stock_value)}
    for k, v in kw.items():
        base[k] = money(v) if isinstance(v, (int, float)) and k not in ("bank_id",) else v
    return base


def txn(i, account_id, type_id, amount, when=None):
    return {"id": i, "account_id": account_id, "type_id": type_id, "amount": money(amount),
            "transaction_date": when or T0 + dt.timedelta(minutes=i)}


def request(i, src, dst, amount, by=1, when=None):
    return {"request_id": i, "from_account": src, "to_account": dst, "amount": money(amount),
            "initiated_by": by, "requested_at": when or T0 + dt.timedelta(minutes=i)}


def bank(spark, **tables) -> Bank:
    """A bundle with the given tables (lists of dicts) and every other table empty."""
    frames = {t: frame(spark, t, tables.get(t, [])) for t in schema.TABLES}
    return Bank.from_frames(spark, **frames)
