"""Building blocks shared by the reports.

Plans aggregate the ledger per account first: the partial (map-side)
aggregate turns even a hot business account into one row per task before
the shuffle, and only then are accounts and owners joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.sources.tables import Bank


def type_name(col: str = "type_id") -> Column:
    """Withdrawal, Deposit or Transfer for type ids 1, 2, 3."""
    c = F.col(col)
    expr = None
    for tid, name in schema.TRANSACTION_TYPES.items():
        expr = F.when(c == tid, F.lit(name)) if expr is None else expr.when(c == tid, F.lit(name))
    return expr


def month_text(col: str | Column) -> Column:
    """Calendar month as text ``yyyy-MM``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def account_owners(b: Bank, require_owner: bool = True) -> DataFrame:
    """``account_id, owner`` for distinct accounts; optionally only known owners."""
    acct = b.accounts("owner").select(F.col("id").alias("account_id"), "owner")
    if require_owner:
        users = b.raw("bank_user").select(F.col("id").alias("owner")).distinct()
        acct = acct.join(users, "owner", "left_semi")
    return acct


def users_named(b: Bank, *cols: str) -> DataFrame:
    return b.users(*cols).withColumnRenamed("id", "user_id")


def rank_desc(value: str) -> Column:
    """``1 + count of rows with a larger value`` over a small frame."""
    return F.rank().over(Window.orderBy(F.col(value).desc()))


def rank_from_histogram(hist: DataFrame, value: str, count: str, out: str) -> DataFrame:
    """Turn ``value, count`` into ``value, out`` where out = 1 + rows with a larger value.

    The histogram has one row per distinct value, far fewer rows than the data.
    """
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return hist.withColumn(out, (F.coalesce(F.sum(count).over(w), F.lit(0)) + 1).cast("bigint"))
