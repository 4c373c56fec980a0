"""Closing the banking day: transfers, positions and accounts in one step.

Everything a close writes becomes visible at once.  A version of the output folder
holds the new account and position tables, the ledger and audit rows that the close
added, the requests it refused, and the balance sheet.  A close that stops half way
leaves the last version in place, and running it again starts afresh from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import ledger, reconcile
from ledgerlake.plans import posting
from ledgerlake.sources import writers
from ledgerlake.sources.tables import Bank

#: Tables of which a version holds only the rows that its close added.
ADDED = ("ledger_txn", "audit_log", "quarantine")


def opening(b: Bank, out_dir: str) -> Bank:
    """``b`` as the last close in ``out_dir`` left it, without the requests that are dealt with."""
    spark = b.spark
    if writers.current_version(spark, out_dir) is None:
        return b
    tables = {t: writers.read_together(spark, out_dir, t) for t in ("account", "portfolio")}
    added = {t: writers.read_all_together(spark, out_dir, t) for t in ADDED}
    for table in ("ledger_txn", "audit_log"):
        rows = b.raw(table)
        tables[table] = rows.unionByName(added[table].select(*rows.columns))
    done = added["ledger_txn"].select("request_id").unionByName(added["quarantine"].select("request_id"))
    tables["transfer_request"] = posting.without_requests(b.raw("transfer_request"), done)
    return b.with_tables(**tables)


def repriced_positions(b: Bank) -> DataFrame:
    """All positions at current quotes; those on stocks without a quote stay as they are."""
    stored = b.table("portfolio", *b.raw("portfolio").columns)
    quoted = reconcile.refreshed_portfolio(b).select(*[F.col(f.name).cast(f.dataType) for f in stored.schema])
    return quoted.unionByName(stored.join(quoted, "id", "left_anti").select(*stored.columns))


def closed_accounts(b: Bank, approved: DataFrame) -> DataFrame:
    """The account table after the transfers, with stock values at current quotes; ``opened`` is the old balance."""
    accounts = b.table("account", *b.raw("account").columns)
    net = ledger.request_deltas(approved).groupBy("id").agg(F.sum("delta").alias("_net"))
    worth = reconcile.account_market_values(b).select(F.col("account_id").alias("id"), F.col("market_value").alias("_worth"))
    new = {
        "balance": F.col("balance") + F.coalesce("_net", F.lit(0)),
        "stock_value": F.coalesce("_worth", F.lit(0)),
    }
    columns = [new[c].cast("decimal(15,2)").alias(c) if c in new else F.col(c) for c in accounts.columns]
    return accounts.join(net, "id", "left").join(worth, "id", "left").select(*columns, F.col("balance").alias("opened"))


def balance_sheet(accounts: DataFrame) -> DataFrame:
    """One row per bank: accounts, balances before and after, stock value and overdrawn accounts."""
    money = [
        F.sum(c).cast("decimal(25,2)").alias(name)
        for c, name in (("opened", "opening_balance"), ("balance", "closing_balance"), ("stock_value", "stock_value"))
    ]
    overdrawn = F.count_if(F.col("balance") < 0).alias("overdrawn_accounts")
    return accounts.groupBy("bank_id").agg(F.count(F.lit(1)).alias("accounts"), *money, overdrawn)


def end_of_day_close(b: Bank, out_dir: str, day: str = "today") -> DataFrame:
    """Close ``day`` and return its balance sheet.  A day that is closed already is only read."""
    spark = b.spark
    if not writers.has_commit_tagged(spark, out_dir, day):
        b = opening(b, out_dir)
        approved, quarantined = posting.decided_requests(b)
        accounts = closed_accounts(b, approved).checkpoint()
        frames = {
            "quarantine": quarantined,
            "ledger_txn": ledger.new_ledger_rows(b, approved),
            "audit_log": ledger.new_audit_rows(b, approved),
            "portfolio": repriced_positions(b),
            "account": accounts.drop("opened"),
            "balance_sheet": balance_sheet(accounts),
        }
        writers.commit_together(frames, out_dir, tag=day)
    return writers.read_together(spark, out_dir, "balance_sheet", writers.tagged_version(spark, out_dir, day))
