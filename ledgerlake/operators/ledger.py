"""Posting transfer requests: balance updates, new ledger and audit rows.

A batch of ``transfer_request`` rows is posted set-wise: retries (rows with
the same ``request_id``) count once, requests naming an unknown account or
initiator are refused, and each valid request debits its source, credits its
destination and adds one type-3 ledger row and one audit row.  Everything is
deterministic (``requested_at`` stands for the posting time and new ids follow
request order), so a rerun produces the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.operators import approval
from ledgerlake.operators.sequence import number_after
from ledgerlake.sources.tables import Bank

REQUEST_ORDER = ["requested_at", "request_id"]


def distinct_requests(b: Bank) -> DataFrame:
    return b.table("transfer_request", "from_account", "to_account", "amount", "initiated_by", "requested_at")


def key_ids(b: Bank, table: str, alias: str) -> DataFrame:
    return b.raw(table).select(F.col(schema.key_column(table)).alias(alias)).distinct()


def request_reasons(b: Bank) -> DataFrame:
    """Distinct requests with a flag per refusal reason."""
    req = distinct_requests(b)
    accounts = key_ids(b, "account", "aid")
    users = key_ids(b, "bank_user", "uid")
    flagged = (
        req.join(accounts.withColumn("from_ok", F.lit(True)), req.from_account == F.col("aid"), "left")
        .drop("aid")
    )
    flagged = flagged.join(accounts.withColumn("to_ok", F.lit(True)), flagged.to_account == F.col("aid"), "left").drop("aid")
    flagged = flagged.join(users.withColumn("by_ok", F.lit(True)), flagged.initiated_by == F.col("uid"), "left").drop("uid")
    return flagged.select(
        *req.columns,
        F.col("from_ok").isNull().alias("unknown_from"),
        F.col("to_ok").isNull().alias("unknown_to"),
        F.col("by_ok").isNull().alias("unknown_initiator"),
    )


def valid_requests(b: Bank) -> DataFrame:
    """Distinct requests whose accounts and initiator exist."""
    req = distinct_requests(b)
    accounts = key_ids(b, "account", "aid")
    users = key_ids(b, "bank_user", "uid")
    return (
        req.join(accounts, req.from_account == accounts.aid, "left_semi")
        .join(accounts, F.col("to_account") == accounts.aid, "left_semi")
        .join(users, F.col("initiated_by") == users.uid, "left_semi")
    )


def transfer_request_quarantine(b: Bank) -> DataFrame:
    """Requests a posting run must refuse, one row per request and reason."""
    reasons = F.filter(
        F.array(
            F.when(F.col("unknown_from"), F.lit("UNKNOWN_FROM_ACCOUNT")),
            F.when(F.col("unknown_to"), F.lit("UNKNOWN_TO_ACCOUNT")),
            F.when(F.col("unknown_initiator"), F.lit("UNKNOWN_INITIATOR")),
        ),
        lambda x: x.isNotNull(),
    )
    return request_reasons(b).select("request_id", F.explode(reasons).alias("reason"), "requested_at")


def request_deltas(requests: DataFrame) -> DataFrame:
    """Two signed legs per request: ``id, delta`` (-amount on the source, +amount on the destination)."""
    legs = F.array(
        F.struct(F.col("from_account").alias("id"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("to_account").alias("id"), F.col("amount").alias("delta")),
    )
    return requests.select(F.explode(legs).alias("leg")).select("leg.id", "leg.delta")


def apply_balance_deltas(accounts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add signed amounts to balances; accounts without a delta keep theirs.

    Deltas are summed per account first (one shuffle of one row per account
    and task), then joined; deltas on unknown ids match nothing.
    """
    net = deltas.groupBy("id").agg(F.sum("delta").alias("_net"))
    return accounts.join(net, "id", "left").select(
        "id",
        (F.col("balance") + F.coalesce(F.col("_net"), F.lit(Decimal("0.00")))).cast("decimal(25,2)").alias("balance"),
    )


def stand_in_balance_update(b: Bank) -> DataFrame:
    """Every distinct request's legs applied to the stored balances."""
    return apply_balance_deltas(b.accounts("balance"), request_deltas(distinct_requests(b)))


def preview_balance_changes(b: Bank) -> DataFrame:
    """Dry run: each affected account's balance and the balance it would have."""
    deltas = request_deltas(valid_requests(b))
    net = deltas.groupBy("id").agg(F.sum("delta").alias("_net"))
    return b.accounts("balance").join(net, "id").select(
        "id", "balance", (F.col("balance") + F.col("_net")).cast("decimal(25,2)").alias("tentative_balance")
    )


def posted_balances(b: Bank, requests: DataFrame) -> DataFrame:
    """``account_id, old_balance, new_balance`` for accounts named by the requests."""
    net = request_deltas(requests).groupBy("id").agg(F.sum("delta").alias("_net"))
    return b.accounts("balance").join(net, "id").select(
        F.col("id").alias("account_id"),
        F.col("balance").alias("old_balance"),
        (F.col("balance") + F.col("_net")).cast("decimal(25,2)").alias("new_balance"),
    )


def _request_order():
    return [F.col(c) for c in REQUEST_ORDER]


def assign_sequential_ids(b: Bank, requests: DataFrame | None = None) -> DataFrame:
    """``request_id, new_id``: new ledger ids after the highest one, in request order."""
    req = valid_requests(b) if requests is None else requests
    start = b.raw("ledger_txn").agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return number_after(req, _request_order(), start, "new_id").select("request_id", "new_id")


def new_ledger_rows(b: Bank, requests: DataFrame, highest: int | None = None, order: Sequence[str] = REQUEST_ORDER) -> DataFrame:
    """One row per request, numbered in ``order`` after ``highest``, by default the highest id in the table."""
    start = b.raw("ledger_txn").agg(F.coalesce(F.max("id"), F.lit(0))).scalar() if highest is None else highest
    return number_after(requests, [F.col(c) for c in order], start, "id").select(
        "id",
        F.col("from_account").alias("account_id"),
        F.lit(schema.TRANSFER).cast("bigint").alias("type_id"),
        "amount",
        F.col("requested_at").alias("transaction_date"),
        "request_id",
    )


def new_audit_rows(b: Bank, requests: DataFrame, highest: int | None = None, order: Sequence[str] = REQUEST_ORDER) -> DataFrame:
    """One row per request, numbered in ``order`` after ``highest``, by default the highest id in the table."""
    start = b.raw("audit_log").agg(F.coalesce(F.max("id"), F.lit(0))).scalar() if highest is None else highest
    return number_after(requests, [F.col(c) for c in order], start, "id").select(
        "id",
        F.col("initiated_by").alias("user_id"),
        F.lit("TRANSFER").alias("type"),
        "amount",
        F.col("requested_at").alias("transaction_date"),
        "request_id",
    )


def append_audit_log(b: Bank) -> DataFrame:
    """One audit row per valid transfer request, numbered after the existing log."""
    return new_audit_rows(b, valid_requests(b)).drop("request_id")


def _cents_to_money(c: str, precision: int = 25):
    return (F.col(c).cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")


def overdraft_breaches(b: Bank) -> DataFrame:
    """Requests whose debit, with every valid request applied in order, overdraws the source."""
    requests = approval.number_requests(valid_requests(b), REQUEST_ORDER)
    run = approval.running_balances(requests, b.accounts("balance", "overdrawn_limit"))
    breaches = run.filter((F.col("from_account") != F.col("to_account")) & (F.col("after_c") < -F.col("limit_c")))
    first = breaches.agg(F.min("seq")).scalar()
    return breaches.select(
        "request_id",
        F.col("from_account").alias("account_id"),
        _cents_to_money("after_c").alias("balance_after"),
        (F.col("limit_c").cast("decimal(38,0)") / 100).cast("decimal(15,2)").alias("overdrawn_limit"),
        (F.col("seq") == first).alias("first"),
    )


def serial_transfer_approval(b: Bank) -> DataFrame:
    """Approve or refuse requests one at a time in order, keeping every source above its overdraft limit."""
    accounts = b.accounts("balance", "overdrawn_limit")
    decided = approval.decide(approval.number_requests(valid_requests(b), REQUEST_ORDER), accounts)
    run = approval.running_balances(decided, accounts, F.col("approved"))
    return run.select("request_id", "approved", _cents_to_money("after_c").alias("balance_after"))
