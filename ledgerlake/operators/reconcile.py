"""Reconciliation of the ledger with its detail rows, audit trail and positions.

The bank's rules say each transaction has a type-specific detail row, each
operation an audit row, each card a current country rate and each account a
stock value that follows its positions.  These jobs show where the data
disagrees.  Lookups (countries, quotes) are broadcast when their estimated size
is small, which holds for these fixed tables, and shuffle-joined otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.functions.money import from_hundredths
from ledgerlake.functions.text import normal_type
from ledgerlake.operators.common import type_name
from ledgerlake.operators.sequence import id_bucket, running_aggregate
from ledgerlake.sources.tables import Bank, known_types

W, T = schema.WITHDRAWAL, schema.TRANSFER


def detail_rows(b: Bank) -> DataFrame:
    """Withdrawal and transfer details in one frame, with their kind."""
    w = b.table("withdrawal", "transaction_id", "amount", "rate", "transaction_date").select(
        F.lit("withdrawal").alias("detail_kind"),
        F.col("id").alias("detail_id"),
        "transaction_id",
        "amount",
        "transaction_date",
        "rate",
        F.lit(None).cast("string").alias("reference"),
        F.lit(None).cast("bigint").alias("user_destination_id"),
    )
    t = b.table("transfer", "transaction_id", "amount", "reference", "user_destination_id", "transaction_date").select(
        F.lit("transfer").alias("detail_kind"),
        F.col("id").alias("detail_id"),
        "transaction_id",
        "amount",
        "transaction_date",
        F.lit(None).cast("decimal(10,4)").alias("rate"),
        "reference",
        "user_destination_id",
    )
    return w.unionByName(t)


def transaction_details(b: Bank) -> DataFrame:
    """Each transaction with its detail and a status for missing or disagreeing details."""
    per_txn = detail_rows(b).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("detail_kind") == "withdrawal").alias("has_w"),
        F.max(F.col("detail_kind") == "transfer").alias("has_t"),
        F.max("detail_kind").alias("d_kind"),
        F.max("amount").alias("d_amount"),
        F.max("transaction_date").alias("d_date"),
        F.max("rate").alias("d_rate"),
        F.max("reference").alias("d_reference"),
        F.max("user_destination_id").alias("d_dest"),
    )
    ledger = b.ledger("type_id", "amount", "transaction_date")
    joined = ledger.join(per_txn, ledger.id == per_txn.transaction_id, "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    single = n == 1
    status = (
        F.when((F.col("has_w") & (F.col("type_id") != W)) | (F.col("has_t") & (F.col("type_id") != T)), F.lit("WRONG_KIND"))
        .when(n >= 2, F.lit("MULTIPLE"))
        .when((n == 0) & F.col("type_id").isin(W, T), F.lit("MISSING"))
        .when(single & (F.col("d_amount") != F.col("amount")), F.lit("AMOUNT_MISMATCH"))
        .when(single & (F.col("d_date") != F.col("transaction_date")), F.lit("TIME_MISMATCH"))
        .otherwise(F.lit("OK"))
    )
    return joined.select(
        "id",
        "type_id",
        "amount",
        F.when(single, F.col("d_kind")).alias("detail_kind"),
        F.when(single, F.col("d_rate")).alias("rate"),
        F.when(single, F.col("d_reference")).alias("reference"),
        F.when(single, F.col("d_dest")).alias("user_destination_id"),
        status.alias("status"),
    )


def detail_amount_mismatches(b: Bank) -> DataFrame:
    """Detail rows whose amount or time disagrees with their ledger row."""
    ledger = b.ledger("amount", "transaction_date").select(
        F.col("id").alias("transaction_id"),
        F.col("amount").alias("ledger_amount"),
        F.col("transaction_date").alias("ledger_date"),
    )
    details = detail_rows(b).select(
        "detail_kind",
        "detail_id",
        "transaction_id",
        F.col("amount").alias("detail_amount"),
        F.col("transaction_date").alias("detail_date"),
    )
    return (
        details.join(ledger, "transaction_id")
        .filter((F.col("detail_amount") != F.col("ledger_amount")) | (F.col("detail_date") != F.col("ledger_date")))
        .select(
            "detail_kind", "detail_id", "transaction_id", "ledger_amount", "detail_amount", "ledger_date", "detail_date"
        )
    )


def card_current_rates(b: Bank) -> DataFrame:
    """Each card's rate stored at last use beside its country's current rate."""
    countries = b.table("country", "withdrawal_rate").select(
        F.col("id").alias("country_id"), F.col("withdrawal_rate").alias("current_rate")
    )
    cards = b.table("bank_card", "account_id", "country_id", "transaction_country_rate")
    return cards.join(countries, "country_id", "left").select(
        F.col("id").alias("card_id"),
        "account_id",
        "country_id",
        F.col("transaction_country_rate").alias("stored_rate"),
        "current_rate",
        F.when(F.col("current_rate").isNotNull(), F.col("transaction_country_rate") != F.col("current_rate")).alias(
            "rate_changed"
        ),
    )


def numbered_operations(b: Bank) -> tuple[DataFrame, DataFrame, list[Column]]:
    """Ledger and audit rows, and the condition that pairs them.

    Audit rows carry no transaction id, so within each (type, amount, time)
    group the k-th ledger row by id pairs with the k-th audit row by id; the
    pair then joins on (type, amount, time, k), which is nearly unique.
    """
    acct = b.accounts("owner").select(F.col("id").alias("account_id"), F.col("owner").alias("owner_id"))
    ledger = (
        b.ledger()
        .filter(known_types())
        .join(acct, "account_id")
        .select(F.col("id").alias("transaction_id"), F.upper(type_name()).alias("type"), "amount", "transaction_date", "owner_id")
    )
    audit = b.table("audit_log", "user_id", "type", "amount", "transaction_date").select(
        F.col("id").alias("audit_id"),
        normal_type("type").alias("type"),
        "amount",
        "transaction_date",
        F.col("user_id").alias("initiator_id"),
    )
    keys = ["type", "amount", "transaction_date"]
    ledger = _rank_within(ledger, keys, "transaction_id")
    audit = _rank_within(audit, keys, "audit_id")
    return ledger, audit, [ledger[c] == audit[c] for c in keys + ["k"]]


def audit_reconciliation(b: Bank) -> DataFrame:
    """Pair ledger rows with audit rows on type, amount and time; report the rest."""
    ledger, audit, paired = numbered_operations(b)
    joined = ledger.join(audit, paired, "full_outer")
    matched = F.col("transaction_id").isNotNull() & F.col("audit_id").isNotNull()
    return joined.select(
        "transaction_id",
        "audit_id",
        F.when(matched, F.lit("MATCHED"))
        .when(F.col("audit_id").isNull(), F.lit("NO_AUDIT"))
        .otherwise(F.lit("NO_LEDGER"))
        .alias("status"),
        "owner_id",
        "initiator_id",
        F.when(matched, F.col("initiator_id") == F.col("owner_id")).alias("initiator_is_owner"),
    )


def third_party_initiators(b: Bank) -> DataFrame:
    """Who initiated operations on accounts of others: how many, for how many clients and how much money."""
    ledger, audit, paired = numbered_operations(b)
    found = (
        ledger.join(audit, paired)
        .filter(F.col("initiator_id") != F.col("owner_id"))
        .groupBy("initiator_id")
        .agg(
            F.count(F.lit(1)).alias("operations"),
            F.count_distinct("owner_id").alias("clients"),
            F.sum(ledger["amount"]).cast("decimal(25,2)").alias("total_amount"),
            F.min(ledger["transaction_date"]).alias("first_date"),
            F.max(ledger["transaction_date"]).alias("last_date"),
        )
    )
    names = b.users("name").withColumnRenamed("id", "initiator_id")
    return found.join(names, "initiator_id", "left").select(
        "initiator_id", "name", "operations", "clients", "total_amount", "first_date", "last_date"
    )


def _rank_within(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``k``: 1, 2, ... within each group of equal ``keys``, in ``order``.

    A running count over ranges of ids, so even a group holding a large share of
    all rows (many identical operations in one second) is numbered by many tasks.
    """
    counted = df.withColumn("_one", F.lit(1).cast("bigint"))
    return running_aggregate(counted, [order], "_one", "k", id_bucket(order), keys).drop("_one")


def _quotes(b: Bank) -> DataFrame:
    return b.table("stock_market", "stock_name", "unit_value").select(
        F.col("id").alias("stock_market_id"),
        F.col("stock_name").alias("q_name"),
        F.col("unit_value").alias("q_price"),
    )


def _position_values(b: Bank) -> DataFrame:
    """Positions on known stocks with their value at the current quote, in cents."""
    pos = b.table("portfolio", "account_id", "stock_market_id", "nb_shares")
    return pos.join(_quotes(b), "stock_market_id").withColumn(
        "value", F.round(F.col("nb_shares") * F.col("q_price"), 2).cast("decimal(25,2)")
    )


def account_market_values(b: Bank) -> DataFrame:
    """``account_id, positions, market_value`` from positions at current quotes."""
    return _position_values(b).groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("positions"),
        F.sum("value").cast("decimal(25,2)").alias("market_value"),
    )


def portfolio_valuation(b: Bank) -> DataFrame:
    """Each account's positions valued at current quotes against its stored stock value."""
    acct = b.accounts("stock_value").select(F.col("id").alias("account_id"), F.col("stock_value").alias("stored_stock_value"))
    vals = acct.join(account_market_values(b), "account_id", "left").select(
        "account_id",
        "stored_stock_value",
        F.coalesce(F.col("positions"), F.lit(0)).cast("bigint").alias("positions"),
        F.coalesce(F.col("market_value"), F.lit(Decimal("0.00"))).cast("decimal(25,2)").alias("market_value"),
    )
    return vals.withColumn(
        "difference", (F.col("stored_stock_value") - F.col("market_value")).cast("decimal(26,2)")
    ).withColumn("matches", F.col("difference") == 0)


def refreshed_stock_values(b: Bank) -> DataFrame:
    """``id, old_stock_value, new_stock_value`` from positions at current quotes."""
    return portfolio_valuation(b).select(
        F.col("account_id").alias("id"),
        F.col("stored_stock_value").alias("old_stock_value"),
        F.col("market_value").alias("new_stock_value"),
    )


def refreshed_portfolio(b: Bank) -> DataFrame:
    """Positions with name and price copied from the current quote and the total recomputed."""
    pos = b.table("portfolio", "account_id", "stock_market_id", "stock_name", "unit_value", "nb_shares", "total_stock_value")
    joined = pos.join(_quotes(b), "stock_market_id")
    total = F.round(F.col("nb_shares") * F.col("q_price"), 2).cast("decimal(25,2)")
    return joined.select(
        "id",
        "account_id",
        "stock_market_id",
        F.col("q_name").alias("stock_name"),
        F.col("q_price").alias("unit_value"),
        "nb_shares",
        total.alias("total_stock_value"),
        (
            (F.col("stock_name") != F.col("q_name"))
            | (F.col("unit_value") != F.col("q_price"))
            | (F.col("total_stock_value") != total)
        ).alias("changed"),
    )


def transfer_detail_recipient_mismatch(b: Bank) -> DataFrame:
    """Transfer details whose recipient is no known client, or the sender.

    An account that doesn't exist has no sender, so only its recipient can be wrong.
    """
    details = b.table("transfer", "transaction_id", "amount", "user_destination_id").select(
        F.col("id").alias("transfer_id"),
        "transaction_id",
        F.col("amount").alias("detail_amount"),
        F.col("user_destination_id").alias("recipient_id"),
    )
    ledger = b.ledger("account_id", "type_id", "amount").filter(F.col("type_id") == T).select(
        F.col("id").alias("transaction_id"), "account_id", F.col("amount").alias("ledger_amount")
    )
    senders = b.accounts("owner").select(F.col("id").alias("account_id"), F.col("owner").alias("sender_id"))
    clients = b.raw("bank_user").select(F.col("id").alias("recipient_id"), F.lit(True).alias("known")).distinct()
    joined = details.join(ledger, "transaction_id").join(senders, "account_id", "left").join(clients, "recipient_id", "left")
    reason = F.when(F.col("known").isNull(), F.lit("UNKNOWN_RECIPIENT")).when(
        F.col("recipient_id") == F.col("sender_id"), F.lit("SELF")
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "transfer_id", "transaction_id", "sender_id", "recipient_id", "ledger_amount", "detail_amount", "reason"
    )


def cards_over_limit(b: Bank) -> DataFrame:
    """Every card of a known account, and which of its limits exceed the account's.

    The account's transfer limit bounds deposits and payments, for which it has
    no limit of its own.
    """
    cards = b.table("bank_card", "account_id", "type", "deposit_limit", "withdrawal_limit", "payment_limit")
    limits = b.accounts("withdrawal_limit", "transfer_limit").select(
        F.col("id").alias("account_id"),
        F.col("withdrawal_limit").alias("most_withdrawn"),
        F.col("transfer_limit").alias("most_moved"),
    )
    return cards.join(limits, "account_id").select(
        F.col("id").alias("card_id"),
        "account_id",
        normal_type("type").alias("card_type"),
        (F.col("deposit_limit") > F.col("most_moved")).alias("deposit"),
        (F.col("withdrawal_limit") > F.col("most_withdrawn")).alias("withdrawal"),
        (F.col("payment_limit") > F.col("most_moved")).alias("payment"),
    )


def card_limit_counts(cards: DataFrame) -> DataFrame:
    """Per card type, how many cards exceed each limit and any limit."""
    over = {k: F.count_if(F.coalesce(F.col(k), F.lit(False))).alias(f"{k}_over") for k in ("deposit", "withdrawal", "payment")}
    any_over = F.count_if(F.coalesce(F.greatest("deposit", "withdrawal", "payment"), F.lit(False)))
    return cards.groupBy("card_type").agg(F.count(F.lit(1)).alias("cards"), *over.values(), any_over.alias("cards_over"))


def portfolio_daily_revaluation(b: Bank) -> DataFrame:
    """Each account's positions at current quotes and after their stocks' daily change, a percentage."""
    quotes = b.table("stock_market", "unit_value", "evolution_daily").withColumnRenamed("id", "stock_market_id")
    accounts = b.raw("account").select(F.col("id").alias("account_id"))
    positions = b.table("portfolio", "account_id", "stock_market_id", "nb_shares").join(accounts, "account_id", "left_semi")
    # Shares times price times (100 + change) is the new value in cents, exactly.
    after = F.col("nb_shares") * (F.col("unit_value") * (F.col("evolution_daily") + F.lit(Decimal(100))))
    valued = positions.join(quotes, "stock_market_id").select(
        "account_id",
        F.round(F.col("nb_shares") * F.col("unit_value"), 2).alias("now"),
        from_hundredths(F.round(after, 0)).alias("after"),
    )
    totals = valued.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("now").cast("decimal(25,2)").alias("current_value"),
        F.sum("after").cast("decimal(25,2)").alias("revalued_value"),
    )
    return totals.withColumn("value_change", (F.col("revalued_value") - F.col("current_value")).cast("decimal(26,2)"))
