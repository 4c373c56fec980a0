"""Client, account and volume reports over the ledger.

Every report counts an identical repeated row once, keeps money in exact
decimals, and rounds half up.  Top-n reports take the n rows first and rank
only those: a rank depends only on better rows, and every better row is also
in the top n, so the rank is exact without sorting all clients in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.functions.money import dec, idiv, mean_half_up, money_text, pct_change_half_up
from ledgerlake.functions.text import strip_ws
from ledgerlake.operators.common import (
    account_owners,
    month_text,
    rank_desc,
    rank_from_histogram,
    type_name,
    users_named,
)
from ledgerlake.sources.tables import Bank, known_types

W, D, T = schema.WITHDRAWAL, schema.DEPOSIT, schema.TRANSFER


def _sum_if(type_id: int, col: str = "amount"):
    return F.sum(F.when(F.col("type_id") == type_id, F.col(col)).otherwise(F.lit(Decimal("0.00"))))


def transactions_with_owner(b: Bank, type_id: int = W) -> DataFrame:
    """All transactions of one type (withdrawals by default) with the owner's name."""
    ledger = b.ledger().filter(F.col("type_id") == type_id)
    acct = b.accounts("owner").select(F.col("id").alias("account_id"), "owner")
    users = b.users("name").select(F.col("id").alias("owner"), "name")
    return (
        ledger.join(acct, "account_id")
        .join(users, "owner")
        .select("id", "account_id", "type_id", "amount", "transaction_date", "name")
    )


def _per_client(b: Bank, ledger: DataFrame, aggs: list) -> DataFrame:
    """Aggregate ledger rows per account, then per owning client."""
    per_account = ledger.groupBy("account_id").agg(*aggs)
    owners = account_owners(b).withColumnRenamed("owner", "user_id")
    return per_account.join(owners, "account_id")


def top_clients_by_volume(b: Bank, n: int = 10) -> DataFrame:
    """Clients ranked by the total amount of all their transactions; the top n."""
    per_client = (
        _per_client(b, b.ledger("account_id", "amount"), [F.count(F.lit(1)).alias("c"), F.sum("amount").alias("s")])
        .groupBy("user_id")
        .agg(F.sum("c").alias("txn_count"), F.sum("s").cast("decimal(25,2)").alias("total_amount"))
    )
    ranked = (
        per_client.join(users_named(b, "name", "email"), "user_id")
        .orderBy(F.col("total_amount").desc(), F.col("user_id"))
        .limit(n)
    )
    return ranked.select(
        "user_id",
        "name",
        "email",
        F.col("txn_count").cast("bigint").alias("txn_count"),
        "total_amount",
        mean_half_up(F.col("total_amount"), F.col("txn_count")).alias("avg_amount"),
        rank_desc("total_amount").cast("int").alias("volume_rank"),
    ).orderBy(F.col("total_amount").desc(), F.col("user_id"))


def top_depositors(b: Bank, n: int = 10) -> DataFrame:
    """The n clients who deposited the most, with count, total and largest deposit."""
    deposits = b.ledger("account_id", "type_id", "amount").filter(F.col("type_id") == D)
    per_client = (
        _per_client(
            b,
            deposits,
            [F.count(F.lit(1)).alias("c"), F.sum("amount").alias("s"), F.max("amount").alias("m")],
        )
        .groupBy("user_id")
        .agg(
            F.sum("c").cast("bigint").alias("deposit_count"),
            F.sum("s").cast("decimal(25,2)").alias("total_deposited"),
            F.max("m").alias("largest_deposit"),
        )
    )
    return (
        per_client.join(users_named(b, "name", "email"), "user_id")
        .orderBy(F.col("total_deposited").desc(), F.col("user_id"))
        .limit(n)
        .select("user_id", "name", "email", "deposit_count", "total_deposited", "largest_deposit")
    )


def monthly_deposit_trend(b: Bank) -> DataFrame:
    """Monthly deposit statistics with the change against the previous month with deposits."""
    deposits = b.ledger("account_id", "type_id", "amount", "transaction_date").filter(F.col("type_id") == D)
    per_account_month = deposits.groupBy(month_text("transaction_date").alias("month"), "account_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("amount").alias("s"),
        F.min("amount").alias("lo"),
        F.max("amount").alias("hi"),
    )
    owners = account_owners(b, require_owner=False)
    monthly = (
        per_account_month.join(owners, "account_id")
        .groupBy("month")
        .agg(
            F.sum("c").cast("bigint").alias("deposit_count"),
            F.sum("s").cast("decimal(25,2)").alias("total_volume"),
            F.min("lo").alias("min_amount"),
            F.max("hi").alias("max_amount"),
            F.count_distinct("owner").cast("bigint").alias("active_clients"),
        )
    )
    # One row per calendar month: an unpartitioned window over a few rows.
    prev = F.lag("total_volume").over(Window.orderBy("month"))
    return (
        monthly.withColumn("previous_volume", prev)
        .select(
            "month",
            "deposit_count",
            "total_volume",
            mean_half_up(F.col("total_volume"), F.col("deposit_count")).alias("avg_amount"),
            "min_amount",
            "max_amount",
            "active_clients",
            "previous_volume",
            pct_change_half_up(F.col("total_volume"), F.col("previous_volume")).alias("change_pct"),
        )
        .orderBy(F.col("month").desc())
    )


def account_txn_counts(b: Bank, accounts: DataFrame) -> DataFrame:
    """``account_id, txn_count`` for the given accounts; 0 for idle ones."""
    counts = b.ledger("account_id").groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count"))
    return accounts.join(counts, "account_id", "left").withColumn(
        "txn_count", F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint")
    )


def account_activity_histogram(b: Bank) -> DataFrame:
    """How many accounts have each transaction count, idle accounts included."""
    accounts = b.raw("account").select(F.col("id").alias("account_id")).distinct()
    counts = account_txn_counts(b, accounts)
    hist = counts.groupBy("txn_count").agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))
    return rank_from_histogram(hist, "txn_count", "accounts", "activity_rank")


def account_ranking(b: Bank, n: int = 10) -> DataFrame:
    """The n richest accounts with wealth and activity ranks over all accounts."""
    acct = b.accounts("owner", "iban", "balance", "stock_value").withColumnRenamed("id", "account_id")
    users = users_named(b, "name").withColumnRenamed("user_id", "owner").withColumnRenamed("name", "owner_name")
    candidates = acct.join(users, "owner")
    with_counts = account_txn_counts(b, candidates).withColumn(
        "total_wealth", (F.col("balance") + F.col("stock_value")).cast("decimal(16,2)")
    )
    hist = with_counts.groupBy("txn_count").agg(F.count(F.lit(1)).alias("accounts"))
    activity = rank_from_histogram(hist, "txn_count", "accounts", "activity_rank").select("txn_count", "activity_rank")
    top = with_counts.orderBy(F.col("total_wealth").desc(), F.col("account_id")).limit(n)
    return (
        F.broadcast(top.withColumn("wealth_rank", rank_desc("total_wealth").cast("int")))
        .join(activity, "txn_count")
        .select(
            "account_id",
            "owner_name",
            "iban",
            "balance",
            "stock_value",
            "total_wealth",
            "txn_count",
            "wealth_rank",
            F.col("activity_rank").cast("int").alias("activity_rank"),
        )
        .orderBy(F.col("total_wealth").desc(), F.col("account_id"))
    )


def kpi_dashboard(b: Bank, threshold=5000) -> DataFrame:
    """Nine global indicators as text rows: counts, volumes and high amounts."""
    limit = dec(threshold)
    ledger = b.ledger("type_id", "amount").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_volume"),
        F.coalesce(_sum_if(D), F.lit(Decimal("0.00"))).alias("total_deposits"),
        F.coalesce(_sum_if(W), F.lit(Decimal("0.00"))).alias("total_withdrawals"),
        F.coalesce(_sum_if(T), F.lit(Decimal("0.00"))).alias("total_transfers"),
        F.count(F.when(F.col("amount") > limit, 1)).alias("high_amount_count"),
    )
    users = b.raw("bank_user").agg(F.count_distinct("id").alias("user_count"))
    accounts = b.raw("account").agg(F.count_distinct("id").alias("account_count"))
    counts = [
        users.select(F.lit("user_count").alias("indicator"), F.col("user_count").cast("string").alias("value")),
        accounts.select(F.lit("account_count").alias("indicator"), F.col("account_count").cast("string").alias("value")),
    ]
    rows = ledger.select(
        F.stack(
            F.lit(7),
            F.lit("transaction_count"), F.col("transaction_count").cast("string"),
            F.lit("total_volume"), money_text(F.col("total_volume")),
            F.lit("average_amount"), money_text(mean_half_up(F.col("total_volume"), F.col("transaction_count"))),
            F.lit("total_deposits"), money_text(F.col("total_deposits")),
            F.lit("total_withdrawals"), money_text(F.col("total_withdrawals")),
            F.lit("total_transfers"), money_text(F.col("total_transfers")),
            F.lit("high_amount_count"), F.col("high_amount_count").cast("string"),
        ).alias("indicator", "value")
    )
    return counts[0].unionByName(counts[1]).unionByName(rows)


def account_balances(b: Bank, ids=(1, 3)) -> DataFrame:
    """IBAN and balance of the listed accounts, as stored."""
    return b.accounts("iban", "balance").filter(F.col("id").isin(*ids)).select("id", "iban", "balance")


def account_balances_of(b: Bank, ids: DataFrame) -> DataFrame:
    """IBAN and balance of the accounts in a DataFrame of ``id``s (semi-join)."""
    return b.accounts("iban", "balance").join(ids.select("id").distinct(), "id", "left_semi").select(
        "id", "iban", "balance"
    )


def monthly_kpi_history(b: Bank, threshold=5000) -> DataFrame:
    """The dashboard's volume indicators per calendar month."""
    limit = dec(threshold)
    zero = F.lit(Decimal("0.00"))
    return (
        b.ledger()
        .groupBy(month_text("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("txn_count"),
            F.sum("amount").cast("decimal(25,2)").alias("total_volume"),
            F.coalesce(_sum_if(D), zero).cast("decimal(25,2)").alias("total_deposits"),
            F.coalesce(_sum_if(W), zero).cast("decimal(25,2)").alias("total_withdrawals"),
            F.coalesce(_sum_if(T), zero).cast("decimal(25,2)").alias("total_transfers"),
            F.count(F.when(F.col("amount") > limit, 1)).cast("bigint").alias("high_amount_count"),
            F.count_distinct("account_id").cast("bigint").alias("active_accounts"),
        )
        .orderBy("month")
    )


def client_monthly_summary(b: Bank) -> DataFrame:
    """Count and volume per client, calendar month and transaction type."""
    per_account = (
        b.ledger()
        .filter(known_types())
        .groupBy(
            "account_id",
            F.year("transaction_date").alias("year"),
            F.month("transaction_date").alias("month"),
            "type_id",
        )
        .agg(F.count(F.lit(1)).alias("c"), F.sum("amount").alias("s"))
    )
    owners = account_owners(b).withColumnRenamed("owner", "user_id")
    return (
        per_account.join(owners, "account_id")
        .groupBy("user_id", "year", "month", "type_id")
        .agg(F.sum("c").cast("bigint").alias("txn_count"), F.sum("s").cast("decimal(25,2)").alias("total_volume"))
        .select(
            "user_id",
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            type_name().alias("transaction_type"),
            "txn_count",
            "total_volume",
        )
    )


def daily_volume_by_type(b: Bank) -> DataFrame:
    """Daily counts, volumes and extremes per type id, every ledger row included."""
    return (
        b.ledger()
        .groupBy(F.to_date("transaction_date").alias("day"), "type_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("txn_count"),
            F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.count_distinct("account_id").cast("bigint").alias("active_accounts"),
        )
    )


def net_flow_by_client(b: Bank) -> DataFrame:
    """Deposits in, withdrawals and transfers out, per client over all accounts."""
    zero = F.lit(Decimal("0.00"))
    ledger = b.ledger("account_id", "type_id", "amount").filter(known_types())
    per_client = (
        _per_client(b, ledger, [_sum_if(D).alias("d"), _sum_if(W).alias("w"), _sum_if(T).alias("t")])
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum("d"), zero).cast("decimal(25,2)").alias("deposits_total"),
            F.coalesce(F.sum("w"), zero).cast("decimal(25,2)").alias("withdrawals_total"),
            F.coalesce(F.sum("t"), zero).cast("decimal(25,2)").alias("transfers_out_total"),
        )
    )
    return per_client.withColumn(
        "net_flow",
        (F.col("deposits_total") - F.col("withdrawals_total") - F.col("transfers_out_total")).cast("decimal(27,2)"),
    )


def volume_by_bank_currency(b: Bank) -> DataFrame:
    """Monthly volume per bank currency and type, amounts added as stored."""
    per_account = (
        b.ledger()
        .filter(known_types())
        .groupBy("account_id", month_text("transaction_date").alias("month"), "type_id")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("amount").alias("s"))
    )
    acct = b.accounts("bank_id").select(F.col("id").alias("account_id"), "bank_id")
    banks = b.table("bank", "currency").select(F.col("id").alias("bank_id"), F.upper(strip_ws("currency")).alias("currency"))
    return (
        per_account.join(acct, "account_id")
        .join(banks, "bank_id")
        .groupBy("currency", "month", "type_id")
        .agg(
            F.sum("c").cast("bigint").alias("txn_count"),
            F.sum("s").cast("decimal(25,2)").alias("total_amount"),
            F.count_distinct("account_id").cast("bigint").alias("accounts"),
        )
    )


def client_360_profile(b: Bank) -> DataFrame:
    """One row per client: accounts, balances, cards, positions and activity."""
    acct = b.accounts("owner", "balance", "stock_value").withColumnRenamed("id", "account_id")
    cards = b.table("bank_card", "account_id").groupBy("account_id").agg(F.count(F.lit(1)).alias("cards"))
    positions = b.table("portfolio", "account_id").groupBy("account_id").agg(F.count(F.lit(1)).alias("positions"))
    activity = (
        b.ledger("account_id", "amount", "transaction_date")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.min("transaction_date").alias("first_txn"),
            F.max("transaction_date").alias("last_txn"),
        )
    )
    per_owner = (
        acct.join(cards, "account_id", "left")
        .join(positions, "account_id", "left")
        .join(activity, "account_id", "left")
        .groupBy(F.col("owner").alias("user_id"))
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.sum("balance").cast("decimal(25,2)").alias("total_balance"),
            F.sum("stock_value").cast("decimal(25,2)").alias("total_stock_value"),
            F.sum("cards").alias("cards"),
            F.sum("positions").alias("positions"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").cast("decimal(25,2)").alias("total_amount"),
            F.min("first_txn").alias("first_txn"),
            F.max("last_txn").alias("last_txn"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return users_named(b, "name", "email").join(per_owner, "user_id", "left").select(
        "user_id",
        "name",
        "email",
        F.coalesce(F.col("accounts"), zero).cast("bigint").alias("accounts"),
        "total_balance",
        "total_stock_value",
        F.coalesce(F.col("cards"), zero).cast("bigint").alias("cards"),
        F.coalesce(F.col("positions"), zero).cast("bigint").alias("positions"),
        F.coalesce(F.col("txn_count"), zero).cast("bigint").alias("txn_count"),
        "total_amount",
        "first_txn",
        "last_txn",
    )


def client_cohort_activity(b: Bank) -> DataFrame:
    """Clients grouped by the month they joined, and how many were active each month."""
    users = b.users("start_date").select(F.col("id").alias("user_id"), month_text("start_date").alias("cohort"))
    sizes = users.groupBy("cohort").agg(F.count_distinct("user_id").cast("bigint").alias("cohort_size"))
    active_accounts = (
        b.ledger("account_id", "transaction_date")
        .select("account_id", month_text("transaction_date").alias("activity_month"))
        .distinct()
    )
    owners = account_owners(b, require_owner=False).withColumnRenamed("owner", "user_id")
    active = active_accounts.join(owners, "account_id").select("user_id", "activity_month").distinct()
    return (
        active.join(users, "user_id")
        .groupBy("cohort", "activity_month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_clients"))
        .join(sizes, "cohort")
        .select("cohort", "activity_month", "cohort_size", "active_clients")
    )


def monthly_account_statement(b: Bank) -> DataFrame:
    """Statement lines per account and month: deposits, withdrawals, transfers out, net."""
    zero = F.lit(Decimal("0.00"))
    per = (
        b.ledger()
        .filter(known_types())
        .groupBy("account_id", month_text("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("txn_count"),
            F.coalesce(_sum_if(D), zero).cast("decimal(25,2)").alias("deposits"),
            F.coalesce(_sum_if(W), zero).cast("decimal(25,2)").alias("withdrawals"),
            F.coalesce(_sum_if(T), zero).cast("decimal(25,2)").alias("transfers_out"),
        )
    )
    acct = b.accounts("iban").withColumnRenamed("id", "account_id")
    return per.join(acct, "account_id").select(
        "account_id",
        "month",
        "iban",
        "txn_count",
        "deposits",
        "withdrawals",
        "transfers_out",
        (F.col("deposits") - F.col("withdrawals") - F.col("transfers_out")).cast("decimal(27,2)").alias("net_flow"),
    )


def dormant_accounts(b: Bank, as_of=None, days: int = 180) -> DataFrame:
    """Accounts with no transaction in the ``days`` before ``as_of``, or none at all.

    ``as_of`` defaults to the calendar date after the latest transaction.
    """
    ledger = b.ledger("account_id", "transaction_date")
    if as_of is None:
        as_of_col = F.date_add(F.to_date(ledger.agg(F.max("transaction_date")).scalar()), 1)
    else:
        as_of_col = F.lit(as_of).cast("date")
    last = ledger.groupBy("account_id").agg(F.max("transaction_date").alias("last_transaction_date"))
    acct = b.accounts("owner", "status", "balance").withColumnRenamed("id", "account_id")
    cutoff = F.date_sub(as_of_col, days).cast("timestamp_ntz")
    return (
        acct.join(last, "account_id", "left")
        .filter(F.col("last_transaction_date").isNull() | (F.col("last_transaction_date") < cutoff))
        .select(
            "account_id",
            "owner",
            "status",
            "balance",
            "last_transaction_date",
            F.datediff(as_of_col, F.to_date("last_transaction_date")).cast("int").alias("idle_days"),
        )
    )


def overdrawn_accounts(b: Bank) -> DataFrame:
    """Accounts whose stored balance is below the negative of their overdraft limit."""
    acct = b.accounts("owner", "balance", "overdrawn_limit").withColumnRenamed("id", "account_id")
    users = users_named(b, "name").select(F.col("user_id").alias("owner"), F.col("name").alias("owner_name"))
    return (
        acct.filter(F.col("balance") < -F.col("overdrawn_limit"))
        .join(users, "owner", "left")
        .select(
            "account_id",
            "owner",
            "owner_name",
            "balance",
            "overdrawn_limit",
            (-F.col("overdrawn_limit") - F.col("balance")).cast("decimal(16,2)").alias("shortfall"),
        )
    )


def status_normalization(b: Bank) -> DataFrame:
    """Each stored status spelling, its normal form and how many accounts use it."""
    from ledgerlake.functions.text import normal_status

    return (
        b.accounts("status")
        .groupBy("status")
        .agg(F.count_distinct("id").cast("bigint").alias("accounts"))
        .select(
            "status",
            normal_status("status").alias("normal_status"),
            "accounts",
            normal_status("status").isin("active", "blocked", "closed").alias("known"),
        )
    )


def wealth_deciles(b: Bank) -> DataFrame:
    """Accounts cut into ten equal-sized groups by total wealth, 1 the poorest."""
    from ledgerlake.operators.sequence import global_row_number

    acct = b.accounts("balance", "stock_value").select(
        F.col("id").alias("account_id"),
        (F.col("balance") + F.col("stock_value")).cast("decimal(16,2)").alias("total_wealth"),
    )
    numbered = global_row_number(acct, [F.col("total_wealth"), F.col("account_id")], "rn")
    n = numbered.agg(F.count(F.lit(1))).scalar()
    q = idiv(n, F.lit(10))
    r = n - q * 10
    big = r * (q + 1)
    r0 = F.col("rn") - 1
    decile = F.when(r0 < big, idiv(r0, q + 1) + 1).otherwise(r + idiv(r0 - big, q) + 1)
    return numbered.select("account_id", "total_wealth", decile.cast("int").alias("decile"))


def portfolio_exposure_by_stock(b: Bank) -> DataFrame:
    """Holdings per listed stock at current quotes, with each stock's share."""
    pos = b.raw("portfolio").select("account_id", "stock_market_id", "nb_shares")
    quotes = b.table("stock_market", "stock_name", "unit_value").withColumnRenamed("id", "stock_market_id")
    per_stock = (
        pos.groupBy("stock_market_id")
        .agg(F.count_distinct("account_id").cast("bigint").alias("holders"), F.sum("nb_shares").cast("bigint").alias("total_shares"))
        .join(quotes, "stock_market_id")
        .withColumn("market_value", F.round(F.col("total_shares") * F.col("unit_value"), 2).cast("decimal(25,2)"))
    )
    grand = per_stock.agg(F.sum("market_value")).scalar()
    return per_stock.select(
        "stock_market_id",
        "stock_name",
        "holders",
        "total_shares",
        "market_value",
        F.when(grand != 0, F.col("market_value").cast("double") / grand.cast("double")).alias("share"),
    )


def top_transfer_recipients(b: Bank, n: int = 10) -> DataFrame:
    """The n clients who received the largest total by transfer."""
    transfers = b.table("transfer", "transaction_id", "user_destination_id")
    ledger = b.ledger("type_id", "amount").filter(F.col("type_id") == T).select(
        F.col("id").alias("transaction_id"), "amount"
    )
    users = users_named(b, "name")
    return (
        transfers.join(ledger, "transaction_id")
        .groupBy(F.col("user_destination_id").alias("user_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("received_count"), F.sum("amount").cast("decimal(25,2)").alias("total_received"))
        .join(users, "user_id")
        .orderBy(F.col("total_received").desc(), F.col("user_id"))
        .limit(n)
        .select("user_id", "name", "received_count", "total_received")
    )


def transfer_pair_summary(b: Bank) -> DataFrame:
    """Money sent by transfer from each client to each recipient client."""
    transfers = b.table("transfer", "transaction_id", "user_destination_id")
    ledger = b.ledger().filter(F.col("type_id") == T).select(
        F.col("id").alias("transaction_id"), "account_id", "amount", "transaction_date"
    )
    owners = account_owners(b, require_owner=False)
    return (
        transfers.join(ledger, "transaction_id")
        .join(owners, "account_id")
        .groupBy(F.col("owner").alias("sender_id"), F.col("user_destination_id").alias("recipient_id"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transfer_count"),
            F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
