"""Approving transfers one after another, each seeing all that were approved before it.

Most decisions need no replay: an account that could pay all its requests without
any money coming in always pays.  The others are *tight*.  Tight accounts with a
transfer between them form groups, and no group's decisions depend on another's.
So groups are replayed side by side, each in order, one request at a time.

A group's requests are replayed in slices of bounded size, and balances are carried
from slice to slice.  Each request is looked at once, and the number of Spark jobs
follows the largest group, not the decisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.sequence import global_row_number, id_bucket, running_aggregate
from ledgerlake.session import ensure_checkpoint_dir

#: Requests of one group that one task replays.
SLICE_REQUESTS = 500_000


def in_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def number_requests(requests: DataFrame, order: list[str]) -> DataFrame:
    """Requests with ``seq``, their place in the order, and ``amount_c``, their amount in cents."""
    rows = requests.select(*requests.columns, in_cents(F.col("amount")).alias("amount_c"))
    return global_row_number(rows, [F.col(c) for c in order], "seq")


def signed_legs(requests: DataFrame, amount: Column) -> DataFrame:
    """``id, delta``: what each request takes from one account and adds to the other."""
    legs = F.array(
        F.struct(F.col("from_account").alias("id"), (-amount).alias("delta")),
        F.struct(F.col("to_account").alias("id"), amount.alias("delta")),
    )
    return requests.select(F.explode(legs).alias("leg")).select("leg.id", "leg.delta")


def tight_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``id, have_c, limit_c`` of accounts that can't be sure to cover all their requests."""
    moving = requests.filter("from_account <> to_account")
    out = signed_legs(moving, F.col("amount_c")).groupBy("id").agg(F.sum(F.greatest(-F.col("delta"), F.lit(0))).alias("out_c"))
    return (
        accounts.select("id", in_cents(F.col("balance")).alias("have_c"), in_cents(F.col("overdrawn_limit")).alias("limit_c"))
        .join(out, "id")
        .filter(F.col("have_c") + F.col("limit_c") < F.col("out_c"))
        .select("id", "have_c", "limit_c")
    )


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide requests that come in order.  A null limit means that the account always pays."""
    have: dict[int, int] = {}
    for rows in batches:
        approved = []
        columns = ("from_account", "to_account", "amount_c", "from_have", "from_limit", "to_have")
        for source, target, amount, source_has, limit, target_has in zip(*(rows[c].array for c in columns), strict=True):
            ok = True
            if not pd.isna(limit):
                left = have.get(source, source_has) - amount
                ok = left >= -limit
                if ok:
                    have[source] = left
            if ok and not pd.isna(target_has):
                have[target] = have.get(target, target_has) + amount
            approved.append(ok)
        yield pd.DataFrame({"request_id": rows["request_id"], "approved": approved})


def _touching(requests: DataFrame, tight: DataFrame) -> DataFrame:
    """Requests between two accounts of which one is tight; ``f`` and ``t`` are the tight ones."""
    ids = tight.select("id")
    sources, targets = ids.select(F.col("id").alias("from_account"), F.col("id").alias("f")), ids.select(
        F.col("id").alias("to_account"), F.col("id").alias("t")
    )
    return (
        requests.filter("from_account <> to_account")
        .select("request_id", "seq", "from_account", "to_account", "amount_c")
        .join(sources, "from_account", "left")
        .join(targets, "to_account", "left")
        .filter("f IS NOT NULL OR t IS NOT NULL")
    )


def _grouped(touching: DataFrame, slice_requests: int) -> DataFrame:
    """``touching`` with the ``group`` of linked tight accounts and the ``slice`` of the group."""
    both = touching.filter("f IS NOT NULL AND t IS NOT NULL")
    links = both.select(F.col("f").alias("src"), F.col("t").alias("dst"))
    links = links.unionByName(both.select(F.col("t").alias("src"), F.col("f").alias("dst"))).distinct()
    groups = connected_components(links).select(F.col("vertex").alias("member"), F.col("component"))
    events = touching.withColumn("member", F.coalesce("f", "t")).join(groups, "member", "left")
    events = events.withColumn("group", F.coalesce("component", "member")).withColumn("one", F.lit(1).cast("bigint"))
    counted = running_aggregate(events, ["seq"], "one", "nth", id_bucket("seq"), ["group"])
    return counted.select(
        "request_id", "seq", "from_account", "to_account", "amount_c", "group",
        F.floor((F.col("nth") - 1) / slice_requests).alias("slice"),
    )


def decide(requests: DataFrame, accounts: DataFrame, slice_requests: int = SLICE_REQUESTS) -> DataFrame:
    """``requests`` with ``approved``: whether the source could pay when the request's turn came.

    ``requests`` come from ``number_requests``, and ``accounts`` has one row for each
    account with ``id, balance, overdrawn_limit``.  A request is approved if it
    leaves its source at or above minus its overdraft limit, or moves nothing to
    another account.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    tight = tight_accounts(requests, accounts).checkpoint()
    touching = _touching(requests, tight).checkpoint()
    if touching.count() <= slice_requests:
        # One task can replay them all, so there is no need to look for groups.
        events = touching.select("*", F.lit(0).alias("group"), F.lit(0).alias("slice"))
    else:
        events = _grouped(touching, slice_requests).checkpoint()
    last = events.agg(F.max("slice")).first()[0]
    decisions = None
    for number in range(0 if last is None else last + 1):
        source = tight.select(F.col("id").alias("from_account"), F.col("have_c").alias("from_have"), F.col("limit_c").alias("from_limit"))
        target = tight.select(F.col("id").alias("to_account"), F.col("have_c").alias("to_have"))
        rows = events.filter(F.col("slice") == number).join(source, "from_account", "left").join(target, "to_account", "left")
        decided = rows.repartition("group").sortWithinPartitions("seq").mapInPandas(_replay, "request_id bigint, approved boolean").checkpoint()
        decisions = decided if decisions is None else decisions.unionByName(decided)
        if number < last:
            moved = signed_legs(events.join(decided.filter("approved"), "request_id"), F.col("amount_c"))
            net = moved.groupBy("id").agg(F.sum("delta").alias("net"))
            tight = tight.join(net, "id", "left").select(
                "id", (F.col("have_c") + F.coalesce("net", F.lit(0))).alias("have_c"), "limit_c"
            ).checkpoint()
    if decisions is None:
        return requests.withColumn("approved", F.lit(True))
    return requests.join(decisions, "request_id", "left").withColumn("approved", F.coalesce("approved", F.lit(True)))


def running_balances(requests: DataFrame, accounts: DataFrame, applied: Column | None = None) -> DataFrame:
    """Each request with its source's balance before and after it, in cents, and the source's limit.

    Only requests for which ``applied`` is true move money; by default all do.  A
    transfer to the same account leaves its balance as it is.
    """
    moves = F.when(F.lit(True) if applied is None else applied, F.col("amount_c")).otherwise(F.lit(0)).cast("bigint")
    moves = F.when(F.col("from_account") == F.col("to_account"), F.lit(0).cast("bigint")).otherwise(moves)
    legs = F.array(
        F.struct(F.col("from_account").alias("id"), (-moves).alias("delta"), F.lit(True).alias("debit")),
        F.struct(F.col("to_account").alias("id"), moves.alias("delta"), F.lit(False).alias("debit")),
    )
    each = requests.select(*requests.columns, F.explode(legs).alias("leg")).select(*requests.columns, "leg.*")
    # Debits come first within a request, as two rows of one account only meet in a self-transfer, which moves nothing.
    run = running_aggregate(each, ["seq", "debit"], "delta", "moved", id_bucket("seq"), ["id"]).filter("debit")
    have = accounts.select("id", in_cents(F.col("balance")).alias("have_c"), in_cents(F.col("overdrawn_limit")).alias("limit_c"))
    after = F.col("have_c") + F.col("moved")
    return run.join(have, "id").select(
        *requests.columns, (after - F.col("delta")).alias("before_c"), after.alias("after_c"), "limit_c"
    )
