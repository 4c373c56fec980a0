"""Approximate answers for monitoring: sketches, heavy hitters and sampling.

These trade a stated error for one cheap pass: HyperLogLog for distinct
clients, Greenwald-Khanna quantiles (``percentile_approx``) for amounts,
a frequent-items sketch for the busiest accounts, and hash-based sampling that
gives the same sample for the same seed however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.common import account_owners, month_text
from ledgerlake.sources.tables import Bank


def approx_active_clients_by_month(b: Bank, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct active clients per month (HyperLogLog++, relative SD ``rsd``)."""
    active = b.raw("ledger_txn").select(month_text("transaction_date").alias("month"), "account_id").distinct()
    owners = account_owners(b, require_owner=False)
    return (
        active.join(owners, "account_id")
        .groupBy("month")
        .agg(F.approx_count_distinct("owner", rsd).cast("bigint").alias("active_clients_estimate"))
    )


def approx_amount_quantiles_by_type(b: Bank, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amount per type; rank error about 1/accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        b.ledger("type_id", "amount")
        .groupBy("type_id")
        .agg(q.alias("q"))
        .select(
            "type_id",
            F.col("q")[0].cast("decimal(15,2)").alias("p50"),
            F.col("q")[1].cast("decimal(15,2)").alias("p90"),
            F.col("q")[2].cast("decimal(15,2)").alias("p99"),
        )
    )


def approx_busiest_accounts(b: Bank, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Accounts carrying at least ``share`` of all ledger rows, with approximate counts.

    A frequent-items sketch with ``counters`` counters errs by far less than a
    quarter of ``share``.  An account is reported when its estimate reaches 3/4 of
    ``share``, so every account at ``share`` is found and none under half of it is.
    """
    most = int(2 / share)
    totals = b.ledger("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(account_id, {most}, {max(counters, most)})").alias("top")
    )
    return totals.select("n", F.inline("top")).filter(F.col("count") >= F.col("n") * (0.75 * share)).select(
        F.col("item").alias("account_id"), F.col("count").cast("bigint").alias("estimated_count")
    )


def sample_ledger_by_type(b: Bank, fractions: dict[int, float] | None = None, other: float = 0.5, seed: int = 7) -> DataFrame:
    """Stratified sample of distinct ledger rows, oversampling rarer types.

    A row is kept when a 53-bit hash of its id and the seed falls under its
    type's fraction: independent per row, and the same rows for the same seed
    whatever the partitioning.
    """
    fractions = fractions or {1: 0.01, 2: 0.01, 3: 0.05}
    p = None
    for tid, frac in fractions.items():
        p = F.when(F.col("type_id") == tid, F.lit(frac)) if p is None else p.when(F.col("type_id") == tid, F.lit(frac))
    p = p.otherwise(F.lit(other))
    u = (F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return b.ledger().filter(u < p).select("id", "account_id", "type_id", "amount", "transaction_date")
