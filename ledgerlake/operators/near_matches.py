"""Pairing transactions and audit rows whose times differ by a few seconds.

The closest pair comes first, then the next closest of what is left.  This needs no
global order: a transaction and an audit row that are each other's best choice are a
pair whatever happens elsewhere.  So each round lets every open row choose and keeps
the pairs that agree, until no row finds a partner.

A row's choice is the nearest one before or after it, found by windows over ranges
of time, so even a busy type and amount is spread over many tasks and no list of
possible pairs is ever made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.reconcile import numbered_operations
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import Bank

#: Microseconds that one window covers.
RANGE = 600_000_000


def unmatched_operations(b: Bank) -> DataFrame:
    """Ledger and audit rows without an exact partner: ``is_audit, id, type, amount, date, client_id, at``."""
    ledger, audit, paired = numbered_operations(b)
    # One join finds what either side lacks, so each table is numbered and shuffled once.
    alone = ledger.join(audit, paired, "full_outer").filter(F.col("transaction_id").isNull() | F.col("audit_id").isNull())
    return alone.select(
        F.col("transaction_id").isNull().alias("is_audit"),
        F.coalesce("transaction_id", "audit_id").alias("id"),
        F.coalesce(ledger["type"], audit["type"]).alias("type"),
        F.coalesce(ledger["amount"], audit["amount"]).alias("amount"),
        F.coalesce(ledger["transaction_date"], audit["transaction_date"]).alias("date"),
        F.coalesce("owner_id", "initiator_id").alias("client_id"),
    ).withColumn("at", F.unix_micros(F.col("date").cast("timestamp")))


def _choices(rows: DataFrame, tolerance: int) -> DataFrame:
    """``is_audit, id, other``: each row's nearest row of the other side, of several the one with the smallest id."""
    ranges = [F.floor((F.col("at") + d) / RANGE) for d in (-tolerance, 0, tolerance)]
    # Rows near the end of a range also stand in the next one, to be chosen there.
    placed = rows.select("is_audit", "id", "type", "amount", "at", F.explode(F.array_distinct(F.array(*ranges))).alias("range"))
    group = Window.partitionBy("type", "amount", "range").rangeBetween(Window.unboundedPreceding, 0)

    def nearest(is_audit: bool) -> Column:
        here = F.col("is_audit") == is_audit
        earlier = F.max(F.when(here, F.struct("at", (-F.col("id")).alias("id")))).over(group.orderBy("at"))
        later = F.min(F.when(here, F.struct("at", "id"))).over(group.orderBy(-F.col("at")))
        return F.least(
            F.when(earlier.isNotNull(), F.struct((F.col("at") - earlier["at"]).alias("gap"), (-earlier["id"]).alias("id"))),
            F.when(later.isNotNull(), F.struct((later["at"] - F.col("at")).alias("gap"), later["id"].alias("id"))),
        )

    chosen = placed.select(
        "is_audit", "id", (F.col("range") == F.floor(F.col("at") / RANGE)).alias("home"), nearest(False).alias("l"), nearest(True).alias("a")
    )
    best = F.when(F.col("is_audit"), F.col("l")).otherwise(F.col("a"))
    return chosen.filter(F.col("home") & (best["gap"] <= tolerance)).select("is_audit", "id", best["id"].alias("other"))


def near_pairs(rows: DataFrame, tolerance: int) -> DataFrame:
    """``transaction_id, audit_id`` of rows of equal type and amount at most ``tolerance`` microseconds apart."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = spark.createDataFrame([], "transaction_id bigint, audit_id bigint")
    rows = rows.filter("amount IS NOT NULL")
    while True:
        choices = _choices(rows, tolerance).checkpoint()
        ledger = choices.filter("NOT is_audit").select(F.col("id").alias("transaction_id"), F.col("other").alias("audit_id"))
        audit = choices.filter("is_audit").select(F.col("other").alias("transaction_id"), F.col("id").alias("audit_id"))
        agreed = ledger.join(audit, ["transaction_id", "audit_id"]).checkpoint()
        if agreed.isEmpty():
            return pairs
        pairs = pairs.unionByName(agreed)
        taken = agreed.select(F.lit(False).alias("is_audit"), F.col("transaction_id").alias("id")).unionByName(
            agreed.select(F.lit(True).alias("is_audit"), F.col("audit_id").alias("id"))
        )
        # Only rows that found somebody can do so again.
        rows = rows.join(choices, ["is_audit", "id"], "left_semi").join(taken, ["is_audit", "id"], "left_anti").checkpoint()


def audit_near_matches(b: Bank, tolerance_seconds: int = 5) -> DataFrame:
    """Pairs that exact reconciliation missed by seconds, and the rows that are truly alone."""
    ensure_checkpoint_dir(b.spark)
    rows = unmatched_operations(b).checkpoint()
    pairs = near_pairs(rows, tolerance_seconds * 1_000_000)
    ledger = rows.filter("NOT is_audit").select(
        F.col("id").alias("transaction_id"), F.col("date").alias("ledger_date"), F.col("client_id").alias("owner_id")
    )
    audit = rows.filter("is_audit").select(
        F.col("id").alias("audit_id"), F.col("date").alias("audit_date"), F.col("client_id").alias("initiator_id")
    )
    joined = ledger.join(pairs, "transaction_id", "left").join(audit, "audit_id", "full_outer")
    status = F.when(F.col("audit_id").isNull(), "NO_AUDIT").when(F.col("transaction_id").isNull(), "NO_LEDGER").otherwise("NEAR_MATCH")
    return joined.select(
        "transaction_id", "audit_id", status.alias("status"), "ledger_date", "audit_date", "owner_id", "initiator_id"
    )
