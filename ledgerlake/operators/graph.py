"""Connected components of the client transfer graph.

Clients are joined by an undirected edge when one sent money to the other by
transfer.  Components are found by min-label propagation with a shortcut
step (each vertex also adopts its label's label), a join and a ``groupBy`` per
round; the labels are checkpointed every round so the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.operators.common import account_owners
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import Bank


def transfer_edges(b: Bank) -> DataFrame:
    """Undirected sender-recipient edges, both directions, without self loops."""
    details = b.table("transfer", "transaction_id", "user_destination_id")
    ledger = b.ledger("account_id", "type_id").filter(F.col("type_id") == schema.TRANSFER).select(
        F.col("id").alias("transaction_id"), "account_id"
    )
    owners = account_owners(b, require_owner=False)
    users = b.raw("bank_user").select(F.col("id").alias("user_destination_id")).distinct()
    pairs = (
        details.join(ledger, "transaction_id")
        .join(owners, "account_id")
        .join(users, "user_destination_id", "left_semi")
        .select(F.col("owner").alias("src"), F.col("user_destination_id").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
    )
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` where component is the smallest vertex id reachable.

    Runs until a round changes no label, so components are always whole.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("label"))
    labels = labels.select("vertex", F.least("vertex", "label").alias("label")).checkpoint(eager=True)
    while True:
        spread = edges.join(labels.withColumnRenamed("vertex", "src"), "src").select(
            F.col("dst").alias("vertex"), "label"
        )
        lowered = labels.unionByName(spread).groupBy("vertex").agg(F.min("label").alias("label"))
        hop = lowered.select(F.col("vertex").alias("label"), F.col("label").alias("label2"))
        shortcut = lowered.join(hop, "label", "left").select(
            "vertex", F.least("label", F.coalesce("label2", "label")).alias("label")
        ).checkpoint(eager=True)
        changed = (
            shortcut.join(labels.withColumnRenamed("label", "old"), "vertex")
            .filter(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = shortcut
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def transfer_graph_components(b: Bank) -> DataFrame:
    """Clients connected by transfers, directly or through others."""
    comps = connected_components(transfer_edges(b))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )
