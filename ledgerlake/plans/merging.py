"""Merging clients who registered twice under one email.

One map from merged to remaining ids is applied to every table that refers to
clients, and all tables are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.integrity import email_collision_groups
from ledgerlake.sources import writers
from ledgerlake.sources.tables import Bank

#: Columns that refer to clients, and what a moved row of the table is called in the report.
CLIENT_REFERENCES = {
    "account": ("owner", "accounts_moved"),
    "transfer": ("user_destination_id", "transfers_moved"),
    "audit_log": ("user_id", "audit_rows_moved"),
    "transfer_request": ("initiated_by", "requests_moved"),
}


def duplicate_clients(b: Bank) -> DataFrame:
    """``user_id, merged_ids``: the smallest id of each group of clients with one email, and the others."""
    groups = email_collision_groups(b).filter("email_key <> ''")
    return groups.select(F.col("user_ids")[0].alias("user_id"), F.slice("user_ids", 2, F.size("user_ids") - 1).alias("merged_ids"))


def redirected(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ids in ``column`` replaced by the map ``merged, remaining``."""
    joined = rows.join(ids, rows[column] == ids["merged"], "left")
    return joined.select(*[F.coalesce("remaining", c).alias(c) if c == column else rows[c] for c in rows.columns])


def merge_duplicate_clients(b: Bank, out_dir: str) -> DataFrame:
    """Merge duplicate clients; one row for each client that stays, with what moved to it.

    Writes the client table without the merged ids and the four tables that refer
    to clients as one version of ``out_dir`` (``writers.read_together``).
    """
    writers.commit_table(duplicate_clients(b), f"{out_dir}/groups")
    groups = writers.read_table(b.spark, f"{out_dir}/groups")
    ids = groups.select(F.explode("merged_ids").alias("merged"), F.col("user_id").alias("remaining"))
    frames = {t: redirected(b.table(t, *b.raw(t).columns), column, ids) for t, (column, _) in CLIENT_REFERENCES.items()}
    users = b.table("bank_user", *b.raw("bank_user").columns)
    frames["bank_user"] = users.join(ids, users["id"] == ids["merged"], "left_anti")
    writers.commit_together(frames, f"{out_dir}/tables")

    report = groups
    for table, (column, name) in CLIENT_REFERENCES.items():
        moved = b.table(table, column).join(ids, F.col(column) == F.col("merged")).groupBy(F.col("remaining").alias("user_id"))
        report = report.join(moved.agg(F.count(F.lit(1)).alias(name)), "user_id", "left")
    owned = writers.read_together(b.spark, f"{out_dir}/tables", "account").groupBy(F.col("owner").alias("user_id"))
    report = report.join(owned.agg(F.count_distinct("id").alias("accounts")), "user_id", "left")
    counts = [name for _, name in CLIENT_REFERENCES.values()] + ["accounts"]
    return report.select("user_id", "merged_ids", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
