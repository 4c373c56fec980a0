"""Posting and approving transfer requests as they arrive.

Each micro-batch appends only what it changed: ledger and audit rows, refused
requests and the sums that it moved on each account.  An account's balance is its
opening balance plus these sums.  Now and then they are folded into a new opening
table, so that a batch never reads a long history.  The sums are appended last; a
batch that has them is complete, and one that is replayed after a stop writes only
what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import approval, ledger
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources import writers
from ledgerlake.sources.tables import Bank
from ledgerlake.streaming.sources import BATCH_BYTES, run_stream, table_stream

#: Micro-batches whose changes are read together before they are folded into the opening balances.
FOLD_AFTER = 50
#: Files of requests per micro-batch: all that wait, so that a backlog is taken in one order.
FILES_PER_BATCH = 10_000


class Balances:
    """Account balances and the highest ids in use, after each micro-batch."""

    def __init__(self, b: Bank, root: str):
        self.b, self.spark = b, b.spark
        self.opening, self.changes = f"{root}/opening", f"{root}/changes"

    def _folded(self) -> tuple[DataFrame, int]:
        if writers.current_version(self.spark, self.opening) is None:
            return self.b.accounts("balance", "overdrawn_limit").withColumn("balance", F.col("balance").cast("decimal(25,2)")), 0
        return writers.read_table(self.spark, self.opening), writers.commit_info(self.spark, self.opening)["batches"]

    def before(self, batch: int) -> DataFrame:
        """``id, balance, overdrawn_limit`` with the changes of all earlier batches."""
        accounts, folded = self._folded()
        recent = writers.complete_attempts(self.spark, self.changes, only=map(str, range(folded, batch)))
        if not recent:
            return accounts
        net = self.spark.read.parquet(*recent).groupBy("id").agg(F.sum("delta").alias("net"))
        new = (F.col("balance") + F.coalesce("net", F.lit(0))).cast("decimal(25,2)").alias("balance")
        return accounts.join(net, "id", "left").select("id", new, "overdrawn_limit")

    def highest_ids(self, batch: int) -> dict[str, int]:
        if batch:
            return writers.batch_info(self.spark, self.changes, str(batch - 1))["highest"]
        top = {t: self.b.raw(t).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for t in ("ledger_txn", "audit_log")}
        return {table: int(n) for table, n in top.items()}

    def has(self, batch: int) -> bool:
        return writers.batch_complete(self.spark, self.changes, str(batch))

    def add(self, batch: int, requests: DataFrame, highest: dict[str, int]) -> None:
        """Record what the posted ``requests`` moved."""
        net = ledger.request_deltas(requests).groupBy("id").agg(F.sum("delta").cast("decimal(25,2)").alias("delta"))
        writers.append_batch(net, self.changes, str(batch), {"highest": highest})
        if (batch + 1) % FOLD_AFTER == 0:
            writers.commit_table(self.before(batch + 1), self.opening, extra={"batches": batch + 1})

    def named(self) -> DataFrame:
        """Balances of all accounts that posted requests name."""
        folders = writers.complete_attempts(self.spark, self.changes)
        if not folders:
            return self.before(0).limit(0)
        ids = self.spark.read.parquet(*folders).select("id").distinct()
        return self.before(len(folders)).join(ids, "id", "left_semi")


def _post(b: Bank, out_dir: str, balances: Balances, batch: int, requests: DataFrame, quarantined: DataFrame) -> None:
    """Append everything that posting ``requests`` adds; ``quarantined`` are the others, with the reason."""
    tag, highest = str(batch), balances.highest_ids(batch)
    writers.append_batch(quarantined, f"{out_dir}/quarantine", tag)
    rows = {"ledger_txn": ledger.new_ledger_rows, "audit_log": ledger.new_audit_rows}
    for table, new_rows in rows.items():
        writers.append_batch(new_rows(b, requests, highest[table], ["request_id"]), f"{out_dir}/{table}", tag)
    count = requests.count()
    balances.add(batch, requests, {table: n + count for table, n in highest.items()})


def stream_transfer_posting(
    spark: SparkSession, source_dir: str, b: Bank, out_dir: str, file_glob: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Post transfer requests as they arrive; final balances equal one batch posting.

    Streaming deduplication on ``request_id`` (checkpointed state) hands each
    request to exactly one micro-batch.
    """
    ensure_checkpoint_dir(spark)
    stream = table_stream(spark, source_dir, "transfer_request", file_glob, batch_bytes).dropDuplicates(["request_id"])
    balances = Balances(b, out_dir)

    def handle(batch: DataFrame, number: int) -> None:
        if not balances.has(number):
            arrived = b.with_tables(transfer_request=batch.checkpoint())
            _post(b, out_dir, balances, number, ledger.valid_requests(arrived).checkpoint(), ledger.transfer_request_quarantine(arrived))

    run_stream(stream, f"{out_dir}/_checkpoint", handle)
    return balances.named().select(F.col("id").alias("account_id"), "balance")


def stream_transfer_approval(
    spark: SparkSession, source_dir: str, b: Bank, out_dir: str, file_glob: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Decide requests in the order of their ids as they arrive, and post those that are covered.

    A decision is final and sees all earlier ones, so neither micro-batches nor
    restarts change it.  Returns ``request_id, approved, balance_after``.
    """
    ensure_checkpoint_dir(spark)
    stream = table_stream(spark, source_dir, "transfer_request", file_glob, files_per_batch=files_per_batch).dropDuplicates(["request_id"])
    balances, decisions = Balances(b, out_dir), f"{out_dir}/decisions"

    def handle(batch: DataFrame, number: int) -> None:
        if balances.has(number):
            return
        arrived = b.with_tables(transfer_request=batch.checkpoint())
        valid = approval.number_requests(ledger.valid_requests(arrived), ["request_id"])
        named = ledger.request_deltas(valid).select("id").distinct()
        accounts = balances.before(number).join(named, "id", "left_semi").checkpoint()
        decided = approval.decide(valid, accounts).checkpoint()
        run = approval.running_balances(decided, accounts, F.col("approved"))
        after = (F.col("after_c").cast("decimal(38,0)") / 100).cast("decimal(25,2)").alias("balance_after")
        writers.append_batch(run.select("request_id", "approved", after), decisions, str(number))
        refused = decided.filter("NOT approved").select("request_id", F.lit("INSUFFICIENT_FUNDS").alias("reason"), "requested_at")
        quarantined = ledger.transfer_request_quarantine(arrived).unionByName(refused)
        _post(b, out_dir, balances, number, decided.filter("approved"), quarantined)

    run_stream(stream, f"{out_dir}/_checkpoint", handle)
    return writers.read_appended(spark, decisions, "request_id bigint, approved boolean, balance_after decimal(25,2)")
