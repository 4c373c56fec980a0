"""Structured Streaming jobs over arriving ledger, audit and request files.

Sources are Parquet files landing in a folder, read with the declared schema
(up to ``batch_bytes`` of files per micro-batch, oldest first).  Progress
lives in the checkpoint folder; repeats of an id are dropped by streaming
deduplication, whose state is also checkpointed; and every write happens in
``foreachBatch`` keyed by the batch id (``append_batch`` or a tagged commit),
so a micro-batch replayed after a crash writes nothing twice.

No watermark bounds the deduplication state, because late rows must still be
kept; it lives in RocksDB, on the executors' disks rather than in their memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.functions.text import normal_type
from ledgerlake.operators import fraud, ledger
from ledgerlake.operators.common import type_name
from ledgerlake.sources import writers
from ledgerlake.sources.tables import Bank
from ledgerlake.streaming.sources import BATCH_BYTES, run_stream, table_stream


def stream_ledger_ingest(
    spark: SparkSession,
    source_dir: str,
    accounts: DataFrame,
    out_dir: str,
    file_glob: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest the ledger into a curated table; rows on unknown accounts or types are quarantined."""
    stream = table_stream(spark, source_dir, "ledger_txn", file_glob, batch_bytes).dropDuplicates(["id"])
    account_ids = accounts.select(F.col("id").alias("account_id")).distinct()
    curated, quarantine = f"{out_dir}/curated", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both writes use it, and the stream's state is searched once
        tagged = batch.join(account_ids.withColumn("_known", F.lit(True)), "account_id", "left")
        ok = F.col("_known").isNotNull() & F.col("type_id").isin(*schema.TRANSACTION_TYPES)
        cols = [c for c, _ in schema.COLUMNS["ledger_txn"]]
        writers.append_batch(tagged.filter(ok).select(*cols), curated, str(batch_id))
        writers.append_batch(
            tagged.filter(~ok).select(
                *cols,
                F.when(F.col("_known").isNull(), F.lit("UNKNOWN_ACCOUNT")).otherwise(F.lit("UNKNOWN_TYPE")).alias("reason"),
            ),
            quarantine,
            str(batch_id),
        )
        batch.unpersist()

    run_stream(stream, f"{out_dir}/_checkpoint", handle)
    return writers.read_appended(spark, curated, schema.ddl("ledger_txn"))


def stream_audit_ingest(
    spark: SparkSession, source_dir: str, out_dir: str, file_glob: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Append the audit trail with operation types trimmed and upper-cased."""
    stream = table_stream(spark, source_dir, "audit_log", file_glob, batch_bytes).dropDuplicates(["id"])
    target = f"{out_dir}/audit_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        writers.append_batch(batch.withColumn("type", normal_type("type")), target, str(batch_id))

    run_stream(stream, f"{out_dir}/_checkpoint", handle)
    return writers.read_appended(spark, target, schema.ddl("audit_log"))


ALERT_SCHEMA = (
    "transaction_id bigint, user_name string, email string, iban string, transaction_type string, "
    "amount decimal(15,2), transaction_date timestamp_ntz, reason string"
)


def stream_suspicious_transactions(
    spark: SparkSession,
    source_dir: str,
    b: Bank,
    out_dir: str,
    threshold=5000,
    ratio="0.8",
    file_glob: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Raise the three fraud-rule alerts as ledger rows arrive; each id alerted once."""
    stream = table_stream(spark, source_dir, "ledger_txn", file_glob, batch_bytes).dropDuplicates(["id"])
    accounts = b.accounts("owner", "iban", "withdrawal_limit", "transfer_limit")
    users = b.users("name", "email")
    target = f"{out_dir}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        writers.append_batch(fraud.flag_suspicious(batch, accounts, users, threshold, ratio), target, str(batch_id))

    run_stream(stream, f"{out_dir}/_checkpoint", handle)
    return writers.read_appended(spark, target, ALERT_SCHEMA)


TOTALS_SCHEMA = "user_id bigint, year int, month int, transaction_type string, txn_count bigint, total_volume decimal(25,2)"


def stream_client_monthly_totals(
    spark: SparkSession, source_dir: str, b: Bank, out_dir: str, file_glob: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Maintain per-client monthly totals by type, updated in place as rows arrive.

    The streaming aggregation keeps the running totals in its checkpointed
    state and emits, per micro-batch, the groups that changed; each batch
    commits a new version of the totals table with those groups replaced.
    """
    owners = ledger.key_ids(b, "bank_user", "user_id")
    acct = b.accounts("owner").select(F.col("id").alias("account_id"), F.col("owner").alias("user_id")).join(
        owners, "user_id", "left_semi"
    )
    rows = (
        table_stream(spark, source_dir, "ledger_txn", file_glob, batch_bytes)
        .dropDuplicates(["id"])
        .filter(F.col("type_id").isin(*schema.TRANSACTION_TYPES))
        .join(acct, "account_id")
    )
    totals = rows.groupBy(
        "user_id",
        F.year("transaction_date").cast("int").alias("year"),
        F.month("transaction_date").cast("int").alias("month"),
        type_name().alias("transaction_type"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("txn_count"), F.sum("amount").cast("decimal(25,2)").alias("total_volume"))
    target = f"{out_dir}/client_monthly_totals"
    keys = ["user_id", "year", "month", "transaction_type"]

    def handle(changed: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if writers.has_commit_tagged(spark, target, tag):
            return
        current = (
            writers.read_table(spark, target) if writers.current_version(spark, target) else spark.createDataFrame([], TOTALS_SCHEMA)
        )
        changed.persist()
        merged = current.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
        writers.commit_table(merged, target, tag=tag)
        changed.unpersist()

    run_stream(totals, f"{out_dir}/_checkpoint", handle, output_mode="update")
    if writers.current_version(spark, target) is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return writers.read_table(spark, target)


OUTLIER_SCHEMA = (
    "user_id bigint, name string, transaction_id bigint, amount decimal(15,2), transaction_date timestamp_ntz, "
    "mean_amount decimal(19,2), stddev_amount double, z_score double, alert string"
)


def stream_withdrawal_outliers(
    spark: SparkSession,
    source_dir: str,
    b: Bank,
    out_dir: str,
    warn=2,
    critical=3,
    file_glob: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep the withdrawal alert list current as withdrawals arrive.

    Per-client sums (count, sum, sum of squares) are a table in the job's
    folder, merged per micro-batch; only clients with new withdrawals are
    re-scored, and the alert table is replaced by a new committed version.
    """
    owners = ledger.key_ids(b, "bank_user", "user_id")
    acct = b.accounts("owner").select(F.col("id").alias("account_id"), F.col("owner").alias("user_id")).join(
        owners, "user_id", "left_semi"
    )
    names = b.users("name").select(F.col("id").alias("user_id"), "name")
    rows = (
        table_stream(spark, source_dir, "ledger_txn", file_glob, batch_bytes)
        .dropDuplicates(["id"])
        .filter(F.col("type_id") == schema.WITHDRAWAL)
        .join(acct, "account_id")
    )
    store, stats_path, alerts_path = f"{out_dir}/withdrawals", f"{out_dir}/client_stats", f"{out_dir}/alerts"
    stats_schema = "user_id bigint, n bigint, s decimal(25,2), s_c decimal(38,0), q_c decimal(38,0)"
    alert_cols = [
        "user_id", "name", "transaction_id", "amount", "transaction_date", "mean_amount", "stddev_amount", "z_score", "alert"
    ]

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        writers.append_batch(batch, store, tag)
        batch = spark.read.parquet(*writers.complete_attempts(spark, store, only=[tag]))
        if writers.has_commit_tagged(spark, alerts_path, tag):
            return
        if not writers.has_commit_tagged(spark, stats_path, tag):
            old = writers.read_table(spark, stats_path) if writers.current_version(spark, stats_path) else spark.createDataFrame([], stats_schema)
            delta = fraud.withdrawal_client_stats(batch)
            merged = old.unionByName(delta.select(*old.columns)).groupBy("user_id").agg(
                F.sum("n").cast("bigint").alias("n"),
                F.sum("s").cast("decimal(25,2)").alias("s"),
                F.sum("s_c").cast("decimal(38,0)").alias("s_c"),
                F.sum("q_c").cast("decimal(38,0)").alias("q_c"),
            )
            writers.commit_table(merged, stats_path, tag=tag)
        stats = writers.read_table(spark, stats_path)
        touched = batch.select("user_id").distinct()
        history = writers.read_appended(spark, store).join(touched, "user_id", "left_semi")
        rescored = fraud.score_withdrawals(history, stats.join(touched, "user_id", "left_semi"), warn, critical).join(
            names, "user_id"
        ).select(*alert_cols)
        if writers.current_version(spark, alerts_path):
            kept = writers.read_table(spark, alerts_path).join(touched, "user_id", "left_anti")
            rescored = kept.unionByName(rescored)
        writers.commit_table(rescored, alerts_path, tag=tag)

    run_stream(rows, f"{out_dir}/_checkpoint", handle)
    if writers.current_version(spark, alerts_path) is None:
        return spark.createDataFrame([], OUTLIER_SCHEMA)
    return writers.read_table(spark, alerts_path)


HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, hour_end timestamp_ntz, type_id bigint, txn_count bigint, total_amount decimal(25,2)"
)


def _late_limits(files: list, behind: str, latest: str) -> tuple[list[tuple[str, str]], str, str]:
    """For each file, oldest first, the latest time seen when its hours were last closed.

    ``latest`` is the latest time of all files so far and ``behind`` that of all but the
    last: a file's own arrival closes hours only after its rows are counted.
    """
    limits = []
    for f in sorted(files, key=lambda f: (f.arrived, f.file)):
        limits.append((f.file, behind))
        behind, latest = latest, max(latest, f.latest or latest)
    return limits, behind, latest


def stream_hourly_volume_watermarked(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    watermark: str = "2 days",
    file_glob: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Hourly volume by type over event time; an hour closes once the watermark passes it.

    Rows whose time is older than the watermark (the latest time seen minus
    ``watermark``) when they arrive are dropped, so each closed hour is final.
    A row counts as late only once hours as old as its own have been closed.

    The watermark moves with every file, so how files are grouped into
    micro-batches changes no hour.  Each batch commits, as one version, the hours
    it closes and the rows of hours still open; a repeat of a row in a closed hour
    is late, so only open rows are searched for repeats.
    """
    stream = table_stream(spark, source_dir, "ledger_txn", file_glob, batch_bytes).select(
        "id",
        "type_id",
        "amount",
        "transaction_date",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("arrived"),
    )
    root = f"{out_dir}/hourly_volume"
    columns = ["id", "type_id", "amount", "transaction_date"]
    start = F.date_trunc("hour", "transaction_date").cast("timestamp_ntz")
    end = start + F.expr("INTERVAL 1 hour")

    def passed(latest: Column) -> Column:
        return end <= latest.cast("timestamp_ntz") - F.expr(f"INTERVAL {watermark}")

    def state() -> tuple[str, str]:
        if writers.current_version(spark, root) is None:
            return ("0001-01-03 00:00:00",) * 2
        info = writers.commit_info(spark, root)
        return info["behind"], info["latest"]

    def close(rows: DataFrame, behind: str, latest: str, tag: str) -> None:
        over = passed(F.lit(behind))
        hours = (
            rows.filter(over)
            .groupBy(start.alias("hour_start"), end.alias("hour_end"), "type_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("txn_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"))
        )
        frames = {"hours": hours, "open": rows.filter(~over)}
        writers.commit_together(frames, root, tag, {"behind": behind, "latest": latest})

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if writers.has_commit_tagged(spark, root, tag):
            return
        latest = F.date_format(F.max("transaction_date"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("latest")
        limits, *seen = _late_limits(batch.groupBy("file", "arrived").agg(latest).collect(), *state())
        late = passed(F.col("limit"))
        rows = batch.filter("transaction_date IS NOT NULL")
        rows = rows.join(F.broadcast(spark.createDataFrame(limits, "file string, limit string")), "file").filter(~late).select(*columns)
        if writers.current_version(spark, root):
            rows = writers.read_together(spark, root, "open").unionByName(rows)
        close(rows.dropDuplicates(["id"]), *seen, tag)

    run_stream(stream, f"{out_dir}/_checkpoint", handle)
    if writers.current_version(spark, root) is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    behind, latest = state()
    if behind != latest:
        # Nothing more waits, so the last file closes its hours too.
        close(writers.read_together(spark, root, "open"), latest, latest, "")
    return writers.read_all_together(spark, root, "hours")
