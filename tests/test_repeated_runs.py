"""Jobs run twice in one folder, tables stored as folders, and limits at their edge."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.operators import ledger, reconcile
from ledgerlake.plans import jobs
from ledgerlake.sources.tables import Bank


@pytest.fixture()
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_reads_a_table_stored_as_a_folder(spark, sample, workdir):
    ledger_rows = spark.read.parquet(f"{sample}/ledger_txn.parquet")
    ledger_rows.repartition(3).write.parquet(f"{workdir}/ledger_txn.parquet")
    for table in ("account", "bank_user"):
        spark.read.parquet(f"{sample}/{table}.parquet").write.parquet(f"{workdir}/{table}.parquet")
    one = jobs.stream_ledger_ingest(spark, sample)
    parts = jobs.stream_ledger_ingest(spark, workdir)
    assert one.count() == parts.count() > 0
    assert one.exceptAll(parts).count() == 0


def test_audit_rows_pair_by_microsecond(spark):
    noon = datetime(2025, 1, 1, 12)
    times = [noon, noon + timedelta(microseconds=100)]
    frames = {
        "ledger_txn": [(i, 1, 2, 10, t) for i, t in enumerate(times)],
        "account": [(1, 5)],
        "audit_log": [(10 + i, 5, "DEPOSIT", 10, t) for i, t in enumerate(reversed(times))],
    }
    columns = {
        "ledger_txn": ["id", "account_id", "type_id", "amount", "transaction_date"],
        "account": ["id", "owner"],
        "audit_log": ["id", "user_id", "type", "amount", "transaction_date"],
    }
    tables = {}
    for name, rows in frames.items():
        types = schema.struct(name)
        made = spark.createDataFrame(rows, columns[name])
        tables[name] = made.select(*[F.col(c).cast(types[c].dataType).alias(c) for c in columns[name]])
    found = reconcile.audit_reconciliation(Bank.from_frames(spark, **tables)).collect()
    assert {(r.transaction_id, r.audit_id, r.status) for r in found} == {(0, 11, "MATCHED"), (1, 10, "MATCHED")}


def test_card_limits_are_over_only_when_greater(spark):
    cards = spark.createDataFrame(
        [(1, 1, " metal", 5, 5, 5), (2, 1, "METAL", 6, 5, 6), (3, 9, "METAL", 9, 9, 9)],
        "id bigint, account_id bigint, type string, deposit_limit int, withdrawal_limit int, payment_limit int",
    )
    accounts = spark.createDataFrame([(1, 5, 5)], "id bigint, withdrawal_limit int, transfer_limit int")
    counts = reconcile.card_limit_counts(reconcile.cards_over_limit(Bank.from_frames(spark, bank_card=cards, account=accounts)))
    assert [tuple(r) for r in counts.collect()] == [("METAL", 2, 1, 0, 1, 1)]


def test_recipients_that_are_unknown_or_the_sender(spark):
    b = Bank.from_frames(
        spark,
        transfer=spark.createDataFrame(
            [(1, 1, 10, 5), (2, 1, 10, 6), (3, 1, 10, 77), (4, 2, 10, 5)],
            "id bigint, transaction_id bigint, amount int, user_destination_id bigint",
        ),
        ledger_txn=spark.createDataFrame(
            [(1, 1, 3, 12), (2, 1, 2, 12)], "id bigint, account_id bigint, type_id bigint, amount int"
        ),
        account=spark.createDataFrame([(1, 5)], "id bigint, owner bigint"),
        bank_user=spark.createDataFrame([(5,), (6,)], "id bigint"),
    )
    found = {(r.transfer_id, r.reason) for r in reconcile.transfer_detail_recipient_mismatch(b).collect()}
    assert found == {(1, "SELF"), (3, "UNKNOWN_RECIPIENT")}
