"""Results do not depend on how the input is partitioned; insert helpers keep their rules."""

import os

import pytest
from pyspark.sql import functions as F

from builders import account, bank, money, txn, user
from ledgerlake import schema
from ledgerlake.operators import loading, reports
from ledgerlake.sources.tables import Bank, open_bank


def repartitioned(spark, data_dir, parts):
    src = open_bank(spark, data_dir)
    return Bank.from_frames(spark, **{t: src.raw(t).repartition(parts) for t in schema.TABLES})


@pytest.mark.parametrize(
    "op", [reports.top_clients_by_volume, reports.monthly_deposit_trend,
           reports.wealth_deciles],
)
def test_partitioning_does_not_change_results(spark, data_root, op):
    data_dir = os.path.join(data_root, "sf0.001")
    one = sorted(map(tuple, op(repartitioned(spark, data_dir, 1)).collect()))
    many = sorted(map(tuple, op(repartitioned(spark, data_dir, 13)).collect()))
    assert one == many


def test_assign_ids_and_insert(spark):
    b = bank(spark, bank_user=[user(1)], account=[account(1, 1)], ledger_txn=[txn(7, 1, 2, 5), txn(9, 1, 2, 5)])
    new = spark.createDataFrame([(1, 3, "2.00"), (1, 1, "1.00")], "account_id long, type_id long, amount string").select(
        "account_id", "type_id", F.col("amount").cast("decimal(15,2)").alias("amount")
    )
    numbered = loading.assign_ids(new, b.raw("ledger_txn"), [F.col("amount")])
    assert sorted((r.amount, r.id) for r in numbered.collect()) == [(money("1.00"), 10), (money("2.00"), 11)]
    inserted = loading.insert_rows(b.raw("ledger_txn"), numbered, "ledger_txn", now=F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))
    assert inserted.count() == 4 and inserted.filter(F.col("transaction_date").isNull()).count() == 0
