"""Slice by slice, the report equals a check of all rows at once."""

import random

import pytest
from pyspark.sql import functions as F

from builders import T0, account, bank, frame, money, request, txn, user
from ledgerlake import schema
from ledgerlake.operators import integrity
from ledgerlake.plans import key_checks
from ledgerlake.sources import writers


def invented_rows(rng):
    """Rows made up for the test, with clashing ids, references and texts."""
    ledger = [txn(i, rng.choice([1, 2, 9]), rng.choice([1, 3, 4]), 5) for i in range(1, 31)]
    ledger += [ledger[3], {**ledger[7], "amount": money(6)}]
    references = ["TRF-1", "trf-1", "TRF-2", "trf-Á", "TRF-a", "TRF-3 ", "TRF-3", "Æ", "ae"]
    transfer = [
        {"id": i, "transaction_id": rng.randint(1, 34), "amount": money(1), "reference": rng.choice(references + [f"r{i}"] * 9),
         "user_destination_id": rng.choice([1, 2, 5]), "transaction_date": T0}
        for i in range(1, 25)
    ]
    withdrawal = [{"id": i, "transaction_id": rng.randint(1, 60), "amount": money(1), "rate": money(0), "transaction_date": T0} for i in range(1, 20)]
    audit = [{"id": i, "user_id": rng.choice([1, 7]), "type": "DEPOSIT", "amount": None, "transaction_date": T0} for i in (1, 2, 2, 3)]
    requests = [request(i, rng.choice([1, 8]), 2, 5, by=rng.choice([1, 6])) for i in (1, 2, 3, 3)]
    return {"ledger_txn": ledger, "transfer": transfer, "withdrawal": withdrawal, "audit_log": audit, "transfer_request": requests}


@pytest.mark.parametrize("seed", [1, 2])
def test_slices_equal_a_full_check(spark, workdir, monkeypatch, seed):
    monkeypatch.setattr(key_checks, "KEYS_PER_FOLDER", 7)
    rng = random.Random(seed)
    rows = invented_rows(rng)
    complete = {"bank_user": [user(1), user(2)], "account": [account(1, 1), account(2, 2)]}
    b = bank(spark, **rows, **complete)
    waiting = {t: sorted(r, key=lambda x, t=t: x[schema.key_column(t)]) for t, r in rows.items()}
    number = 0
    while any(waiting.values()):
        part = {}
        for table in rng.sample(sorted(waiting), 3):
            size = rng.randint(5, 20)
            part[table], waiting[table] = frame(spark, table, waiting[table][:size]), waiting[table][size:]
        if number == 1:
            # A stop before the last write; the slice is then checked again.
            commit = writers.commit_table
            monkeypatch.setattr(writers, "commit_table", lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                key_checks.check_slice(b, part, workdir, str(number))
            monkeypatch.setattr(writers, "commit_table", commit)
        key_checks.check_slice(b, part, workdir, str(number))
        number += 1
    got = {tuple(r) for r in key_checks.key_report(b, workdir).collect()}
    rules = F.col("rule").isin("primary_key", "unique", "foreign_key") & F.col("table_name").isin(*key_checks.ARRIVING)
    want = {tuple(r) for r in integrity.validate_bank_tables(b).filter(rules).collect()}
    assert got == want and {rule for _, rule, _, _ in want} == {"primary_key", "unique", "foreign_key"}


def test_whole_rows_are_not_shuffled(spark, workdir, monkeypatch):
    """Of a slice, only keys, references and a hash of each row are kept, and that without a shuffle."""
    kept, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a: kept.append(df) or checkpoint(df, *a))
    rows = {"ledger_txn": [txn(1, 1, 1, 5), txn(1, 1, 1, 5), txn(2, 1, 1, 6)]}
    b = bank(spark, **rows, account=[account(1, 1)], bank_user=[user(1)])
    key_checks.check_slice(b, {"ledger_txn": frame(spark, "ledger_txn", rows["ledger_txn"])}, workdir, "0")
    assert key_checks.key_report(b, workdir).count() == 0
    assert [df.columns for df in kept] == [["id", "account_id", "type_id", "variant"]]
    assert "Exchange" not in kept[0]._jdf.queryExecution().toString()


def test_only_touched_folders_are_read(spark, workdir, monkeypatch):
    monkeypatch.setattr(key_checks, "KEYS_PER_FOLDER", 10)
    b = bank(spark, account=[account(1, 1)])
    key_checks.check_slice(b, {"ledger_txn": frame(spark, "ledger_txn", [txn(i, 1, 1, 5) for i in range(1, 100)])}, workdir, "0")
    keys = spark.createDataFrame([(95,), (97,)], "key bigint")
    stored = key_checks.KeySet(b, workdir, "ledger_txn", "id").stored(keys, "1")
    assert sorted(r.key for r in stored.collect()) == list(range(90, 100))
