"""Closing the day, merging clients, and batches that repeat earlier requests."""

import datetime as dt

import pytest

from builders import account, bank, money, request, txn, user
from ledgerlake.plans import closing, merging
from ledgerlake.sources import writers


def small_bank(spark, requests):
    return bank(
        spark,
        bank_user=[user(1), user(2)],
        account=[account(1, 1, balance=100), account(2, 2, balance=-5, stock_value=9, bank_id=7), account(3, 2, bank_id=7)],
        ledger_txn=[txn(40, 1, 2, 5)],
        stock_market=[{"id": 1, "stock_name": "A", "unit_value": money(2), "evolution_daily": money(0)}],
        portfolio=[
            {"id": 1, "account_id": 3, "stock_market_id": 1, "stock_name": "old", "unit_value": money(1), "nb_shares": 4, "total_stock_value": money(4)},
            {"id": 2, "account_id": 3, "stock_market_id": 9, "stock_name": "gone", "unit_value": money(1), "nb_shares": 4, "total_stock_value": money(4)},
        ],
        transfer_request=requests,
    )


REQUESTS = [request(1, 1, 3, 70), request(2, 1, 3, 40), request(3, 3, 2, 70), request(4, 1, 99, 1)]


def sheet(df):
    return {r.bank_id: tuple(map(float, r[1:])) for r in df.collect()}


def test_close_posts_covered_transfers_and_values_positions(spark, workdir):
    got = sheet(closing.end_of_day_close(small_bank(spark, REQUESTS), workdir))
    assert got == {1: (1, 100, 30, 0, 0), 7: (2, -5, 65, 8, 0)}
    refused = {(r.request_id, r.reason) for r in writers.read_together(spark, workdir, "quarantine").collect()}
    assert refused == {(2, "INSUFFICIENT_FUNDS"), (4, "UNKNOWN_TO_ACCOUNT")}
    positions = {r.id: (r.stock_name, r.total_stock_value) for r in writers.read_together(spark, workdir, "portfolio").collect()}
    assert positions == {1: ("A", money(8)), 2: ("gone", money(4))}
    # The next day's requests hold today's too; they are not posted again.
    later = small_bank(spark, REQUESTS + [request(5, 2, 1, 15)])
    assert sheet(closing.end_of_day_close(later, workdir, day="next")) == {1: (1, 30, 45, 0, 0), 7: (2, 65, 50, 8, 0)}
    posted = writers.read_all_together(spark, workdir, "ledger_txn").orderBy("id").collect()
    assert [(r.id, r.request_id) for r in posted] == [(41, 1), (42, 3), (43, 5)]
    assert sheet(closing.end_of_day_close(later, workdir)) == got


def test_a_stopped_close_shows_nothing(spark, workdir, monkeypatch):
    b = small_bank(spark, REQUESTS)
    write = writers._write_observed

    def stops(df, path, partition_by):
        if path.endswith("/account"):
            raise OSError("stopped for the test")
        return write(df, path, partition_by)

    monkeypatch.setattr(writers, "_write_observed", stops)
    with pytest.raises(OSError):
        closing.end_of_day_close(b, workdir)
    assert writers.current_version(spark, workdir) is None
    monkeypatch.setattr(writers, "_write_observed", write)
    closing.end_of_day_close(b, workdir)
    assert writers.read_all_together(spark, workdir, "ledger_txn").count() == 2


def test_merged_clients_keep_everything(spark, workdir):
    when = dt.datetime(2025, 1, 1)
    b = bank(
        spark,
        bank_user=[user(5, email="ana@b.test"), user(3, email=" ANA@b.test"), user(4, email="Ána@b.test"), user(1, email=" "), user(2, email="")],
        account=[account(1, 5), account(2, 3), account(3, 4), account(3, 4), account(4, 1), account(5, 77)],
        transfer=[{"id": 1, "transaction_id": 1, "amount": money(1), "reference": "r", "user_destination_id": 5, "transaction_date": when}],
        audit_log=[{"id": i, "user_id": u, "type": "DEPOSIT", "amount": None, "transaction_date": when} for i, u in ((1, 4), (2, 5), (3, 3))],
        transfer_request=[request(1, 1, 2, 5, by=3)],
    )
    got = merging.merge_duplicate_clients(b, workdir).collect()
    assert [tuple(r) for r in got] == [(3, [4, 5], 2, 1, 2, 0, 3)]
    names = [*merging.CLIENT_REFERENCES, "bank_user"]
    merged = b.with_tables(**{t: writers.read_together(spark, f"{workdir}/tables", t) for t in names})
    assert sorted(r.id for r in merged.raw("bank_user").collect()) == [1, 2, 3]
    assert sorted((r.id, r.owner) for r in merged.raw("account").collect()) == [(1, 3), (2, 3), (3, 3), (4, 1), (5, 77)]
    assert merging.merge_duplicate_clients(merged, f"{workdir}/again").count() == 0
