"""Hand-written cases for thresholds, ties, rounding, gaps and empty input."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import account, bank, money, request, txn, user
from ledgerlake.operators import integrity, ledger, loading, reports
from ledgerlake.functions.text import ci_ai


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_clients_ties_pooling_and_mean(spark):
    users = [user(i) for i in range(1, 14)]
    accts = [account(i, i) for i in range(1, 13)] + [account(100, 1)]
    ledger_rows = [txn(i, i, 2, 100) for i in range(2, 13)]  # clients 2..12 total 100 each
    # client 1 pools two accounts: 1.00 and 1.01 -> mean 1.01 (half up), total 2.01
    ledger_rows += [txn(50, 1, 2, "1.00"), txn(51, 100, 1, "1.01")]
    b = bank(spark, bank_user=users, account=accts, ledger_txn=ledger_rows)
    top = reports.top_clients_by_volume(b).collect()
    assert len(top) == 10
    assert [r.user_id for r in top] == list(range(2, 12))  # ties at 100: lower ids kept
    assert all(r.volume_rank == 1 for r in top)
    everyone = reports.top_clients_by_volume(b, n=20).collect()
    c1 = [r for r in everyone if r.user_id == 1][0]
    assert c1.total_amount == money("2.01") and c1.avg_amount == money("1.01") and c1.txn_count == 2
    assert c1.volume_rank == 12
    assert 13 not in [r.user_id for r in everyone]  # no transaction, no row


def test_top_depositors_only_deposits(spark):
    b = bank(
        spark,
        bank_user=[user(1), user(2)],
        account=[account(1, 1), account(2, 2)],
        ledger_txn=[txn(1, 1, 2, 10), txn(2, 1, 1, 1000), txn(3, 2, 2, 20), txn(4, 2, 2, 5)],
    )
    got = rows(reports.top_depositors(b), "user_id", "deposit_count", "total_deposited", "largest_deposit")
    assert got == [(2, 2, money(25), money(20)), (1, 1, money(10), money(10))]


def test_monthly_deposit_trend_gaps_and_zero_month(spark):
    jan, mar, apr, may = (dt.datetime(2024, m, 5) for m in (1, 3, 4, 5))
    b = bank(
        spark,
        bank_user=[user(1)],
        account=[account(1, 1)],
        ledger_txn=[txn(1, 1, 2, 100, jan), txn(2, 1, 2, 150, mar), txn(3, 1, 2, 0, apr), txn(4, 1, 2, 10, may)],
    )
    got = {r.month: (r.previous_volume, r.change_pct) for r in reports.monthly_deposit_trend(b).collect()}
    assert got["2024-01"] == (None, None)
    assert got["2024-03"] == (money(100), Decimal("50.00"))  # compares with January, not February
    assert got["2024-04"] == (money(150), Decimal("-100.00"))
    assert got["2024-05"] == (money(0), None)  # previous month totalled 0


def test_account_ranking_idle_rich_account_and_activity_rank(spark):
    b = bank(
        spark,
        bank_user=[user(1), user(2)],
        account=[account(1, 1, balance=1_000_000), account(2, 2, balance=10), account(3, 2, balance=5)],
        ledger_txn=[txn(i, 3, 2, 1) for i in range(1, 6)] + [txn(9, 2, 2, 1)],
    )
    got = rows(reports.account_ranking(b, n=2), "account_id", "txn_count", "wealth_rank", "activity_rank")
    assert got == [(1, 0, 1, 3), (2, 1, 2, 2)]  # busiest account 3 is outside the top 2 but still counts


def test_kpi_dashboard_empty_ledger(spark):
    b = bank(spark, bank_user=[user(1)], account=[account(1, 1)])
    got = dict(rows(reports.kpi_dashboard(b), "indicator", "value"))
    assert got == {
        "user_count": "1", "account_count": "1", "transaction_count": "0", "total_volume": None,
        "average_amount": None, "total_deposits": "0.00", "total_withdrawals": "0.00",
        "total_transfers": "0.00", "high_amount_count": "0",
    }


def test_kpi_dashboard_money_text(spark):
    b = bank(
        spark, bank_user=[user(1)], account=[account(1, 1)],
        ledger_txn=[txn(1, 1, 2, "5000.01"), txn(2, 1, 1, "0.50"), txn(2, 1, 1, "0.50")],
    )
    got = dict(rows(reports.kpi_dashboard(b), "indicator", "value"))
    assert got["transaction_count"] == "2"  # the repeated row counts once
    assert got["total_volume"] == "5000.51" and got["average_amount"] == "2500.26"
    assert got["high_amount_count"] == "1" and got["total_transfers"] == "0.00"


def test_defaults_fill_only_absent_columns(spark):
    batch = spark.createDataFrame([(1, 2, 3, None)], "id bigint, owner bigint, bank_id bigint, iban string")
    out = loading.apply_defaults(batch, "account").collect()[0]
    assert out.status == "active" and out.balance == money(0) and out.iban is None
    assert out.start_date == dt.date(2024, 1, 1)


def test_upsert_is_idempotent_and_keeps_first_id(spark):
    # Made-up client feed for the test.
    feed = bank(
        spark,
        bank_user=[user(5, email="Ann@x.test", age=30), user(9, email="ann@x.test", age=None), user(7, email=" ann@x.test")],
    ).raw("bank_user")
    once = loading.upsert_users_by_email(feed)
    twice = loading.upsert_users_by_email(feed, once)
    got = sorted(rows(once, "id", "email", "age"))
    assert got == [(5, "ann@x.test", None), (7, " ann@x.test", None)]
    assert sorted(rows(twice, "id", "email", "age")) == got


def test_self_transfer_and_unknown_destination(spark):
    b = bank(
        spark,
        bank_user=[user(1)],
        account=[account(1, 1, balance=100), account(2, 1, balance=0)],
        transfer_request=[request(1, 1, 1, 50), request(2, 1, 99, 10), request(3, 1, 2, 30)],
    )
    valid = [r.request_id for r in ledger.valid_requests(b).collect()]
    assert sorted(valid) == [1, 3]
    balances = dict(rows(ledger.posted_balances(b, ledger.valid_requests(b)), "account_id", "new_balance"))
    assert balances == {1: money(70), 2: money(30)}
    reasons = rows(ledger.transfer_request_quarantine(b), "request_id", "reason")
    assert reasons == [(2, "UNKNOWN_TO_ACCOUNT")]


@pytest.mark.parametrize("amount, breach", [("150.00", False), ("150.01", True)])
def test_overdraft_boundary(spark, amount, breach):
    b = bank(
        spark,
        bank_user=[user(1)],
        account=[account(1, 1, balance=100, overdrawn_limit=50), account(2, 1)],
        transfer_request=[request(1, 1, 2, amount)],
    )
    assert (len(ledger.overdraft_breaches(b).collect()) == 1) == breach
    approved = ledger.serial_transfer_approval(b).collect()[0].approved
    assert approved != breach


def test_integrity_cases(spark):
    b = bank(
        spark,
        bank_user=[user(1, email="A@x.test", sex="m"), user(2, email="a@x.test", sex=None), user(3, sex="X"),
                   user(4, email=" a@x.test", sex="F ")],
        bank_card=[{"id": 1, "number": "1", "account_id": 1, "type": "STANDARD", "deposit_limit": money(0),
                    "withdrawal_limit": money(0), "payment_limit": money(0), "transaction_country_rate": Decimal("1"),
                    "country_id": None}],
        account=[account(1, 1)],
    )
    unique = sorted(rows(integrity.check_unique(b).filter("table_name = 'bank_user'"), "row_id"))
    assert unique == [(1,), (2,)]  # case differs only; the padded email is another value
    assert integrity.check_foreign_keys(b).filter("table_name = 'bank_card'").count() == 0
    domains = sorted(rows(integrity.check_domains(b), "row_id"))
    assert domains == [(3,), (4,)]


def test_collation_equality(spark):
    df = spark.createDataFrame([("Émile",), ("emile",), ("emile ",)], "s string")
    keys = df.select(ci_ai("s").alias("k")).distinct().count()
    assert keys == 2


def test_balances_of_listed_accounts(spark):
    b = bank(spark, bank_user=[user(1)], account=[account(1, 1, balance=5), account(1, 1, balance=5), account(3, 1, balance=7)])
    ids = spark.createDataFrame([(1,), (1,), (3,), (99,)], "id bigint")
    got = sorted(rows(reports.account_balances_of(b, ids), "id", "balance"))
    assert got == [(1, money(5)), (3, money(7))]  # repeats once, unknown ids give nothing
    assert sorted(rows(reports.account_balances(b, ids=(1, 3, 99)), "id")) == [(1,), (3,)]
