"""Approval in slices against a plain loop."""

import random

import pytest
from pyspark.sql import functions as F

from builders import account, bank, money, request, user
from ledgerlake.operators import approval, ledger


def one_by_one(accounts, requests):
    have = {a["id"]: a["balance"] for a in accounts}
    limit = {a["id"]: a["overdrawn_limit"] for a in accounts}
    decisions = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        source, target, amount = r["from_account"], r["to_account"], r["amount"]
        ok = source == target or have[source] - amount >= -limit[source]
        if ok:
            have[source] -= amount
            have[target] += amount
        decisions[r["request_id"]] = ok
    return decisions


@pytest.mark.parametrize("slice_requests", [1, 7, 1000])
def test_slices_carry_balances(spark, slice_requests):
    """A busy account near its limit, rings of poor accounts and some that always pay."""
    rng = random.Random(slice_requests)
    accounts = [account(i, 1, balance=rng.choice([0, 20, 100, 10**6]), overdrawn_limit=rng.choice([0, 30])) for i in range(1, 30)]
    requests = [
        request(i, rng.choice([1, rng.randint(1, 29)]), rng.randint(1, 29), rng.choice([0, 1, 15, 60.5])) for i in range(1, 90)
    ]
    if slice_requests == 1:
        requests = requests[:14]
    b = bank(spark, bank_user=[user(1)], account=accounts, transfer_request=requests)
    numbered = approval.number_requests(ledger.valid_requests(b), ledger.REQUEST_ORDER)
    got = approval.decide(numbered, b.accounts("balance", "overdrawn_limit"), slice_requests)
    decisions = {r.request_id: r.approved for r in got.collect()}
    assert decisions == one_by_one(accounts, requests)
    assert len(set(decisions.values())) == 2


def test_accounts_that_always_pay_are_not_replayed(spark):
    accounts = [account(1, 1, balance=100), account(2, 1, balance=10), account(3, 1)]
    requests = [request(1, 1, 2, 60), request(2, 1, 3, 40), request(3, 2, 3, 11), request(4, 3, 3, 500)]
    b = bank(spark, bank_user=[user(1)], account=accounts, transfer_request=requests)
    numbered = approval.number_requests(ledger.valid_requests(b), ledger.REQUEST_ORDER)
    tight = approval.tight_accounts(numbered, b.accounts("balance", "overdrawn_limit"))
    assert [r.id for r in tight.collect()] == [2]
    got = {r.request_id: (r.approved, r.balance_after) for r in ledger.serial_transfer_approval(b).collect()}
    assert got == {1: (True, money(40)), 2: (True, money(0)), 3: (True, money(59)), 4: (True, money(51))}
    assert approval.decide(numbered.limit(0), b.accounts("balance", "overdrawn_limit")).filter(F.col("approved")).count() == 0
