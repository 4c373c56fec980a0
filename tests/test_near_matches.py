"""Pairing by nearest time against taking the closest possible pair again and again."""

import datetime as dt
import random

import pytest

from builders import T0, account, bank, money, txn
from ledgerlake.operators import near_matches


def closest_first(ledger, audit, tolerance=5):
    possible = sorted(
        (abs(t["transaction_date"] - a["transaction_date"]), t["id"], a["id"])
        for t in ledger
        for a in audit
        if t["amount"] == a["amount"] and abs(t["transaction_date"] - a["transaction_date"]) <= dt.timedelta(seconds=tolerance)
    )
    used, pairs = set(), set()
    for _, t, a in possible:
        if not {("t", t), ("a", a)} & used:
            used |= {("t", t), ("a", a)}
            pairs.add((t, a))
    return pairs


@pytest.mark.parametrize("seconds", [6, 60, 1300])
def test_pairs_equal_closest_first(spark, seconds):
    """Crowded times give many ties; a long span crosses the ends of ranges."""
    rng = random.Random(seconds)
    start = T0.replace(minute=9, second=57)
    # Ledger rows stand at even and audit rows at odd half seconds, so that no pair is exact.
    ledger = [txn(i, 1, 2, rng.choice([5, 6]), start + dt.timedelta(seconds=rng.randint(0, seconds))) for i in range(1, 40)]
    audit = [
        {"id": i, "user_id": 8, "type": " deposit", "amount": rng.choice([money(5), money(6), None]),
         "transaction_date": start + dt.timedelta(seconds=rng.randint(0, seconds) + 0.5)}
        for i in range(1, 36)
    ]
    b = bank(spark, account=[account(1, 3)], ledger_txn=ledger, audit_log=audit)
    rows = near_matches.audit_near_matches(b).collect()
    assert {(r.transaction_id, r.audit_id) for r in rows if r.status == "NEAR_MATCH"} == closest_first(ledger, audit)
    assert sorted(r.transaction_id for r in rows if r.transaction_id) == list(range(1, 40))
    assert sorted(r.audit_id for r in rows if r.audit_id) == list(range(1, 36))
    for r in rows:
        assert r.status == ("NO_AUDIT" if r.audit_id is None else "NO_LEDGER" if r.transaction_id is None else "NEAR_MATCH")
        assert (r.owner_id, r.initiator_id) == (r.transaction_id and 3, r.audit_id and 8)
