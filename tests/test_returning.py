"""Returning transfers against following every chain."""

import datetime as dt
import random

import pytest

from builders import T0, account, bank, txn, user
from ledgerlake.operators import returning


def every_chain(edges, days=30):
    """``edges``: number to (sender, recipient, time)."""
    best = {}
    for first, (home, there, start) in edges.items():
        waiting = [(there, start, 1)]
        while waiting:
            here, at, steps = waiting.pop()
            for src, dst, later in edges.values():
                if src != here or later <= at or later - start > dt.timedelta(days=days):
                    continue
                if dst == home:
                    best[first] = min(best.get(first, (later, steps + 1)), (later, steps + 1))
                if steps < 3:
                    waiting.append((dst, later, steps + 1))
    return best


def found(spark, edges):
    clients = {c for src, dst, _ in edges.values() for c in (src, dst)} | {1}
    b = bank(
        spark,
        bank_user=[user(c) for c in clients],
        account=[account(100 + c, c) for c in clients],
        ledger_txn=[txn(i, 100 + src, 3, 5, at) for i, (src, _, at) in edges.items()],
        transfer=[{"id": 1000 + i, "transaction_id": i, "user_destination_id": dst} for i, (_, dst, _) in edges.items()] * 2,
    )
    rows = returning.returning_transfers(b).collect()
    assert len({r.transfer_id for r in rows}) == len(rows)
    return {r.transaction_id: (r.returned_at, r.steps) for r in rows}


@pytest.mark.parametrize("clients,transfers,hours", [(5, 40, 24), (12, 70, 1500), (30, 90, 1000)])
def test_equals_every_chain(spark, clients, transfers, hours):
    """Few clients give many ties and repeated pairs; client 1 takes part in a third of all transfers."""
    rng = random.Random(clients)
    edges = {}
    for i in range(1, transfers + 1):
        src, dst = rng.sample(range(1, clients + 1), 2)
        if i % 3 == 0:
            src, dst = rng.choice([(1, rng.randint(2, clients)), (rng.randint(2, clients), 1)])
        edges[i] = (src, dst, T0 + dt.timedelta(hours=rng.randint(0, hours)))
    expected = every_chain(edges)
    assert expected and found(spark, edges) == expected


def test_each_start_of_a_ring_and_the_last_moment(spark):
    """A ring of four goes round twice; the second ring closes exactly 30 days after it begins, the third a second later."""
    ring = {i + 1: (i % 4 + 1, (i + 1) % 4 + 1, T0 + dt.timedelta(hours=i)) for i in range(8)}
    edges = ring | {
        11: (11, 12, T0), 12: (12, 11, T0 + dt.timedelta(days=30)),
        21: (21, 22, T0), 22: (22, 21, T0 + dt.timedelta(days=30, seconds=1)),
        31: (31, 32, T0), 32: (32, 31, T0),
    }
    late = {i: (T0 + dt.timedelta(hours=i + 2), 4) for i in range(1, 6)}
    assert found(spark, edges) == late | {11: (T0 + dt.timedelta(days=30), 2)}


def test_no_transfers(spark):
    assert found(spark, {}) == {}
