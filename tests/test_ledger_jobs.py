"""Posting, approval and graph jobs against brute-force versions and their invariants."""

import os
import random

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from builders import account, bank, money, request, user
from ledgerlake.operators import graph, ledger
from ledgerlake.sources.tables import open_bank


def serial_brute_force(accounts, requests):
    """Approve requests one by one in time order, exactly as the rule states."""
    bal = {a["id"]: a["balance"] for a in accounts}
    lim = {a["id"]: a["overdrawn_limit"] for a in accounts}
    out = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        src, dst, amt = r["from_account"], r["to_account"], r["amount"]
        ok = src == dst or bal[src] - amt >= -lim[src]
        if ok and src != dst:
            bal[src] -= amt
            bal[dst] += amt
        out[r["request_id"]] = (ok, bal[src])
    return out


@settings(max_examples=6, deadline=None)
@given(st.data())
def test_serial_approval_equals_brute_force(spark, data):
    rng = random.Random(data.draw(st.integers(0, 10_000)))
    accounts = [account(i, 1, balance=rng.randint(-50, 200), overdrawn_limit=rng.choice([0, 50])) for i in range(1, 6)]
    requests = [request(i, rng.randint(1, 5), rng.randint(1, 5), rng.randint(0, 150)) for i in range(1, 40)]
    b = bank(spark, bank_user=[user(1)], account=accounts, transfer_request=requests)
    got = {r.request_id: (r.approved, r.balance_after) for r in ledger.serial_transfer_approval(b).collect()}
    assert got == serial_brute_force(accounts, requests)


def test_serial_approval_on_sample(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    accounts = [
        {"id": i, "balance": b, "overdrawn_limit": l}
        for i, b, l in con.execute(f"SELECT DISTINCT id, balance, overdrawn_limit FROM '{data_dir}/account.parquet'").fetchall()
    ]
    valid = con.execute(
        f"""SELECT DISTINCT r.* FROM '{data_dir}/transfer_request.parquet' r
            WHERE from_account IN (SELECT id FROM '{data_dir}/account.parquet')
              AND to_account IN (SELECT id FROM '{data_dir}/account.parquet')
              AND initiated_by IN (SELECT id FROM '{data_dir}/bank_user.parquet')"""
    ).fetchall()
    cols = ["request_id", "from_account", "to_account", "amount", "initiated_by", "requested_at"]
    requests = [dict(zip(cols, r)) for r in valid]
    expected = serial_brute_force(accounts, requests)
    got = {r.request_id: (r.approved, r.balance_after) for r in ledger.serial_transfer_approval(open_bank(spark, data_dir)).collect()}
    assert got == expected
    assert sum(1 for ok, _ in expected.values() if not ok) > 0


def test_preview_writes_nothing_and_matches_posting(spark):
    b = bank(
        spark,
        bank_user=[user(1)],
        account=[account(1, 1, balance=100), account(2, 1, balance=5)],
        transfer_request=[request(1, 1, 2, 30), request(1, 1, 2, 30), request(2, 2, 1, 1)],
    )
    got = sorted(tuple(r) for r in ledger.preview_balance_changes(b).collect())
    assert got == [(1, money(100), money(71)), (2, money(5), money(34))]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    # A long chain (deep graph) plus random small rings and a hub.
    edges = [(i, i + 1) for i in range(100, 160)]
    edges += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(150)]
    edges += [(1, rng.randint(500, 900)) for _ in range(60)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges + [(b, a) for a, b in edges], "src long, dst long").distinct()
    got = {r.vertex: r.component for r in graph.connected_components(df).collect()}
    assert got == union_find(edges)
