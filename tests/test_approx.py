"""Approximate jobs stay within their stated error of the exact answer."""

import math
import os

import duckdb
import pytest

from ledgerlake.operators import approx
from ledgerlake.sources.tables import open_bank


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_active_clients_within_ten_percent(spark, data_dir):
    exact = dict(
        duckdb.sql(
            f"""SELECT strftime(l.transaction_date, '%Y-%m'), count(DISTINCT a.owner)
                FROM '{data_dir}/ledger_txn.parquet' l JOIN '{data_dir}/account.parquet' a ON a.id = l.account_id
                GROUP BY 1"""
        ).fetchall()
    )
    got = {r.month: r.active_clients_estimate for r in approx.approx_active_clients_by_month(open_bank(spark, data_dir)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.1 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, data_dir):
    con = duckdb.connect()
    got = approx.approx_amount_quantiles_by_type(open_bank(spark, data_dir)).collect()
    for r in got:
        amounts = sorted(
            a for (a,) in con.execute(
                f"SELECT amount FROM (SELECT DISTINCT * FROM '{data_dir}/ledger_txn.parquet') WHERE type_id = {r.type_id}"
            ).fetchall()
        )
        n = len(amounts)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in amounts
            lo = sum(1 for a in amounts if a < value)
            hi = sum(1 for a in amounts if a <= value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_busiest_accounts_bounds(spark, data_dir):
    counts = dict(
        duckdb.sql(f"SELECT account_id, count(*) FROM (SELECT DISTINCT * FROM '{data_dir}/ledger_txn.parquet') GROUP BY 1").fetchall()
    )
    n = sum(counts.values())
    got = {r.account_id: r.estimated_count for r in approx.approx_busiest_accounts(open_bank(spark, data_dir)).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts.get(a, 0) >= 0.005 * n for a in got)
    assert all(abs(got[a] - counts[a]) <= 0.005 * n for a in got)


def test_sample_rates_and_repeatability(spark, data_dir):
    b = open_bank(spark, data_dir)
    sample = approx.sample_ledger_by_type(b)
    again = approx.sample_ledger_by_type(open_bank(spark, data_dir))
    ids = [r.id for r in sample.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.id for r in again.collect())
    per_type = dict(duckdb.sql(f"SELECT type_id, count(*) FROM (SELECT DISTINCT * FROM '{data_dir}/ledger_txn.parquet') GROUP BY 1").fetchall())
    kept = {}
    for r in sample.collect():
        kept[r.type_id] = kept.get(r.type_id, 0) + 1
    for t, n in per_type.items():
        p = {1: 0.01, 2: 0.01, 3: 0.05}.get(t, 0.5)
        assert abs(kept.get(t, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1e-9
