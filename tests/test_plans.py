"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from ledgerlake import schema
from ledgerlake.operators import near_matches
from ledgerlake.plans import jobs
from ledgerlake.sources.tables import open_bank


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


REPORTS = [
    "transactions_with_owner", "top_clients_by_volume", "top_depositors", "monthly_deposit_trend",
    "account_ranking", "suspicious_transactions", "withdrawal_outliers", "monthly_behavior_anomalies",
    "kpi_dashboard", "client_monthly_summary", "net_flow_by_client", "running_account_flow",
    "late_arrivals_report", "transaction_details", "audit_reconciliation", "check_unique",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_row_at_a_time_python(spark, sample, name):
    plan = executed_plan(getattr(jobs, name)(spark, sample))
    assert "BatchEvalPython" not in plan


def test_type_filter_reaches_the_scan(spark, sample):
    plan = executed_plan(jobs.transactions_with_owner(spark, sample))
    scan = [line for line in plan.splitlines() if "ledger_txn.parquet" in line][0]
    assert "EqualTo(type_id,1)" in scan


def test_only_needed_columns_are_read(spark, sample):
    plan = executed_plan(jobs.top_clients_by_volume(spark, sample))
    scan = [line for line in plan.splitlines() if "ledger_txn.parquet" in line][0]
    schema = scan.split("ReadSchema:")[1]
    assert "amount" in schema and "transaction_date" not in schema and "type_id" not in schema


def test_dashboard_scans_the_ledger_once(spark, sample):
    plan = executed_plan(jobs.kpi_dashboard(spark, sample))
    assert sum(1 for line in plan.splitlines() if "FileScan" in line and "ledger_txn.parquet" in line) == 1


def test_global_rank_only_over_top_rows(spark, sample):
    plan = executed_plan(jobs.top_clients_by_volume(spark, sample))
    lines = plan.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [rank" in line)
    top = next(i for i, line in enumerate(lines) if "TakeOrderedAndProject" in line)
    assert window < top  # the unpartitioned window sits above the top-n cut


def test_running_flow_splits_busy_accounts(spark, sample):
    plan = executed_plan(jobs.running_account_flow(spark, sample))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Rows are summed within an account's bucket, and buckets by their totals; never all rows of an account.
    assert windows and all("_bucket" in line for line in windows)


def test_key_check_compares_whole_rows_of_repeated_keys_only(spark, sample):
    plan = executed_plan(jobs.check_primary_keys(spark, sample))
    assert plan.count("BroadcastHashJoin") >= len(schema.TABLES) and "SortMergeJoin" not in plan


def test_unmatched_operations_read_the_audit_trail_for_one_join_only(spark, sample):
    plan = executed_plan(near_matches.unmatched_operations(open_bank(spark, sample)))
    assert plan.count("FullOuter") == 1 and "LeftAnti" not in plan
