"""Job entry points: ``job(spark, data_dir) -> DataFrame``.

Each job opens the bank's tables in ``data_dir`` and runs one operator with
its default parameters.  Jobs that write take their output folder from the
session's shared folder (``spark.checkpoint.dir``) unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import anomaly, approx, fraud, graph, integrity, ledger, near_matches, reconcile, reports, returning
from ledgerlake.plans import closing, curation, forecasting, merging, posting
from ledgerlake.session import new_run_dir
from ledgerlake.sources.tables import open_bank
from ledgerlake.streaming import jobs as streams
from ledgerlake.streaming import transfers


def transactions_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_with_owner(open_bank(spark, data_dir))


def top_clients_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_clients_by_volume(open_bank(spark, data_dir))


def top_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_depositors(open_bank(spark, data_dir))


def monthly_deposit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_deposit_trend(open_bank(spark, data_dir))


def account_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_ranking(open_bank(spark, data_dir))


def account_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_activity_histogram(open_bank(spark, data_dir))


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_dashboard(open_bank(spark, data_dir))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_balances(open_bank(spark, data_dir))


def monthly_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_kpi_history(open_bank(spark, data_dir))


def client_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_monthly_summary(open_bank(spark, data_dir))


def daily_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_volume_by_type(open_bank(spark, data_dir))


def net_flow_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_flow_by_client(open_bank(spark, data_dir))


def volume_by_bank_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_by_bank_currency(open_bank(spark, data_dir))


def client_360_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_360_profile(open_bank(spark, data_dir))


def client_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_cohort_activity(open_bank(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dormant_accounts(open_bank(spark, data_dir))


def overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overdrawn_accounts(open_bank(spark, data_dir))


def status_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_normalization(open_bank(spark, data_dir))


def wealth_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wealth_deciles(open_bank(spark, data_dir))


def portfolio_exposure_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.portfolio_exposure_by_stock(open_bank(spark, data_dir))


def top_transfer_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_transfer_recipients(open_bank(spark, data_dir))


def transfer_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transfer_pair_summary(open_bank(spark, data_dir))


def suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.suspicious_transactions(open_bank(spark, data_dir))


def withdrawal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.withdrawal_outliers(open_bank(spark, data_dir))


def monthly_behavior_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.monthly_behavior_anomalies(open_bank(spark, data_dir))


def duplicate_posting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.duplicate_posting_check(open_bank(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.late_arrivals_report(open_bank(spark, data_dir))


def withdrawal_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.withdrawal_anomaly_model(open_bank(spark, data_dir))


def transfer_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.transfer_graph_components(open_bank(spark, data_dir))


def approx_active_clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_clients_by_month(open_bank(spark, data_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles_by_type(open_bank(spark, data_dir))


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_busiest_accounts(open_bank(spark, data_dir))


def sample_ledger_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_ledger_by_type(open_bank(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_not_null(open_bank(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_primary_keys(open_bank(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_unique(open_bank(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(open_bank(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_domains(open_bank(spark, data_dir))


def check_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_column_bounds(open_bank(spark, data_dir))


def email_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.email_collision_groups(open_bank(spark, data_dir))


def validate_bank_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.validate_bank_tables(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "validate"))


def dedupe_raw_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.dedupe_raw_rows(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "dedupe"))


def load_bank_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.load_bank_tables(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "load"))


def write_partitioned_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.write_partitioned_ledger(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "ledger"))


def monthly_account_statement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.monthly_account_statement(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "statements"))


def refresh_account_stock_values(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.refresh_account_stock_values(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "stock-values"))


def refresh_portfolio_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.refresh_portfolio_prices(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "portfolio"))


def upsert_users_by_email(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.upsert_users_by_email(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "users"))


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.apply_column_defaults(open_bank(spark, data_dir))


def incremental_client_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.incremental_client_totals(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "totals"))


def transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.transaction_details(open_bank(spark, data_dir))


def detail_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.detail_amount_mismatches(open_bank(spark, data_dir))


def card_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.card_current_rates(open_bank(spark, data_dir))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.audit_reconciliation(open_bank(spark, data_dir))


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.portfolio_valuation(open_bank(spark, data_dir))


def transfer_request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.transfer_request_quarantine(open_bank(spark, data_dir))


def apply_balance_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.stand_in_balance_update(open_bank(spark, data_dir))


def preview_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.preview_balance_changes(open_bank(spark, data_dir))


def assign_sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.assign_sequential_ids(open_bank(spark, data_dir))


def append_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.append_audit_log(open_bank(spark, data_dir))


def overdraft_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.overdraft_breaches(open_bank(spark, data_dir))


def serial_transfer_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.serial_transfer_approval(open_bank(spark, data_dir))


def running_account_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.running_account_flow(open_bank(spark, data_dir))


def post_transfer_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return posting.post_transfer_batch(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "posting"))


def resume_transfer_batch(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Finish a posting run whose output folder ``out_dir`` an earlier run left part way."""
    return posting.resume_transfer_batch(open_bank(spark, data_dir), out_dir)


def stream_ledger_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    b = open_bank(spark, data_dir)
    return streams.stream_ledger_ingest(spark, data_dir, b.raw("account"), out_dir or new_run_dir(spark, "ledger-stream"))


def stream_audit_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return streams.stream_audit_ingest(spark, data_dir, out_dir or new_run_dir(spark, "audit-stream"))


def stream_suspicious_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    b = open_bank(spark, data_dir)
    return streams.stream_suspicious_transactions(spark, data_dir, b, out_dir or new_run_dir(spark, "alert-stream"))


def stream_client_monthly_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    b = open_bank(spark, data_dir)
    return streams.stream_client_monthly_totals(spark, data_dir, b, out_dir or new_run_dir(spark, "totals-stream"))


def stream_withdrawal_outliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    b = open_bank(spark, data_dir)
    return streams.stream_withdrawal_outliers(spark, data_dir, b, out_dir or new_run_dir(spark, "outlier-stream"))


def stream_transfer_posting(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    b = open_bank(spark, data_dir)
    return transfers.stream_transfer_posting(spark, data_dir, b, out_dir or new_run_dir(spark, "posting-stream"))


def stream_hourly_volume_watermarked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return streams.stream_hourly_volume_watermarked(spark, data_dir, out_dir or new_run_dir(spark, "hourly-stream"))


def nightly_report_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.plans import nightly

    return nightly.nightly_report_suite(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "nightly"))


def bank_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.bank_limit_breaches(open_bank(spark, data_dir))


def transfer_detail_recipient_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.transfer_detail_recipient_mismatch(open_bank(spark, data_dir))


def card_limit_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.card_limit_review(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "card-limits"))


def write_accounts_by_owner(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.write_accounts_by_owner(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "accounts"))


def withdrawal_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.withdrawal_rate_summary(open_bank(spark, data_dir))


def third_party_initiators(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.third_party_initiators(open_bank(spark, data_dir))


def portfolio_daily_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.portfolio_daily_revaluation(open_bank(spark, data_dir))


def post_approved_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return posting.post_approved_transfers(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "approved"))


def insert_missing_details(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.insert_missing_details(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "details"))


def client_fraud_cases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return curation.client_fraud_cases(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "cases"))


def end_of_day_close(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return closing.end_of_day_close(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "close"))


def merge_duplicate_clients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return merging.merge_duplicate_clients(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "merge"))


def cash_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return forecasting.cash_demand_forecast(open_bank(spark, data_dir), out_dir or new_run_dir(spark, "cash"))


def stream_transfer_approval(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    b = open_bank(spark, data_dir)
    return transfers.stream_transfer_approval(spark, data_dir, b, out_dir or new_run_dir(spark, "approval-stream"))


def audit_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_matches.audit_near_matches(open_bank(spark, data_dir))


def returning_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return returning.returning_transfers(open_bank(spark, data_dir))
