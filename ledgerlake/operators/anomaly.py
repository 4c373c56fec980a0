"""A per-client model of normal withdrawals, used to score new ones.

The fixed z-score rule compares an amount with a mean and deviation that the
outlier itself inflates, and cannot score a client with one withdrawal.  This
model learns, from the withdrawals before a cut-off time, each client's median
and median absolute deviation of log-amounts (robust to the outliers it is
meant to find), shrinks clients with little history toward the bank-wide
figures, and scores every later withdrawal with a robust z-score.

Training is two ``groupBy`` passes with ``percentile_approx`` (a mergeable
quantile sketch), so the busiest client is still one partial aggregate per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.fraud import owned_withdrawals
from ledgerlake.sources.tables import Bank

MAD_TO_SIGMA = 1.4826


def _log_amount():
    return F.log1p(F.col("amount").cast("double"))


def train_withdrawal_model(history: DataFrame, accuracy: int = 1000) -> tuple[DataFrame, Column, Column]:
    """Per-client median and MAD of log(1 + amount), and the bank-wide pair.

    The bank-wide figures are scalar subqueries: one value each, computed once.
    """
    logged = history.withColumn("x", _log_amount())
    per_client = logged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", 0.5, accuracy).alias("median")
    )
    dev = logged.join(per_client.select("user_id", "median"), "user_id").withColumn(
        "d", F.abs(F.col("x") - F.col("median"))
    )
    mad = dev.groupBy("user_id").agg(F.percentile_approx("d", 0.5, accuracy).alias("mad"))
    g_median = logged.agg(F.percentile_approx("x", 0.5, accuracy)).scalar()
    g_mad = logged.agg(F.percentile_approx(F.abs(F.col("x") - g_median), 0.5, accuracy)).scalar()
    return per_client.join(mad, "user_id"), g_median, g_mad


def score_withdrawals_robust(
    recent: DataFrame,
    model: DataFrame,
    g_median: Column,
    g_mad: Column,
    prior_weight: float = 5.0,
    threshold: float = 3.5,
) -> DataFrame:
    """Robust z-score of each withdrawal against its client's (shrunk) model."""
    scored = recent.join(model, "user_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    w = n / (n + F.lit(prior_weight))
    median = w * F.coalesce(F.col("median"), g_median) + (1 - w) * g_median
    spread = w * F.coalesce(F.col("mad"), g_mad) + (1 - w) * g_mad
    sigma = F.greatest(spread * MAD_TO_SIGMA, F.lit(1e-6))
    score = (_log_amount() - median) / sigma
    return scored.select(
        "user_id",
        F.col("id").alias("transaction_id"),
        "amount",
        "transaction_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("history_count"),
        F.round(F.expm1(median), 2).alias("typical_amount"),
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomaly"),
    )


def withdrawal_anomaly_model(b: Bank, holdout_days: int = 90, threshold: float = 3.5) -> DataFrame:
    """Train on withdrawals before the last ``holdout_days`` and score the rest."""
    withdrawals = owned_withdrawals(b)
    cutoff = F.date_sub(F.to_date(withdrawals.agg(F.max("transaction_date")).scalar()), holdout_days).cast("timestamp_ntz")
    history = withdrawals.filter(F.col("transaction_date") < cutoff)
    recent = withdrawals.filter(F.col("transaction_date") >= cutoff)
    model, g_median, g_mad = train_withdrawal_model(history)
    return score_withdrawals_robust(recent, model, g_median, g_mad, threshold=threshold)
