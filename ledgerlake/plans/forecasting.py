"""Forecasting the cash that each bank's clients will withdraw.

Withdrawals of one bank are rare and uneven, so a bank's level is a long weighted
mean of its past days, newer days weighing more.  Weekdays may shift it.  Which
half-life to use, and whether weekdays help, is settled by testing every model on
earlier stretches of four weeks.  Sums are whole numbers, so a rerun gives the same
forecasts to the last digit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.sources import writers
from ledgerlake.sources.tables import Bank

HORIZON = 28
#: Days after which a day counts half, best guess first.
HALF_LIVES = (240, 120, 60)
#: Earlier stretches on which the models are tested.
TRIALS = 6
_UNIT = 1 << 20


def daily_withdrawals(b: Bank) -> DataFrame:
    """``bank_id, day, amount`` summed over the withdrawals of known accounts."""
    taken = b.ledger("account_id", "type_id", "amount", "transaction_date").filter(F.col("type_id") == schema.WITHDRAWAL)
    daily = taken.groupBy("account_id", F.to_date("transaction_date").alias("day")).agg(F.sum("amount").alias("amount"))
    banks = b.accounts("bank_id").select(F.col("id").alias("account_id"), "bank_id")
    return daily.join(banks, "account_id").groupBy("bank_id", "day").agg(F.sum("amount").cast("decimal(25,2)").alias("amount"))


def _weight(age: int, half_life: int) -> int:
    return round(_UNIT * 0.5 ** (age / half_life))


def forecasts(daily: DataFrame, first: dt.date, starts: list[dt.date]) -> DataFrame:
    """``start, bank_id, day, amounts``: each model's forecast of the four weeks from every start.

    A forecast learns from the days before its start only.  ``amounts`` holds one
    value for each half-life, then the same with weekdays taken into account.
    """
    spark = daily.sparkSession
    known = daily.withColumn("start", F.explode(F.array(*map(F.lit, starts)))).filter("day < start")
    cents = (F.col("amount") * 100).cast("decimal(30,0)")
    age = F.datediff("start", "day") - 1
    levels = known.groupBy("start", "bank_id").agg(
        *[F.sum(cents * F.round(F.pow(F.lit(0.5), age / h) * _UNIT).cast("decimal(8,0)")).alias(f"sum_{h}") for h in HALF_LIVES]
    )
    # What the calendar alone decides: total weights, and how often each weekday occurs.
    calendar = []
    for start in starts:
        days = [first + dt.timedelta(n) for n in range((start - first).days)]
        weights = [float(100 * sum(_weight(a, h) for a in range(len(days)))) for h in HALF_LIVES]
        calendar += [(start, d, len(days), sum(x.isoweekday() == d for x in days), weights) for d in range(1, 8)]
    calendar = spark.createDataFrame(calendar, "start date, weekday int, n_days int, n_weekday int, weights array<double>")
    weekday = (F.weekday("day") + 1).alias("weekday")
    totals = known.groupBy("start", weekday).agg(F.sum(cents).alias("on_weekday"))
    overall = totals.groupBy("start").agg(F.sum("on_weekday").alias("on_all"))
    share = (F.coalesce("on_weekday", F.lit(0)).cast("double") / F.col("n_weekday")) / (F.col("on_all").cast("double") / F.col("n_days"))
    season = calendar.join(totals, ["start", "weekday"], "left").join(overall, "start").select(
        "start", "weekday", "weights", F.when((F.col("n_weekday") > 0) & (F.col("on_all") > 0), share).otherwise(1.0).alias("season")
    )
    plain = [F.col(f"sum_{h}").cast("double") / F.col("weights")[i] for i, h in enumerate(HALF_LIVES)]
    days = levels.withColumn("day", F.explode(F.sequence("start", F.date_add("start", HORIZON - 1))))
    return days.select("*", weekday).join(F.broadcast(season), ["start", "weekday"]).select(
        "start", "bank_id", "day", F.array(*plain, *[p * F.col("season") for p in plain]).alias("amounts")
    )


def _best_model(daily: DataFrame, first: dt.date, test_start: dt.date) -> int:
    """The model with the smallest squared error over the stretches before ``test_start``."""
    starts = [test_start - dt.timedelta(HORIZON * k) for k in range(1, TRIALS + 1)]
    starts = [s for s in starts if (s - first).days >= HORIZON]
    if not starts:
        return 0
    tried = forecasts(daily, first, starts).join(daily.filter(F.col("day") < F.lit(test_start)), ["bank_id", "day"], "left")
    actual = F.coalesce("amount", F.lit(0)).cast("double")
    errors = tried.agg(*[F.sum(F.pow(F.col("amounts")[i] - actual, 2)) for i in range(2 * len(HALF_LIVES))]).first()
    # Rounded, so that the order in which errors are summed can't change the choice.
    return min(range(len(errors)), key=lambda i: (float(f"{errors[i] or 0:.9e}"), i))


def cash_demand_forecast(b: Bank, out_dir: str) -> DataFrame:
    """Forecast and actual withdrawals for each bank on the latest four weeks.

    Also writes ``<out_dir>/forecast``, the forecast for the four weeks to come.
    """
    path = f"{out_dir}/daily"
    writers.commit_table(daily_withdrawals(b), path)
    daily = writers.read_table(b.spark, path)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return b.spark.createDataFrame([], "bank_id bigint, day date, forecast_amount double, actual_amount decimal(25,2)")
    test_start, next_start = last - dt.timedelta(HORIZON - 1), last + dt.timedelta(1)

    def chosen(start: dt.date) -> DataFrame:
        model = _best_model(daily, first, start)
        return forecasts(daily, first, [start]).select("bank_id", "day", F.col("amounts")[model].alias("forecast_amount"))

    writers.commit_table(chosen(next_start), f"{out_dir}/forecast")
    return chosen(test_start).join(daily, ["bank_id", "day"], "left").select(
        "bank_id", "day", "forecast_amount", F.coalesce("amount", F.lit(0)).cast("decimal(25,2)").alias("actual_amount")
    )
