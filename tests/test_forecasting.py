"""The cash forecast: what it learns from, its comparison with a plain mean, and the next weeks."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import account, bank, txn
from ledgerlake.plans import forecasting, jobs
from ledgerlake.sources import writers
from ledgerlake.sources.tables import open_bank


def test_forecast_beats_the_mean_of_four_weeks(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = jobs.cash_demand_forecast(spark, data_dir, workdir).toPandas()
    daily = forecasting.daily_withdrawals(open_bank(spark, data_dir)).toPandas()
    start = daily.day.max() - dt.timedelta(27)
    before = daily[daily.day < start]
    recent = before[before.day >= start - dt.timedelta(28)].groupby("bank_id").amount.sum().astype(float) / 28
    assert len(rows) == 28 * before.bank_id.nunique() and (rows.forecast_amount >= 0).all()
    actual = rows.actual_amount.astype(float)
    plain = rows.bank_id.map(recent).fillna(0.0)
    assert ((rows.forecast_amount - actual) ** 2).sum() <= ((plain - actual) ** 2).sum()
    assert rows.actual_amount.sum() == daily[(daily.day >= start) & daily.bank_id.isin(before.bank_id)].amount.sum()
    coming = writers.read_table(spark, f"{workdir}/forecast").agg(F.min("day"), F.max("day")).first()
    assert tuple(coming) == (daily.day.max() + dt.timedelta(1), daily.day.max() + dt.timedelta(28))


def test_later_amounts_change_no_forecast_and_weekdays_are_learned(spark, workdir):
    """Made-up withdrawals of 100 on Mondays only; in one bank the last four weeks are ten times as large."""
    monday = dt.datetime(2024, 1, 1, 9)

    def forecast(last_factor, name):
        rows = [txn(i, 1, 1, 100 * (last_factor if i >= 36 else 1), monday + dt.timedelta(7 * i)) for i in range(40)]
        b = bank(spark, account=[account(1, 1)], ledger_txn=rows)
        return {r.day: r for r in forecasting.cash_demand_forecast(b, f"{workdir}/{name}").collect()}

    same, larger = forecast(1, "same"), forecast(10, "larger")
    assert {d: r.forecast_amount for d, r in same.items()} == {d: r.forecast_amount for d, r in larger.items()}
    assert all((r.forecast_amount > 90) == (d.weekday() == 0) for d, r in same.items()) and len(same) == 28
    assert forecasting.cash_demand_forecast(bank(spark), f"{workdir}/none").count() == 0
