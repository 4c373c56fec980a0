"""Jobs without one exact answer: held-out accuracy, replay safety and round trips."""

import datetime as dt
import os
import random

from builders import account, bank, txn, user
from ledgerlake.operators import anomaly


def test_anomaly_model_finds_injected_outliers(spark):
    # Made-up history: each client withdraws around its own typical amount; in the
    # last weeks some withdrawals are replaced by amounts far above that habit.
    rng = random.Random(11)
    users, accounts, rows, injected = [], [], [], set()
    start = dt.datetime(2024, 1, 1)
    i = 0
    for c in range(1, 31):
        users.append(user(c))
        accounts.append(account(c, c))
        typical = rng.choice([20, 60, 150, 400, 1200])
        for day in range(0, 400, 4):
            i += 1
            amount = round(typical * rng.uniform(0.7, 1.3))
            if day >= 320 and rng.random() < 0.15:
                amount = typical * 25
                injected.add(i)
            rows.append(txn(i, c, 1, amount, start + dt.timedelta(days=day, hours=c)))
    b = bank(spark, bank_user=users, account=accounts, ledger_txn=rows)
    scored = anomaly.withdrawal_anomaly_model(b, holdout_days=80).collect()
    flagged = {r.transaction_id for r in scored if r.is_anomaly}
    assert injected and scored
    recall = len(flagged & injected) / len(injected)
    normal = [r for r in scored if r.transaction_id not in injected]
    false_rate = sum(1 for r in normal if r.is_anomaly) / len(normal)
    assert recall >= 0.95 and false_rate <= 0.02
