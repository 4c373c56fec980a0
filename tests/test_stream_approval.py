"""Approval of arriving requests against a loop over their ids."""

import random

from pyspark.sql import functions as F

from builders import T0, account, bank, frame, request, txn, user
from ledgerlake.sources import writers
from ledgerlake.streaming import transfers


def test_decisions_do_not_depend_on_micro_batches(spark, workdir, monkeypatch):
    monkeypatch.setattr(transfers, "FOLD_AFTER", 2)
    rng = random.Random(3)
    accounts = [account(i, 1, balance=rng.choice([0, 40, 90]), overdrawn_limit=rng.choice([0, 20])) for i in range(1, 7)]
    # Times run against the ids, and one request comes again in a later file.
    requests = [request(i, rng.randint(1, 6), rng.randint(1, 7), rng.randint(0, 60), when=T0.replace(second=59 - i)) for i in range(1, 31)]
    b = bank(spark, bank_user=[user(1)], account=accounts, ledger_txn=[txn(100, 1, 1, 1)])

    have, decisions, unknown = {a["id"]: a["balance"] for a in accounts}, {}, set()
    limit = {a["id"]: a["overdrawn_limit"] for a in accounts}
    for r in requests:
        source, target = r["from_account"], r["to_account"]
        if target == 7:
            unknown.add(r["request_id"])
            continue
        ok = source == target or have[source] - r["amount"] >= -limit[source]
        if ok:
            have[source] -= r["amount"]
            have[target] += r["amount"]
        decisions[r["request_id"]] = (ok, have[source])
    assert {ok for ok, _ in decisions.values()} == {True, False} and unknown

    for name, cuts in (("whole", [(0, 30)]), ("parts", [(0, 9), (8, 20), (20, 30)])):
        landing, out = f"{workdir}/{name}", f"{workdir}/{name}-out"
        for n, (a, z) in enumerate(cuts):
            part = frame(spark, "transfer_request", requests[a:z]).coalesce(1)
            part.write.mode("append").parquet(f"{landing}/transfer_request.parquet")
            # Each part is handled by a run of its own, as after a restart.
            result = transfers.stream_transfer_approval(spark, landing, b, out)
        assert {r.request_id: (r.approved, r.balance_after) for r in result.collect()} == decisions
        posted = writers.read_appended(spark, f"{out}/ledger_txn").orderBy("id").collect()
        approved = [i for i, (ok, _) in decisions.items() if ok]
        assert [(r.id, r.request_id) for r in posted] == list(enumerate(approved, start=101))
        assert writers.read_appended(spark, f"{out}/audit_log").count() == len(approved)
        refused = writers.read_appended(spark, f"{out}/quarantine")
        assert {r.request_id for r in refused.filter(F.col("reason") == "UNKNOWN_TO_ACCOUNT").collect()} == unknown
        assert refused.count() == 30 - len(approved)
