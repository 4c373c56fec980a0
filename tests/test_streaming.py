"""Streaming jobs: split arrivals, replays and restarts give the batch answer."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

import compare
from builders import frame, money, txn
from ledgerlake.sources import writers
from ledgerlake.streaming import jobs as streams
from ledgerlake.sources.tables import open_bank


def land_in_slices(src: str, landing: str, table: str, slices: int, key: str, repeat_slice: int | None = None):
    """Write a table as several files in key order, optionally landing one slice twice (a retry)."""
    os.makedirs(landing, exist_ok=True)
    t = pq.read_table(src).sort_by(key)
    step = -(-t.num_rows // slices)
    for i in range(slices):
        pq.write_table(t.slice(i * step, step), os.path.join(landing, f"{table}-{i:03d}.parquet"))
    if repeat_slice is not None:
        pq.write_table(t.slice(repeat_slice * step, step), os.path.join(landing, f"{table}-{slices:03d}.parquet"))


@pytest.fixture()
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


def _landing(workdir, name):
    path = os.path.join(workdir.replace("file:", ""), name)
    return path


def _batches(spark, out):
    return len(writers._list_names(spark, f"{out}/_checkpoint/commits"))


def test_ledger_ingest_restart_and_replay(spark, sample, workdir):
    landing = _landing(workdir, "landing")
    land_in_slices(f"{sample}/ledger_txn.parquet", landing, "ledger_txn", 4, "id", repeat_slice=1)
    out = f"{workdir}/ingest"
    b = open_bank(spark, sample)
    streams.stream_ledger_ingest(spark, landing, b.raw("account"), out, file_glob="ledger_txn-*.parquet", batch_bytes=1)
    # Restart on the same checkpoint with nothing new: no row is written twice.
    result = streams.stream_ledger_ingest(spark, landing, b.raw("account"), out, file_glob="ledger_txn-*.parquet", batch_bytes=1)
    ok, msg = compare.compare(result, sample, "stream_ledger_ingest")
    assert ok, msg
    assert result.count() == result.select("id").distinct().count()


def test_hourly_volume_drops_only_rows_behind_the_watermark(spark, workdir):
    def day(d, minute=0):
        return datetime(2024, 3, d, 10, minute)

    arrivals = [
        [txn(1, 1, 2, 10, day(10)), txn(2, 1, 2, 5, day(10, 59)), txn(3, 1, 1, 7, day(10))],
        # A late row that still counts, and a repeat.
        [txn(5, 1, 2, 3, day(9)), txn(1, 1, 2, 10, day(10))],
        # More than two days behind the first file, so dropped; the other row closes every hour before it.
        [txn(4, 1, 2, 99, day(7)), txn(6, 1, 2, 1, day(20))],
    ]
    landing = _landing(workdir, "landing")
    os.makedirs(landing)
    for n, rows in enumerate(arrivals):
        path = os.path.join(landing, f"ledger_txn-{n}.parquet")
        pq.write_table(frame(spark, "ledger_txn", rows).toArrow(), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    # Together or one by one, the files give the same hours.
    for name, size, batches in (("together", {}, 1), ("single", {"batch_bytes": 1}, 3)):
        root = f"{workdir}/{name}"
        hourly = streams.stream_hourly_volume_watermarked(spark, landing, root, file_glob="ledger_txn-*.parquet", **size)
        got = {(r.hour_start, r.type_id): (r.txn_count, r.total_amount) for r in hourly.collect()}
        assert hourly.count() == len(got)
        assert got == {(day(10), 2): (2, money(15)), (day(10), 1): (1, money(7)), (day(9), 2): (1, money(3))}
        assert _batches(spark, root) == batches
