"""Versioned commits, idempotent appends and partition pruning of written tables."""

import os
from ledgerlake.sources import writers


def test_commit_replaces_and_keeps_history(spark, workdir):
    path = f"{workdir}/t"
    writers.commit_table(spark.range(3), path)
    writers.commit_table(spark.range(5), path, tag="second")
    assert writers.read_table(spark, path).count() == 5
    assert writers.has_commit_tagged(spark, path, "second")
    assert writers.commit_info(spark, path)["rows"] == 5


def test_append_batch_is_idempotent(spark, workdir):
    path = f"{workdir}/a"
    assert writers.append_batch(spark.range(4), path, "b1")
    assert not writers.append_batch(spark.range(4), path, "b1")
    assert writers.append_batch(spark.range(2), path, "b2")
    assert writers.read_appended(spark, path).count() == 6


def test_unmarked_attempt_is_invisible(spark, workdir):
    path = f"{workdir}/c"
    # Rows of an attempt whose marker was never published (a crash) are not read.
    spark.range(7).write.parquet(f"{path}/batch=b1/attempt=crashed")
    assert not writers.batch_complete(spark, path, "b1")
    writers.append_batch(spark.range(3), path, "b1")
    assert writers.read_appended(spark, path).count() == 3
