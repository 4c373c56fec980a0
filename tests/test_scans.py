"""Distributed numbering and running aggregates equal their single-machine versions."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators.sequence import global_row_number, number_after, running_aggregate


def _skewed_rows(n, seed):
    rng = random.Random(seed)
    # A third of the rows on one hot key, the rest spread out; ties in the order column.
    return [
        (i, 1 if rng.random() < 0.34 else rng.randint(2, 40), rng.randint(0, 50), rng.randint(-500, 500))
        for i in range(n)
    ]


@pytest.mark.parametrize("parts", [1, 7])
def test_global_row_number_is_dense_and_ordered(spark, parts):
    rows = _skewed_rows(3000, 1)
    df = spark.createDataFrame(rows, "id long, k long, t long, v long").repartition(parts)
    got = global_row_number(df, [F.col("t"), F.col("id")], "rn").select("id", "rn").toPandas()
    expected = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["t", "id"]).reset_index(drop=True)
    expected["rn"] = range(1, len(expected) + 1)
    merged = expected.merge(got, on="id", suffixes=("", "_got"))
    assert len(merged) == len(rows)
    assert (merged["rn"] == merged["rn_got"]).all()


def test_number_after_starts_after_offset(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x long")
    got = sorted(tuple(r) for r in number_after(df, [F.col("x")], 100, "n").collect())
    assert got == [(1, 101), (2, 102), (3, 103)]


@pytest.mark.parametrize("parts", [1, 5, 16])
def test_keyed_running_sum_matches_pandas(spark, parts):
    rows = _skewed_rows(4000, 2)
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame(rows, "id long, k long, t long, v long")
        got = running_aggregate(df, ["t", "id"], "v", "run", F.floor(F.col("t") / 4), ["k"]).select("id", "run").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values(["k", "t", "id"])
    pdf["run"] = pdf.groupby("k")["v"].cumsum()
    merged = pdf.merge(got, on="id", suffixes=("", "_got"))
    assert len(merged) == len(rows) and (merged["run"] == merged["run_got"]).all()


def test_global_exclusive_running_max_matches_pandas(spark):
    rows = _skewed_rows(3000, 3)
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        df = spark.createDataFrame(rows, "id long, k long, t long, v long")
        got = running_aggregate(df, ["id"], "v", "hw", F.floor(F.col("id") / 700), how="max", inclusive=False).select("id", "hw").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pdf = pd.DataFrame(rows, columns=["id", "k", "t", "v"]).sort_values("id")
    pdf["hw"] = pdf["v"].cummax().shift(1)
    merged = pdf.merge(got, on="id", suffixes=("", "_got"))
    assert merged["hw_got"].isna().sum() == 1
    both = merged.dropna(subset=["hw"])
    assert (both["hw"] == both["hw_got"]).all()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 9), st.integers(-50, 50)), min_size=1, max_size=60))
def test_running_sum_property(spark, items):
    rows = [(i, k, t, v) for i, (k, t, v) in enumerate(items)]
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    got = dict((r.id, r.run) for r in running_aggregate(df, ["t", "id"], "v", "run", F.floor(F.col("t") / 4), ["k"]).collect())
    totals = {}
    for i, k, t, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        totals[k] = totals.get(k, 0) + v
        assert got[i] == totals[k]
