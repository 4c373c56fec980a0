"""Subword encoding against the SentencePiece library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jobs, subwords

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as fh:
        return fh.read()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def invented_texts() -> list[str]:
    """Random texts made up for the test: few letters, so that merges compete, and odd characters."""
    rng = random.Random(4)
    alphabets = ["ab ", "theinro a", "=-- \t\n", "0123456789.,", "日本的是不 了", " ", " ▁x", "aé😀ß\x00 "]
    texts = ["".join(rng.choice(a) for _ in range(rng.randint(1, 80))) for a in alphabets for _ in range(300)]
    return ["", " ", " " * 33 + "x", " " * 100, "a" * 5000, "ab" * 3000 + " " * 4000, *texts]


def test_encoding_equals_the_library(model, library):
    texts = invented_texts()
    ids, counts = subwords.subwords(model).encode(texts)
    got = np.split(ids, np.cumsum(counts)[:-1])
    assert [g.tolist() for g in got] == library.encode(texts)


def test_decoding_equals_the_library_also_for_stray_bytes(model, library):
    rng = random.Random(5)
    lists = [[rng.choice([rng.randint(3, 258), rng.randint(259, 31999)]) for _ in range(rng.randint(0, 9))] for _ in range(2000)]
    flat = np.array([i for ids in lists for i in ids], dtype=np.int32)
    got = subwords.subwords(model).decode(flat, np.array([len(ids) for ids in lists]))
    assert [g.decode() for g in got] == [library.decode(ids) for ids in lists]


def test_slices_leave_no_text_out(spark, model, library, monkeypatch):
    texts = invented_texts()[::40] + [None, "", None]
    monkeypatch.setattr(subwords, "SLICE_IDS", 10)
    column = subwords.decode(model, F.col("ids"))
    docs = spark.createDataFrame([(t, library.encode(t or "")) for t in texts], "text string, ids array<int>").coalesce(1)
    assert all(r.back == library.decode(library.encode(r.text or "")) for r in docs.select("text", column.alias("back")).collect())


def test_columns_handle_nulls_and_empty_tables(spark, model, library):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "zwei Wörter"), (3, "zwei Wörter")], "doc_id int, text string")
    text = F.col("text")
    rows = docs.select(subwords.encode(model, text).alias("ids"), subwords.round_trip(model, text).alias("trip"))
    got = rows.select("ids", subwords.decode(model, F.col("ids")).alias("back"), "trip").collect()
    assert all((r.trip.ids, r.trip.text) == (r.ids, r.back) for r in got)
    assert [list(r.ids) for r in got] == [[], [], *[library.encode("zwei Wörter")] * 2]
    assert [r.back for r in got] == ["", "", "zwei Wörter", "zwei Wörter"]
    assert docs.limit(0).select(subwords.encode(model, F.col("text"))).count() == 0


def test_each_text_is_encoded_once(spark, data_root):
    plan = jobs.subword_round_trip(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count("of(text") == 1
