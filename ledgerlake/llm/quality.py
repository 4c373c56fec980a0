"""A quality classifier learnt from trusted good documents and unlabelled web text.

No document needs a "bad" label.  The share of good documents among the
unlabelled ones is estimated first: where a classifier of trusted against
unlabelled texts scores highest, unlabelled texts are all good, so the ratio of
the two groups' shares there is the class prior.  A small network then minimises
the non-negative unbiased risk, which estimates the loss on bad documents as the
loss on unlabelled ones less the good documents' part, and never lets that
estimate fall below zero.

Texts are described by their shape: shares of character classes, word lengths
and repetition.  Language and source play no part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sampling import labelled_ids, smallest_by_hash
from ledgerlake.llm.texts import col, free_name, held_out

#: Documents of each kind, trusted and unlabelled, that a model is fitted on.
MAX_SAMPLE = 10_000
KEEP_FROM = 0.3

_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".,;:'\"-()",
    b"!?",
    b"#$%&*+=@^_`~",
    b"|<>{}[]\\/",
    b" ",
    b"\n",
]


def text_shape(text: bytes | None) -> np.ndarray:
    """A text's features; all zero for a null or empty text."""
    out = np.zeros(len(_CLASSES) + 8, dtype=np.float32)
    if not text:
        return out
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    for k, members in enumerate(_CLASSES):
        out[k] = counts[list(members)].sum() / len(text)
    out[len(_CLASSES)] = counts[128:].sum() / len(text)
    words = text.split()
    n = len(words)
    if n:
        distinct = len(set(words))
        out[-7:] = (
            sum(map(eq, words, words[1:])) / n,
            sum(map(eq, words, words[2:])) / n,
            np.log1p(distinct) / np.log1p(n),
            min(len(text) / n, 50) / 50,
            np.log1p(n) / 10,
            words.count(b"|") / n,
            max(map(len, words)) > 60,
        )
    # Small shares tell most, so they are spread out.
    out[: len(_CLASSES) + 3] = np.log1p(50 * out[: len(_CLASSES) + 3])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised text shapes."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def _inputs(self, shapes: np.ndarray) -> np.ndarray:
        return np.clip((shapes - self.mean) / self.scale, -8, 8)

    def score(self, shapes: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return _sigmoid(np.tanh(self._inputs(shapes) @ w1 + b1) @ w2 + b2)


def _train(x: np.ndarray, slope, width: int, steps: int, seed: int) -> list[np.ndarray]:
    """Adam on a loss that is known by ``slope``, its derivative by the network's outputs."""
    rng = np.random.default_rng(seed)
    params = [
        rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], width)),
        np.zeros(width),
        rng.normal(0, 1 / np.sqrt(width), width),
        np.zeros(1),
    ]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = params
        hidden = np.tanh(x @ w1 + b1)
        d = slope(hidden @ w2 + b2)
        d_hidden = np.outer(d, w2) * (1 - hidden**2)
        grads = [x.T @ d_hidden + 1e-4 * w1, d_hidden.sum(0), hidden.T @ d + 1e-4 * w2, d.sum(keepdims=True)]
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return params


def estimate_prior(trusted: np.ndarray, counts_below: Callable[[np.ndarray], tuple[np.ndarray, int]]) -> float:
    """The share of good texts among the unlabelled, from scores where trusted texts score high.

    ``counts_below`` tells how many unlabelled texts score below each of some
    rising thresholds, and how many there are.

    Over all thresholds, the smallest ratio of the unlabelled share above it to
    the trusted share above it, with an allowance for small samples.
    """
    cuts = np.unique(np.quantile(trusted, np.linspace(0, 0.95, 200)))
    p = 1 - np.searchsorted(np.sort(trusted), cuts) / len(trusted)
    below, n = counts_below(cuts)
    u = 1 - below / n
    doubt = np.sqrt(np.log(40) / 2 / len(trusted)) + np.sqrt(np.log(40) / 2 / n)
    best = np.argmin((u + doubt) / p)
    return float(np.clip(u[best] / p[best], 0.05, 0.99))


def fit_shapes(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    seed: int = 1,
    counts_below: Callable[[QualityModel, np.ndarray], tuple[np.ndarray, int]] | None = None,
) -> QualityModel:
    """Estimate the prior on data that the separating classifier has not seen, then learn.

    The classifier sees every other text from the first on.  ``counts_below``
    counts by its scores where there are more unlabelled texts than those given.
    """
    both = np.concatenate([trusted, unlabelled]).astype(np.float64)
    model = QualityModel(both.mean(0), both.std(0) + 0.02, [], 1.0)
    p, u = model._inputs(trusted), model._inputs(unlabelled)

    x = np.concatenate([p[::2], u[::2]])
    known = np.arange(len(x)) < len(p[::2])
    share = np.where(known, 0.5 / max(1, known.sum()), 0.5 / max(1, (~known).sum()))
    model.weights = _train(x, lambda out: share * (_sigmoid(out) - known), 8, 300, seed)
    rest = (trusted[1::2], unlabelled[1::2]) if len(trusted) > 1 and len(unlabelled) > 1 else (trusted, unlabelled)

    def given_below(cuts: np.ndarray) -> tuple[np.ndarray, int]:
        return np.searchsorted(np.sort(model.score(rest[1])), cuts), len(rest[1])

    model.prior = prior = estimate_prior(model.score(rest[0]), partial(counts_below, model) if counts_below else given_below)

    n_p = len(p)

    def slope(out: np.ndarray) -> np.ndarray:
        """Of the non-negative risk with the sigmoid loss."""
        s = _sigmoid(out)
        steep = s * (1 - s)
        bad_risk = s[n_p:].mean() - prior * s[:n_p].mean()
        as_bad = np.concatenate([-prior * steep[:n_p] / n_p, steep[n_p:] / len(u)])
        if bad_risk < 0:
            return -as_bad
        as_good = np.concatenate([-prior * steep[:n_p] / n_p, np.zeros(len(u))])
        return as_good + as_bad

    model.weights = _train(np.concatenate([p, u]), slope, 12, 600, seed)
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_sample: int = MAX_SAMPLE,
) -> QualityModel | None:
    """Learn from documents labelled 1 and from unlabelled text, outside the held-out fold.

    ``max_sample`` bounds the documents of each kind that are learnt from; the
    share of good ones is estimated over all documents.  Returns None if there is
    no document of either kind to learn from.
    """
    good = labelled_ids(labels, id_col, label_col, 1, max_sample).withColumn("good", F.lit(True))
    ids = docs.select(col(id_col).alias("id")).dropna()
    plain = smallest_by_hash(ids.filter(~held_out(F.col("id"))), max_sample).withColumn("good", F.lit(False))
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    # At most 2 * max_sample ids are broadcast.
    rows = texts.join(F.broadcast(good.unionByName(plain)), "id").select("id", "good", _shapes(F.col("text")).alias("shape"))
    found = rows.toPandas()
    trusted, unlabelled = (np.array(found["shape"][found["good"] == g].tolist(), dtype=np.float64) for g in (True, False))
    if not len(trusted) or not len(unlabelled):
        return None
    seen = [(i,) for i in found["id"][~found["good"].astype(bool)].tolist()[::2]]
    unseen = texts.join(F.broadcast(docs.sparkSession.createDataFrame(seen, texts.select("id").schema)), "id", "left_anti")

    def counts_below(model: QualityModel, cuts: np.ndarray) -> tuple[np.ndarray, int]:
        passed = F.size(F.filter(F.lit(cuts.tolist()), lambda cut: cut <= F.col("score")))
        scored = unseen.select(quality_score(model, F.col("text")).alias("score"))
        counts = np.zeros(len(cuts) + 1, dtype=np.int64)
        for row in scored.groupBy(passed.alias("passed")).agg(F.count(F.lit(1)).alias("n")).collect():
            counts[row["passed"]] = row["n"]
        return np.cumsum(counts)[:-1], int(counts.sum())

    return fit_shapes(trusted, unlabelled, counts_below=counts_below if unseen.take(1) else None)


def _shapes(text: Column) -> Column:
    import pyarrow as pa

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_shape(t) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float32()))

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "array<float>")(text)


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """The likelihood, 0 to 1, that each text is good.  Without a model, 0.5 for every text."""
    import pyarrow as pa

    if model is None:
        return F.lit(0.5)

    def of(texts: pa.Array) -> pa.Array:
        shapes = [text_shape(t) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(model.score(np.array(shapes, dtype=np.float64)) if shapes else [], pa.float64())

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "double")(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", keep_from: float = KEEP_FROM, **options) -> DataFrame:
    """``docs`` without those that score below ``keep_from``; null and empty texts are scored like others."""
    score = free_name(docs, "quality_score")
    model = fit_quality(docs, labels, text_col=text_col, **options)
    return docs.withColumn(score, quality_score(model, col(text_col))).filter(F.col(score) >= keep_from).drop(score)
