"""Whitening of embeddings by spectral divide and conquer.

The covariance of whole-number vectors is added up exactly in Spark.  Its polar
decomposition about a shift, by the QR-based dynamically weighted Halley iteration
(QDWH), tells the components above the shift from those below; each side is split
in the same way until single components are left.  These are broadcast, and every
vector is projected on them and divided by their standard deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col
from ledgerlake.session import new_run_dir

EPS = np.finfo(np.float64).eps


def polar_sign(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors with eigenvalues of 1 and -1."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = max(1 / np.linalg.norm(np.linalg.pinv(x)), EPS)
    for _ in range(30):
        # Weights that lift singular values from [low, 1] towards 1 fastest.
        ratio = (4 * (1 - low**2) / low**4) ** (1 / 3)
        root = np.sqrt(1 + ratio)
        wa = root + np.sqrt(8 - 4 * ratio + 8 * (2 - low**2) / (low**2 * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        step = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        step = (step + step.T) / 2
        change = np.linalg.norm(step - x)
        x, low = step, min(low * (wa + wb * low**2) / (1 + wc * low**2), 1.0)
        if change < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and the unit eigenvectors as columns."""
    scale = np.linalg.norm(covariance)
    found: list[tuple[float, np.ndarray]] = []
    rng = np.random.default_rng(5)

    def split(block: np.ndarray, basis: np.ndarray) -> None:
        n = len(block)
        middle = np.trace(block) / n
        if n == 1 or np.linalg.norm(block - middle * np.eye(n)) <= 4 * n * EPS * scale:
            found.extend((float(basis[:, i] @ covariance @ basis[:, i]), basis[:, i]) for i in range(n))
            return
        values = np.diag(block)
        spread = max(np.ptp(values), np.linalg.norm(block - middle * np.eye(n)) / n)
        while True:
            sign = polar_sign(block - middle * np.eye(n))
            above = (sign + np.eye(n)) / 2
            rank = round(np.trace(above))
            # A shift that hits a component can't place it; the mean lies between the extremes, so move it a little.
            if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-12 * n:
                break
            middle += spread * rng.uniform(-0.1, 0.1)
        mixed = np.hstack([above @ rng.normal(size=(n, rank)), (np.eye(n) - above) @ rng.normal(size=(n, n - rank))])
        q, _ = np.linalg.qr(mixed)
        for part in (q[:, :rank], q[:, rank:]):
            inner = part.T @ block @ part
            split((inner + inner.T) / 2, basis @ part)

    if len(covariance):
        split(covariance, np.eye(len(covariance)))
    found.sort(key=lambda pair: -pair[0])
    return np.array([e for e, _ in found]), np.array([v for _, v in found]).T.reshape(len(covariance), -1)


class Whitening(NamedTuple):
    """What the distinct vectors' covariance says: sizes, sums and the leading components as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        centred = (self.n * vectors - self.sums) / self.n
        return centred @ self.components / np.sqrt(self.values)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, vector)`` with each component turned into ``floor(scale * component)``.

    Rows whose vector is null or empty, or holds null or non-finite components, are left out.
    """
    vector = col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.filter(F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False)))
    return kept.select(col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))


def _added_up(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``values`` returns for a batch of vectors, added up by position in Spark."""
    import pyarrow as pa

    arrow = {"bigint": pa.int64(), "double": pa.float64()}[kind]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                flat = batch.column("vector").flatten().to_numpy()
                part = values(flat.reshape(len(batch), -1)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, arrow)], ["pos", "part"])

    sums = rows.mapInArrow(add, f"pos bigint, part {kind}").groupBy("pos").agg(F.sum("part").alias("total"))
    return np.array([r.total for r in sums.orderBy("pos").collect()])


def _products(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    def products(vectors: np.ndarray) -> np.ndarray:
        y = vectors - centre
        # Doubles hold the sums exactly up to 2**53, and multiply much faster.
        if len(y) * int(np.abs(y).max()) ** 2 < 1 << 53:
            y = y.astype(np.float64)
        return (y.T @ y).astype(np.int64)

    return products


def fit_whitening(whole: DataFrame, components: int = 4) -> tuple[Whitening | None, float]:
    """The whitening of the distinct vectors, and how far their whitened covariance is from the identity.

    Only vectors of the commonest length count, of several the longest.  Components
    without variance are left out.  Returns ``None`` where nothing varies.
    """
    spark = whole.sparkSession
    path = f"{new_run_dir(spark, 'whitening')}/distinct"
    whole.select("vector").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    sizes = distinct.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if sizes is None:
        return None, 0.0
    n, dims = sizes["count"], sizes.dims
    distinct = distinct.filter(F.size("vector") == dims)
    sums = _added_up(distinct, lambda v: v.sum(0), "bigint")
    centre = sums // n
    gram = _added_up(distinct, _products(centre), "bigint").reshape(dims, dims)
    rest = [int(r) for r in sums - n * centre]
    # Whole numbers of any size until the one division, so nothing is lost to rounding.
    covariance = np.array([[(n * int(gram[i, j]) - rest[i] * rest[j]) / n**2 for j in range(dims)] for i in range(dims)])
    values, vectors = principal_components(covariance)
    kept = int((values[:components] > dims * EPS * values[0]).sum()) if values[0] > 0 else 0
    if not kept:
        return None, 0.0
    fitted = Whitening(n, sums, values[:kept], vectors[:, :kept], float(np.trace(covariance)))

    def moments(v: np.ndarray) -> np.ndarray:
        w = fitted.project(v)
        return np.vstack([w.sum(0), w.T @ w])

    means, *squares = _added_up(distinct, moments, "double").reshape(kept + 1, kept) / n
    return fitted, float(np.abs(np.array(squares) - np.outer(means, means) - np.eye(kept)).max())


def whiten(whole: DataFrame, fitted: Whitening) -> DataFrame:
    """``(id, deviation, whitened)`` for each row: its squared distance from the mean, times ``n * n``, and its components.

    Vectors of another length than the fitted ones get null.
    """
    import pyarrow as pa

    shared = whole.sparkSession.sparkContext.broadcast(fitted)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            fits = np.asarray(batch.column("vector").value_lengths()) == len(model.sums)
            vectors = batch.column("vector").filter(pa.array(fits)).flatten().to_numpy().reshape(-1, len(model.sums))
            place = pa.array(np.where(fits, np.cumsum(fits) - 1, 0), mask=~fits)
            deviation = pa.array(((model.n * vectors - model.sums) ** 2).sum(1))
            width = model.components.shape[1]
            edges = pa.array(np.arange(len(vectors) + 1) * width, pa.int32())
            whitened = pa.ListArray.from_arrays(edges, pa.array(model.project(vectors).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), deviation.take(place), whitened.take(place)], ["id", "deviation", "whitened"])

    return whole.mapInArrow(of, "id bigint, deviation bigint, whitened array<double>")
