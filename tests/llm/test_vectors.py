"""Clustering and whitening of vectors against plain numpy versions."""

import hashlib
import math

import numpy as np
import pytest

from ledgerlake.llm import centroids, jobs, whitening

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def nearest(vectors, centres):
    far = np.array([[sum((int(a) - int(b)) ** 2 for a, b in zip(v, c, strict=True)) for c in centres] for v in vectors])
    return far.argmin(1), far.min(1)


@pytest.mark.parametrize("spread", [1, 40, 1 << 25])
def test_clusters_equal_plain_k_means(spark, spread):
    """Few whole values give many ties; large ones need more than a double's precision."""
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-3, 4, size=(400, 4)) * spread
    vectors[:50] = vectors[0]
    first = [*vectors[[0, 60, 70, 80]].tolist(), [9 * spread] * 4]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id bigint, vector array<bigint>")
    members, final = centroids.cluster_vectors(frame.repartition(3), first, rounds=6)
    got = {r.id: (r.cluster, r.distance) for r in members.collect()}
    centres = np.array(first)
    for _ in range(6):
        cluster, _ = nearest(vectors, centres)
        for c in range(len(centres)):
            if (cluster == c).any():
                centres[c] = vectors[cluster == c].sum(0) // (cluster == c).sum()
    cluster, distance = nearest(vectors, centres)
    assert final == centres.tolist()
    assert got == {i: (c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist(), strict=True))}


def test_only_vectors_near_a_border_are_compared_again(spark, monkeypatch):
    """Two far clusters: once their centroids settle, no gap is used up."""
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(0, 50, size=(200, 3)), rng.integers(5000, 5050, size=(200, 3))])
    compared = []
    original = centroids.squared_distances
    monkeypatch.setattr(centroids, "squared_distances", lambda v, c: compared.append(len(v)) or original(v, c))
    pa = pytest.importorskip("pyarrow")
    flat = pa.array([vectors.ravel().tolist()], pa.list_(pa.int32()))
    block = pa.RecordBatch.from_pydict({"block": pa.array([0]), "vectors": flat})
    start = np.array([[0, 0, 0], [5000, 5000, 5000]])
    (out,) = centroids._reassign(start, np.zeros(2))([block])
    block = pa.RecordBatch.from_pydict({"block": pa.array([0]), "vectors": flat, "heaps": out.column("heaps")})
    list(centroids._reassign(start + 25, np.full(2, 90.0))([block]))
    assert compared == [400, 0]


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, 1.0], "a"), (2, None, "b"), (3, [math.nan, 1.0], "c"), (4, [None, 1.0], "d"), (5, [1.0], "e"), (6, [], "f"),
            (7, [math.inf, 0.0], "g"), (1, [0.5, 1.0], "a"), (8, [-0.001, 0.0], "h")]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole = centroids.whole_vectors(frame, "vec_id", "embedding", dims=2, scale=10)
    assert sorted((r.id, r.vector) for r in whole.collect()) == [(1, [5, 10]), (1, [5, 10]), (8, [-1, 0])]
    start = centroids.hashed_start(whole, 8, seed=3)
    members, _ = centroids.cluster_vectors(whole, start, rounds=2)
    assert len(start) == 3 and sorted((r.id, r.distance) for r in members.collect()) == [(1, 0), (1, 0), (8, 0)]
    members, final = centroids.cluster_vectors(whole.limit(0), [], rounds=2)
    assert members.count() == 0 and final == []
    assert whitening.fit_whitening(whole.filter("id = 1"))[0] is None
    assert whitening.fit_whitening(whole.limit(0)) == (None, 0.0)


def test_vector_clusters_of_the_sample(spark, data_root):
    rows = jobs.vector_clusters(spark, f"{data_root}/odd").collect()
    vectors = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").filter("embedding IS NOT NULL").collect()
    assert sorted(r.vec_id for r in rows) == sorted(r.vec_id for r in vectors)
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    first = min(vectors, key=lambda r: hashlib.sha256(f"3:{r.vec_id}".encode()).hexdigest())
    whole = centroids.whole_vectors(spark.read.parquet(f"{data_root}/odd/embeddings.parquet"), "vec_id", "embedding", 64, 1024)
    assert centroids.hashed_start(whole, 1, seed=3) == [[math.floor(1024 * x) for x in first.embedding]]


@pytest.mark.parametrize("values", [[3, 2, 1], [1, 1, 1, 1], [2, 2, 0, 0], [5, 1e-9, 0], [4, 4, 4, 1, 1 + 1e-14], [0, 0], [7]])
def test_principal_components(values):
    rng = np.random.default_rng(len(values))
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    matrix = turn * values @ turn.T
    found, vectors = whitening.principal_components((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * max(max(values), 1))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(max(values), 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitening_equals_numpy(spark):
    """Vectors far from zero, repeated rows and a shorter vector, which gets null."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 100 + 1e6
    vectors = np.floor(vectors).astype(int)
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), vectors[0].tolist(), [1, 2]])]
    frame = spark.createDataFrame(rows, "id bigint, vector array<bigint>").repartition(3)
    fitted, error = whitening.fit_whitening(frame, components=3)
    got = {r.id: r for r in whitening.whiten(frame, fitted).collect()}
    n, sums = len(vectors), vectors.sum(0)
    centred = vectors - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = np.array([got[i].whitened for i in range(n)])
    assert np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-8) and error < 1e-10
    assert got[301].whitened is None and got[300].whitened == got[0].whitened
    assert [got[i].deviation for i in range(n)] == ((n * vectors - sums) ** 2).sum(1).tolist()
