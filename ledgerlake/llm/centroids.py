"""Exact k-means over whole numbers with heap-ordered bounds.

Vectors are packed into blocks that stay where they are.  For each block every
cluster keeps a heap of its vectors, ordered by the gap between the distance to the
own centroid and to the next one, plus the drift of the centroids so far.  When
centroids have moved, only vectors whose gap is used up are popped, compared with
all centroids again and pushed onto the heap of their new cluster.  Sums follow the
vectors that change their cluster, so the others are never read again.

The heaps of all blocks are a small table that each round writes anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col
from ledgerlake.session import ensure_checkpoint_dir

BLOCK_ROWS = 8192
#: Vectors with larger whole components have squared distances beyond 63 bits.
LARGEST = 1 << 27
#: Gaps below this count as used up.  Far above the rounding of distances, far below their usual gaps.
SLACK = 1e-3
_HEAPS = "block bigint, heaps array<struct<cluster:int, gaps:array<double>, rows:array<int>, sums:array<bigint>>>"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """``(id, vector)`` with each component turned into ``floor(scale * component)``.

    Rows whose vector is null, has another length than ``dims`` or holds null or
    non-finite components are left out.
    """
    vector = col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.filter(F.coalesce((F.size(vector) == dims) & ~bad, F.lit(False)))
    return kept.select(col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector from each centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # Doubles hold these products exactly up to 2**53, and multiply much faster.
    if 4 * int(largest) ** 2 * centroids.shape[1] < 1 << 53:
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        products = (v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)
        return products.astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


def _pack(dims: int) -> Callable:
    import pyarrow as pa

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                flat = rows.column("vector").flatten().to_numpy(zero_copy_only=False)
                if np.abs(flat).max(initial=0) > LARGEST:
                    raise ValueError(f"a component lies beyond {LARGEST}; use a smaller scale")
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([next(number)], pa.int64()),
                        "ids": _one_list(rows.column("id").to_numpy(zero_copy_only=False), pa.int64()),
                        "vectors": _one_list(flat, pa.int32()),
                    }
                )

    return pack


def _one_list(values: np.ndarray, kind):
    import pyarrow as pa

    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values).cast(kind))


def _reassign(centroids: np.ndarray, drift: np.ndarray) -> Callable:
    """Bring each block's heaps up to date with the centroids, ``drift`` being each cluster's total so far."""
    import pyarrow as pa

    k, dims = centroids.shape

    def block_heaps(vectors: np.ndarray, old: list[dict] | None) -> list[dict]:
        heaps: list[list] = [[] for _ in range(k)]
        sums = np.zeros((k, dims), dtype=np.int64)
        if old is None:
            due, was = np.arange(len(vectors)), None
        else:
            popped = []
            for c, heap in enumerate(old):
                heaps[c] = list(zip(heap["gaps"], heap["rows"], strict=True))
                sums[c] = heap["sums"]
                while heaps[c] and heaps[c][0][0] - drift[c] <= SLACK:
                    popped.append((heappop(heaps[c])[1], c))
            due, was = np.array(popped, dtype=np.int64).reshape(-1, 2).T
        far = squared_distances(vectors[due], centroids)
        now = far.argmin(1)
        lengths = np.sqrt(far)
        own = lengths[np.arange(len(due)), now]
        lengths[np.arange(len(due)), now] = np.inf
        gaps = lengths.min(1, initial=np.inf) - own + drift[now]
        for gap, row, c in zip(gaps.tolist(), due.tolist(), now.tolist(), strict=True):
            heappush(heaps[c], (gap, row))
        for c in range(k):
            sums[c] += vectors[due[now == c]].sum(0)
            if was is not None:
                sums[c] -= vectors[due[was == c]].sum(0)
        return [
            {"cluster": c, "gaps": [g for g, _ in h], "rows": [r for _, r in h], "sums": sums[c].tolist()}
            for c, h in enumerate(heaps)
        ]

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                vectors = one.column("vectors").flatten().to_numpy().reshape(-1, dims).astype(np.int64)
                old = one.column("heaps").to_pylist()[0] if "heaps" in batch.schema.names else None
                heaps = pa.array([block_heaps(vectors, old)], _heaps_type())
                yield pa.RecordBatch.from_arrays([one.column("block"), heaps], ["block", "heaps"])

    return reassign


def _heaps_type():
    import pyarrow as pa

    parts = {"cluster": pa.int32(), "gaps": pa.list_(pa.float64()), "rows": pa.list_(pa.int32()), "sums": pa.list_(pa.int64())}
    return pa.list_(pa.struct(list(parts.items())))


def _members(centroids: np.ndarray) -> Callable:
    """Unpack blocks into ``(id, cluster, distance)``."""
    import pyarrow as pa

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, flat, heaps in zip(*(batch.column(c) for c in ("ids", "vectors", "heaps")), strict=True):
                vectors = flat.values.to_numpy().reshape(-1, centroids.shape[1]).astype(np.int64)
                cluster = np.zeros(len(vectors), dtype=np.int32)
                for heap in heaps.as_py():
                    cluster[heap["rows"]] = heap["cluster"]
                distance = ((vectors - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return members


def cluster_vectors(whole: DataFrame, first: list[list[int]], rounds: int = 10) -> tuple[DataFrame, list[list[int]]]:
    """``(id, cluster, distance)`` for each row of ``whole``, and the final centroids.

    ``whole`` has a bigint ``id`` and an array of whole numbers, ``vector``;
    ``first`` holds the starting centroids.  Each round assigns every vector to the
    nearest centroid, ties to the smaller number, and moves each centroid with
    vectors to the floor of their mean.  After the last round all are assigned once
    more.  ``distance`` is squared.  Repeated rows count each time.  Without
    centroids or rows the result is empty.
    """
    spark = whole.sparkSession
    if not first:
        return spark.createDataFrame([], "id bigint, cluster int, distance bigint"), []
    ensure_checkpoint_dir(spark)
    packed = whole.mapInArrow(_pack(len(first[0])), "block bigint, ids array<bigint>, vectors array<int>")
    # Blocks are dealt out once; each round joins its heaps to them.
    packed = packed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").checkpoint()
    centroids, drift = np.array(first, dtype=np.int64), np.zeros(len(first))
    heaps = packed.select("block", "vectors").mapInArrow(_reassign(centroids, drift), _HEAPS).checkpoint()
    for _ in range(rounds):
        moved = _means(heaps, centroids)
        steps = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1))
        if not steps.any():
            break
        # A gap shrinks by its own centroid's step and by the longest step of the others.
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(len(steps))])
        centroids, drift = moved, drift + steps + others
        joined = packed.select("block", "vectors").join(heaps, "block")
        heaps = joined.mapInArrow(_reassign(centroids, drift), _HEAPS).checkpoint()
    members = packed.join(heaps, "block").mapInArrow(_members(centroids), "id bigint, cluster int, distance bigint")
    return members, centroids.tolist()


def _means(heaps: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; a cluster without vectors keeps its centroid."""
    each = heaps.select(F.explode("heaps").alias("h")).select("h.cluster", F.size("h.rows").alias("n"), F.posexplode("h.sums"))
    moved = centroids.copy()
    for r in each.groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).filter("n > 0").collect():
        moved[r.cluster, r.pos] = r.total // r.n
    return moved


def hashed_start(whole: DataFrame, k: int, seed: int) -> list[list[int]]:
    """``k`` vectors as starting centroids: those with the smallest SHA-256 of ``seed:id``."""
    key: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [list(r.vector) for r in whole.filter("id IS NOT NULL").orderBy(key, "vector").limit(k).collect()]
