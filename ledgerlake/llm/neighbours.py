"""Nearest neighbours by inner product over low-dimensional projections.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance.  Gaussian projections to a few dimensions keep
distances up to a chi-square factor.  The vectors nearest to a query in projection
show how far away its k-th best is at most.  From then on a vector is compared in
full unless the chi-square test says that one so far away in projection is almost
surely no nearer.

The projected vectors lie in the leaves of a kd-tree.  Queries go through it
together, leaf by leaf, so that a leaf which many of them need is compared by one
matrix product, and one that is too far away costs nothing.

Vectors are dealt by id into blocks of bounded size, each with a tree of its own.
Queries stream through every block and their best finds are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col

BLOCK_ROWS = 25_000
LEAF_ROWS = 128
#: How many projected neighbours come at first, and for each wanted one at least.
STEP_ROWS = 200
FIRST_ROWS = 8
#: Leaves that these are taken from.
FIRST_LEAVES = 8
#: Leaves searched before the k-th best of every query is brought up to date.
LEAVES_AT_ONCE = 8
#: Where a smaller share of a leaf may hold a better vector, single vectors are compared, not the whole leaf.
FEW = 0.25
#: Even, so that the chi-square distribution has a closed form.
PROJECTED = 8
#: How sure the search is, for each neighbour, before it leaves a vector out.
CERTAINTY = 0.99


def chi_square(x: np.ndarray, dims: int = PROJECTED) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half = np.asarray(x, dtype=np.float64) / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(dims // 2))


#: The squared projected distance, for one of 1 in full, that is exceeded with a chance of 1 - CERTAINTY.
FAR_ENOUGH = next(x for x in np.arange(0, 100, 0.01) if chi_square(x) >= CERTAINTY)


class ProjectedTree:
    """Vectors sorted into kd-tree leaves by their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = squares.max()
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(vectors.shape[1] + 1, PROJECTED))
        missing = np.sqrt(np.maximum(self.longest - squares, 0))
        placed = vectors @ self.directions[:-1] + missing[:, None] * self.directions[-1]
        order, self.bounds = np.arange(len(ids)), []
        stack = [(0, len(ids))]
        while stack:
            a, b = stack.pop()
            if b - a <= LEAF_ROWS:
                self.bounds.append((a, b))
                continue
            here = placed[order[a:b]]
            axis = int(np.ptp(here, axis=0).argmax())
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(here[:, axis], middle)]
            stack += [(a, a + middle), (a + middle, b)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.placed = placed = placed[order]
        self.squares = np.einsum("ij,ij->i", placed, placed)
        #: How many vectors all searches have compared in full.
        self.verified = 0
        self.low = np.array([placed[a:b].min(0) for a, b in self.bounds])
        self.high = np.array([placed[a:b].max(0) for a, b in self.bounds])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best, best first, ties to the smaller id, without ``query_id``."""
        _, ids, scores = self.search_all(np.array([query_id]), query[None, :], k)
        return ids, scores

    def search_all(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of a query, an id and their inner product for the ``k`` best of each, as ``search`` orders them."""
        scale = np.sqrt(self.longest / np.einsum("ij,ij->i", queries, queries))
        places = (queries * scale[:, None]) @ self.directions[:-1]
        worst = np.full(len(queries), -np.inf)
        found = [self._first(*q, k) for q in zip(query_ids, queries, places, strict=True)]
        of, rows = np.repeat(np.arange(len(queries)), [len(x) for x in found]), np.concatenate(found)
        of, rows, scores = self._best(of, rows, queries, worst, k)
        for at in range(0, len(self.bounds), LEAVES_AT_ONCE):
            # Squared distances of the k-th best, at the longest vector's length; the slack keeps equal vectors in.
            limit = FAR_ENOUGH * np.maximum(2 * self.longest - 2 * worst * scale, 0) + 1e-9 * self.longest
            leaves = range(at, min(at + LEAVES_AT_ONCE, len(self.bounds)))
            new_of, new_rows = (np.concatenate(x) for x in zip(*[self._leaf(n, queries, places, limit, worst) for n in leaves], strict=True))
            other = self.ids[new_rows] != query_ids[new_of]
            if other.any():
                of, rows = np.concatenate([of, new_of[other]]), np.concatenate([rows, new_rows[other]])
                of, rows, scores = self._best(of, rows, queries, worst, k)
        return of, self.ids[rows], scores

    def _best(
        self, of: np.ndarray, rows: np.ndarray, queries: np.ndarray, worst: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query in order, with their scores; ``worst`` takes in each ``k``-th score."""
        scores = np.einsum("ij,ij->i", self.vectors[rows], queries[of])
        order = np.lexsort((self.ids[rows], -scores, of))
        of, rows, scores = of[order], rows[order], scores[order]
        new = np.ones(len(of), dtype=bool)
        new[1:] = (of[1:] != of[:-1]) | (rows[1:] != rows[:-1])
        of, rows, scores = of[new], rows[new], scores[new]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        worst[of[rank == k - 1]] = scores[rank == k - 1]
        return of[rank < k], rows[rank < k], scores[rank < k]

    def _first(self, query_id: int, query: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best of the first projected neighbours."""
        met = np.empty(0, dtype=np.int64)
        for rows, _ in self._by_distance(place, FIRST_LEAVES):
            self.verified += len(rows)
            met = np.concatenate([met, rows[self.ids[rows] != query_id]])
            if len(met) >= k * FIRST_ROWS:
                break
        return met[np.argsort(-(self.vectors[met] @ query))[:k]]

    def _leaf(
        self, leaf: int, queries: np.ndarray, places: np.ndarray, limit: np.ndarray, worst: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Queries and rows of a leaf whose inner product reaches what the query has found so far."""
        outside = np.maximum(np.maximum(self.low[leaf] - places, places - self.high[leaf]), 0)
        of = np.flatnonzero(np.einsum("ij,ij->i", outside, outside) <= limit)
        start, stop = self.bounds[leaf]
        here = places[of]
        far = self.squares[start:stop] - 2 * here @ self.placed[start:stop].T
        near = far <= (limit[of] - np.einsum("ij,ij->i", here, here))[:, None]
        # Sums of another order may differ in the last digits.
        least = worst - 1e-9 * self.longest
        if near.sum() <= FEW * near.size:
            q, row = np.nonzero(near)
            self.verified += len(q)
            q, row = of[q], row + start
            good = np.einsum("ij,ij->i", self.vectors[row], queries[q]) >= least[q]
            return q[good], row[good]
        self.verified += near.size
        q, row = np.nonzero(queries[of] @ self.vectors[start:stop].T >= least[of][:, None])
        return of[q], row + start

    def _by_distance(self, place: np.ndarray, leaves: int | None = None) -> Iterator[tuple[np.ndarray, float]]:
        """Rows, a few at a time, by projected distance, each time with the squared distance of the next.

        They come from the nearest ``leaves``, or from all.
        """
        outside = np.maximum(np.maximum(self.low - place, place - self.high), 0)
        nearest = np.einsum("ij,ij->i", outside, outside).argsort()[:leaves]
        rest, step = np.concatenate([np.arange(*self.bounds[leaf]) for leaf in nearest]), STEP_ROWS
        far = self.squares[rest] + place @ place - self.placed[rest] @ (2 * place)
        while len(rest) > step:
            order = far.argpartition(step)
            now, rest, far = rest[order[:step]], rest[order[step:]], far[order[step:]]
            yield np.sort(now), far[0]
            step *= 2
        yield rest, np.inf


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_blocks(k: int):
    """Rows come sorted by block, each block's vectors before its queries."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, parts, tree = None, [], None
        for batch in batches:
            found = []
            for (key, is_query), rows in batch.groupby(["block", "is_query"], sort=True):
                if key != block:
                    block, parts, tree = key, [], None
                vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
                if not is_query:
                    parts.append((rows["id"].to_numpy(), vectors))
                    continue
                if tree is None and parts:
                    tree, parts = ProjectedTree(*(np.concatenate(p) for p in zip(*parts, strict=True))), []
                if tree is not None:
                    query_ids = rows["id"].to_numpy()
                    of, ids, scores = tree.search_all(query_ids, vectors, k)
                    found.append(pd.DataFrame({"query_id": query_ids[of], "id": ids, "score": scores}))
            if found:
                yield pd.concat(found)

    return search


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors with the largest inner product with each query.

    ``is_query`` picks the queries among the rows; a query never finds its own
    row.  Vectors that are null, zero or hold null or non-finite components, and
    rows without an id, take no part.  Repeated rows count once.  Vectors are
    compared with others of the same length only.  Fewer than ``k`` results come
    back where there are fewer candidates.
    """
    rows = vectors.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()
    # Of equal vectors only the k + 1 smallest ids can be among a query's k best.
    same = Window.partitionBy("vector").orderBy("id")
    data = rows.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    data = data.select(
        F.struct(F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("n")).alias("part"),
        F.lit(False).alias("is_query"), "id", "vector",
    )
    queries = rows.filter("is_query").withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = queries.select(F.struct(F.size("vector").alias("dims"), "n").alias("part"), F.lit(True).alias("is_query"), "id", "vector")
    dealt = (
        data.unionByName(queries)
        .select(F.concat_ws("-", "part.dims", "part.n").alias("block"), "is_query", "id", "vector")
        .repartition(blocks, "block")
        .sortWithinPartitions("block", "is_query")
    )
    found = dealt.mapInPandas(_search_blocks(k), "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
