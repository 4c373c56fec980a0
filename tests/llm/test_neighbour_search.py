"""The nearest-neighbour search against comparing all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import neighbours


def nearest(ids, vectors, query_id, query, k):
    others = ids != query_id
    scores = vectors[others] @ query
    best = np.lexsort((ids[others], -scores))[:k]
    return ids[others][best]


def test_clustered_vectors_are_mostly_skipped():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(200, 64))
    vectors = centres[rng.integers(0, 200, 20_000)] + 0.2 * rng.normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(20_000)
    tree = neighbours.ProjectedTree(ids, vectors)
    hits = sum(len(set(tree.search(i, vectors[i], 20)[0]) & set(nearest(ids, vectors, i, vectors[i], 20))) for i in range(0, 20_000, 200))
    assert hits / (100 * 20) >= 0.95
    assert tree.verified / (100 * 20_000) < 0.3


@pytest.mark.parametrize("rows,k", [(1, 3), (15, 20), (700, 5)])
def test_every_row_comes_once_in_order_of_distance(rows, k):
    vectors = np.random.default_rng(rows).normal(size=(rows, 6))
    tree = neighbours.ProjectedTree(np.arange(rows), vectors)
    place = tree.placed[0] + 0.1
    met, last = [], 0.0
    for now, next_far in tree._by_distance(place):
        far = ((tree.placed[now] - place) ** 2).sum(1)
        assert far.min() >= last - 1e-9 and far.max() <= next_far + 1e-9
        met, last = [*met, *now], far.max()
    assert sorted(met) == list(range(rows))
    assert len(tree.search(0, vectors[0], k)[0]) == min(k, rows - 1)


def test_searching_together_saves_work_and_keeps_ties():
    """Few vectors of other clusters are compared, and of many equal vectors the smallest ids are found."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(150, 64))
    vectors = np.repeat(centres, 100, axis=0) + 0.2 * rng.normal(size=(15_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = rng.permutation(15_000)
    tree, asked = neighbours.ProjectedTree(ids, vectors), np.arange(0, 15_000, 100)
    of, found, scores = tree.search_all(ids[asked], vectors[asked], 10)
    hits = [len(set(found[of == n]) & set(nearest(ids, vectors, ids[q], vectors[q], 10))) for n, q in enumerate(asked)]
    assert len(of) == 1_500 and sum(hits) >= 0.95 * 1_500
    assert tree.verified < 0.1 * len(asked) * 15_000
    equal = neighbours.ProjectedTree(rng.permutation(1_000), np.ones((1_000, 4)))
    assert equal.search(1, np.ones(4), 3)[0].tolist() == [0, 2, 3]


def test_ties_repeats_and_an_empty_table(spark):
    """Equal vectors rank by id, a repeated row counts once, and unusable vectors take no part."""
    rows = [(i, [1.0, 0.0]) for i in range(8)] + [(3, [1.0, 0.0]), (20, [0.5, 0.0]), (21, None), (22, [0.0, 0.0]), (23, [float("nan"), 1.0])]
    columns = "vec_id bigint, embedding array<double>"
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, columns), F.col("vec_id") % 20 == 0, k=4).collect()
    by_query = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 20)}
    assert by_query == {0: [1, 2, 3, 4], 20: [0, 1, 2, 3]} and len(found) == 8
    assert neighbours.nearest_neighbours(spark.createDataFrame([], columns), F.lit(True)).count() == 0
