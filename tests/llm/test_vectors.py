"""Clustering and exact search over made-up vectors, against plain versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from tripmetrics.llm import clustering, inner_products
from tripmetrics.llm.vectors import matrix, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, score string"


def _table(spark, vectors, first_id=0):
    return spark.createDataFrame(
        [(first_id + i, None if v is None else [None if x is None else float(x) for x in v], "other", "other")
         for i, v in enumerate(vectors)], SCHEMA)


def _made_up(n, dims=64, seed=0):
    """Random directions, some lengths far from the rest, copies, near copies and a zero vector."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, dims)).astype(np.float32) / 8
    rows[: n // 10] *= rng.uniform(0.1, 6, (n // 10, 1)).astype(np.float32)
    rows[n // 3: n // 2] = rows[n // 3]
    rows[n // 2: n // 2 + 30] = rows[n // 2] + rng.normal(size=(30, dims)).astype(np.float32) / 200
    rows[-1] = 0
    return rows


def _whole(rows):
    return np.floor(1024 * rows.astype(float)).astype(np.int64)


def test_only_whole_finite_vectors_take_part(spark):
    rows = [[0.5, -0.0001], [float("nan"), 1], [1, float("inf")], [None, 1], None, [2.0], []]
    got = {r.vec_id: r["values"] for r in whole_vectors(_table(spark, rows)).collect()}
    assert got == {0: [512, -1], 5: [2048], 6: []}
    assert [r.vec_id for r in whole_vectors(_table(spark, rows), dims=2).collect()] == [0]


def test_shorter_vectors_end_in_zeros():
    lists = pa.array([[9], [1, 2, 3], [], [4]], pa.list_(pa.int32())).slice(1)
    assert matrix(lists).tolist() == [[1, 2, 3], [0, 0, 0], [4, 0, 0]]


def test_dictionaries_lose_nothing_and_join_shared_dimensions():
    rng = np.random.default_rng(5)
    vectors = np.hstack([np.repeat(rng.integers(-9, 9, (20, 4)), 50, axis=0), rng.integers(-500, 500, (1000, 3))])
    blocks = clustering.dictionary_blocks(vectors)
    assert (np.hstack([b.subvectors[b.codes] for b in blocks]) == vectors).all()
    assert blocks[0].subvectors.shape == (20, 4)


def _clusters(ids, vectors, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = [list(map(int, vectors[i])) for i in order[:k]]

    def nearest(v):
        apart = [sum((int(a) - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return apart.index(min(apart)), min(apart)

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in vectors:
            members[nearest(v)[0]].append(v)
        centroids = [[sum(int(v[d]) for v in m) // len(m) for d in range(len(c))] if m else c
                     for m, c in zip(members, centroids)]
    return {i: nearest(v) for i, v in zip(ids, vectors)}, centroids


@pytest.mark.parametrize("n", [400, 5])
def test_clusters_equal_plain_rounds(spark, n):
    rows = _made_up(n) if n > 30 else _made_up(400)[:n]
    table = _table(spark, rows, 100).repartition(3)
    assigned, found = clustering.cluster_vectors(table, rounds=4)
    expected, centroids = _clusters(range(100, 100 + n), _whole(rows), 8, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert found.centroids.tolist() == centroids
    assert found.sizes.sum() == n and found.inertia.sum() == sum(d for _, d in expected.values())


def test_no_vectors_give_no_clusters_and_no_neighbours(spark):
    table = _table(spark, [None, [1.0]]).filter("vec_id < 1")
    assert clustering.cluster_vectors(table)[0].count() == 0
    assert inner_products.highest_products(table, table.vec_id % 2 == 0).count() == 0


def _highest(ids, vectors, is_query, k):
    rows = set()
    for q in filter(lambda i: is_query(ids[i]), range(len(ids))):
        scores = sorted((-int(sum(int(a) * int(b) for a, b in zip(vectors[q], v))), ids[i])
                        for i, v in enumerate(vectors) if i != q)
        rows |= {(ids[q], rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return rows


@pytest.mark.parametrize("n", [600, 7])
def test_highest_products_equal_all_products(spark, monkeypatch, n):
    monkeypatch.setattr(inner_products, "PASS", 50)  # several passes over the vectors
    rows = _made_up(600)[-n:]
    table = _table(spark, rows).repartition(2)
    found = inner_products.highest_products(table, table.vec_id % 5 == 0)
    assert set(map(tuple, found.collect())) == _highest(range(n), _whole(rows), lambda i: i % 5 == 0, 10)


def test_vectors_of_other_lengths_are_compared_too(spark):
    table = _table(spark, [[1, 2], [3], [], [1, 1, 5], [0, 2]])
    found = inner_products.highest_products(table, table.vec_id == 0, k=3)
    assert [tuple(r)[1:] for r in found.orderBy("rank").collect()] == [(1, 4, 4 << 20), (2, 1, 3 << 20), (3, 3, 3 << 20)]


@pytest.mark.parametrize("find", [inner_products.by_length, inner_products.by_coordinates])
def test_pruning_keeps_every_pair_that_counts(find):
    rows = _whole(_made_up(500, seed=2))
    rows = rows[np.argsort(-(rows ** 2).sum(1), kind="stable")]
    queries = rows[::25]
    products = queries @ rows.T
    least = np.sort(products, axis=1)[:, -12]
    query, vector, scores = find(queries, rows, least, 12)
    assert set(zip(query, vector)) == set(zip(*np.nonzero(products >= least[:, None])))
    assert (scores == products[query, vector]).all()
