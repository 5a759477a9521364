"""Clusters of vectors around centroids, computed exactly in whole numbers.

Vectors are stored once in chunks, each with its own lossless dictionaries: the
dimensions are cut into blocks, a block lists its distinct subvectors, and a vector
is one code a block.  A round computes the distance of every distinct subvector
to every centroid once, and adds these up by code.  New centroids come from counts
of codes, so no round decodes a vector or shuffles more than one sum for each
centroid, dimension and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.tables import stored, table
from tripmetrics.llm.vectors import matrix, whole_vectors

#: Vectors in a chunk at most; their codes fit in 16 bits.
CHUNK = 16_384
#: Blocks are joined while a distinct subvector of the joint block stands for so many vectors.
SHARED_BY = 4

_CHUNKS = ("vec_ids array<long>, widths array<int>, sizes array<int>, subvectors array<int>, codes array<short>")


@dataclass
class Block:
    """Successive dimensions: their distinct subvectors, and which one each vector has."""

    subvectors: np.ndarray
    codes: np.ndarray


def dictionary_blocks(vectors: np.ndarray) -> list[Block]:
    """``vectors`` (one a row) as blocks, from one dimension each to joint ones."""
    blocks = [Block(*_distinct(column)) for column in vectors.T]
    for block in blocks:
        block.subvectors = block.subvectors[:, None]
    joined = True
    while joined:
        before, blocks = blocks, []
        for pair in batched(before, 2):
            blocks += _join(*pair) if len(pair) == 2 else pair
        joined = len(blocks) < len(before)
    return blocks


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_inverse=True)


def _join(left: Block, right: Block) -> list[Block]:
    """Both as one block, unless too few vectors share its subvectors."""
    n = len(right.subvectors)
    pairs, codes = _distinct(left.codes.astype(np.int64) * n + right.codes)
    if len(pairs) * SHARED_BY > len(codes):
        return [left, right]
    return [Block(np.hstack([left.subvectors[pairs // n], right.subvectors[pairs % n]]), codes)]


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            part = batch.slice(at, CHUNK)
            blocks = dictionary_blocks(matrix(part.column("values")))
            row = {"vec_ids": part.column("vec_id").to_numpy(),
                   "widths": [b.subvectors.shape[1] for b in blocks],
                   "sizes": [len(b.subvectors) for b in blocks],
                   "subvectors": np.concatenate([b.subvectors.ravel() for b in blocks]),
                   "codes": np.concatenate([b.codes for b in blocks])}
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int16())
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.asarray(v).astype(t.to_pandas_dtype())], pa.list_(t)) for v, t in zip(row.values(), types)],
                list(row))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[Block]]]:
    """The ids and blocks of every stored chunk."""
    for batch in batches:
        for at in range(len(batch)):
            ids, widths, sizes, subvectors, codes = (c[at].values.to_numpy() for c in batch.columns)
            ends = np.cumsum(widths * sizes)
            yield ids, [Block(subvectors[end - w * n:end].reshape(n, w).astype(np.int64), code)
                        for end, w, n, code in zip(ends, widths, sizes, codes.reshape(len(widths), -1))]


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    total, at = np.zeros((len(blocks[0].codes), len(centroids)), np.int64), 0
    for block in blocks:
        width = block.subvectors.shape[1]
        apart = block.subvectors[:, None] - centroids[None, :, at:at + width]
        total += (apart * apart).sum(2)[block.codes]
        at += width
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray):
    """Per centroid, over a task's vectors nearest to it: the sum of each dimension,
    then their number and the sum of their distances."""
    k, dims = centroids.shape

    def add_up(batches):
        total = np.zeros((k, dims + 2), np.int64)
        for _, blocks in _chunks(batches):
            cluster, distance = nearest(blocks, centroids)
            at = 0
            for block in blocks:
                n, width = block.subvectors.shape
                times = np.bincount(cluster * n + block.codes, minlength=k * n).reshape(k, n)
                total[:, at:at + width] += times @ block.subvectors
                at += width
            total[:, dims] += np.bincount(cluster, minlength=k)
            np.add.at(total[:, dims + 1], cluster, distance)
        cluster, field = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, field, total)],
                                         ["cluster", "field", "total"])

    return add_up


@dataclass
class Clusters:
    """Centroids, and the number and summed squared distance of each one's vectors."""

    centroids: np.ndarray
    sizes: np.ndarray
    inertia: np.ndarray


def _total(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    tasks = chunks.mapInArrow(_sums(centroids), "cluster long, field long, total long")
    for row in tasks.groupBy("cluster", "field").agg(F.sum("total").alias("total")).collect():
        sums[row.cluster, row.field] = row.total
    return sums


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64,
                    seed: int = 3) -> tuple[DataFrame, Clusters]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector, and the clusters.

    Takes ``vec_id`` and ``embedding``; vectors of another length than ``dims`` or
    with missing or non-finite components are left out.  The first centroids are
    the ``k`` vectors whose ids hash lowest under ``seed``, or all where there are
    fewer.  A round moves every centroid to the floor of its vectors' mean; one
    without vectors stays.  Rounds end early once no centroid moves.  Ties go to
    the smaller cluster number; repeated rows count each; an empty table gives none.
    """
    whole = whole_vectors(vectors, dims)
    chunks = stored(whole.mapInArrow(_encode, _CHUNKS), "vector_chunks")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(lot, "values").limit(k).collect()
    centroids = np.array([r["values"] for r in first], np.int64).reshape(-1, dims)
    sums = _total(chunks, centroids)
    for _ in range(rounds):
        sizes = sums[:, [dims]]
        moved = np.where(sizes > 0, sums[:, :dims] // np.maximum(sizes, 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved
        sums = _total(chunks, centroids)

    def assign(batches):
        for ids, blocks in _chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (ids, *nearest(blocks, centroids))],
                                             ["vec_id", "cluster", "distance"])

    assigned = chunks.mapInArrow(assign, "vec_id long, cluster long, distance long")
    return assigned.withColumn("cluster", F.col("cluster").cast("int")), Clusters(centroids, sums[:, dims], sums[:, dims + 1])


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of ``embeddings`` with its cluster, its distance, and how tight the
    cluster and the whole clustering are, to pick varied or typical training texts."""
    assigned, found = cluster_vectors(table(spark, folder, "embeddings"))
    total = int(found.inertia.sum())
    facts = spark.createDataFrame(
        [(c, int(inertia), total, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for c, (inertia, centroid) in enumerate(zip(found.inertia, found.centroids.tolist()))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
