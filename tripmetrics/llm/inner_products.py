"""The vectors with the highest inner products, found exactly.

Vectors are ordered by length and read in buckets of similar length.  From the
scores a query has so far follows the least cosine that a bucket's vectors need to
be among its best.  Above 1 the bucket is skipped; a high one is checked on the bucket's
main coordinates first, where the rest is bounded by its length; a low one only
excludes the bucket's shorter vectors.  What is left gets its exact product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.llm.tables import stored, table
from tripmetrics.llm.vectors import matrix, whole_vectors
from tripmetrics.sources.workspace import run_dir

#: Vectors in a bucket, queries compared with it at a time, and queries in one pass over the vectors.
BUCKET, QUERIES, PASS = 2_048, 512, 20_000
#: From this least cosine on, half of the coordinates usually settle a pair.
HIGH_COSINE = 0.5
#: Share by which bounds are widened, against rounding.
_SLACK = 1e-9
_NONE = np.iinfo(np.int64).min


class Best:
    """The highest scores of each query so far, best first."""

    def __init__(self, queries: int, k: int):
        self.ids = np.zeros((queries, k), np.int64)
        self.scores = np.full((queries, k), _NONE)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in scores of some queries; of equal ones the smaller id comes first."""
        k = self.ids.shape[1]
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, k), query])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        order = np.lexsort((ids, ~scores, query))  # ~ reverses the order, also of the lowest number
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = order[rank < k], query[rank < k], rank[rank < k]
        self.ids[query, rank], self.scores[query, rank] = ids[order], scores[order]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, in floating point only where that is exact."""
    exact = _lengths(queries).max(initial=0) * _lengths(vectors).max(initial=0) < 2 ** 52
    kind = float if exact else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def _same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices, narrower ones ending in columns of zeros."""
    width = max(m.shape[1] for m in matrices)
    return [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]


def by_length(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int):
    """Pairs that may be among a query's ``k`` best, with their scores, from those vectors
    (longest first) that are long enough to reach ``least``."""
    needed = (least / np.maximum(_lengths(queries), 1)).min()
    vectors = vectors[:np.searchsorted(-_lengths(vectors) * (1 + _SLACK), -needed, side="right")]
    scores = _products(queries, vectors)
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    query, vector = np.nonzero(scores >= least[:, None])
    return query, vector, scores[query, vector]


def by_coordinates(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int):
    """As ``by_length``, after a bound from half of the coordinates: all pairs that reach ``least``."""
    main = np.argsort(-(vectors.astype(float) ** 2).sum(0), kind="stable")[:(vectors.shape[1] + 1) // 2]
    rest = np.setdiff1d(np.arange(vectors.shape[1]), main)
    bound = queries[:, main].astype(float) @ vectors[:, main].T.astype(float)
    bound += np.outer(_lengths(queries[:, rest]), _lengths(vectors[:, rest]))
    room = _SLACK * np.outer(_lengths(queries), _lengths(vectors))
    query, vector = np.nonzero(bound + room >= least[:, None])
    scores = np.zeros(len(query), np.int64)
    for at in range(0, len(query), 65_536):
        part = slice(at, at + 65_536)
        scores[part] = (queries[query[part]] * vectors[vector[part]]).sum(1)
    kept = scores >= least[query]
    return query[kept], vector[kept], scores[kept]


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    lengths = _lengths(queries)

    def compare(bucket_ids: np.ndarray, vectors: np.ndarray, part: np.ndarray, best: Best) -> None:
        cosine = best.scores[part, -1] / np.maximum(lengths[part] * _lengths(vectors).max(), 1)
        high = cosine > HIGH_COSINE
        for chosen, find in ((part[~high], by_length), (part[high & (cosine <= 1 + _SLACK)], by_coordinates)):
            if len(chosen):
                # One more than asked for, since a query may meet itself.
                query, vector, scores = find(*_same_width(queries[chosen], vectors), best.scores[chosen, -1], k + 1)
                other = query_ids[chosen[query]] != bucket_ids[vector]
                best.add(chosen[query[other]], bucket_ids[vector[other]], scores[other])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), k)
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                bucket = batch.slice(at, BUCKET)
                ids, vectors = bucket.column("vec_id").to_numpy(), matrix(bucket.column("values"))
                order = np.argsort(-_lengths(vectors), kind="stable")
                for first in range(0, len(queries), QUERIES):
                    part = np.arange(first, min(first + QUERIES, len(queries)))
                    compare(ids[order], vectors[order], part, best)
        query, place = np.nonzero(best.scores != _NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (query_ids[query], best.ids[query, place], best.scores[query, place])],
            ["query_id", "vec_id", "score"])

    return search


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` rows of ``vectors``
    (``vec_id``, ``embedding``) with the highest inner product with each query, or all where
    there are fewer.

    ``is_query`` picks the queries among the rows; a row is never its own partner.
    Components become whole numbers (``vectors.whole_vectors``), so scores are exact
    and ties go to the smaller id.  Rows without an id or a vector, or with missing or
    non-finite components, take no part; a shorter vector counts as ending in zeros; other
    columns are ignored.  Ids are taken as unique.

    Vectors are shuffled once, into ranges of length.  Queries go to them in passes of
    bounded size, and each task returns ``k`` rows a query at most.
    """
    spark = vectors.sparkSession
    length = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ordered = whole_vectors(vectors, None, is_query.alias("is_query")).withColumn("length", length)
    # Many vectors may have one length; the hash spreads them over tasks.
    ordered = stored(ordered.repartitionByRange(F.desc("length"), F.xxhash64("vec_id"))
                     .sortWithinPartitions(F.desc("length")).drop("length"), "vectors_by_length")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = run_dir(spark, "highest_products")
    columns = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], columns).write.parquet(path)
    for queries in batched(ordered.filter("is_query").orderBy("vec_id").toLocalIterator(), PASS):
        ids = np.array([q.vec_id for q in queries], np.int64)
        values = matrix(pa.array([q["values"] for q in queries], pa.list_(pa.int32())))
        found = ordered.select("vec_id", "values").mapInArrow(_search(ids, values, k), "query_id long, vec_id long, score long")
        (found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
    return spark.read.schema(columns).parquet(path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth id of ``embeddings`` the ten rows with the highest inner product,
    as a reference for approximate indexes and a sample of which texts resemble each other."""
    return highest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
