"""Toxicity scores by FTRL-proximal logistic regression.

A text's features are its distinct words, word pairs and pairs with one word
between them, hashed into ``BUCKETS`` coordinates.  FTRL keeps a learning rate
per coordinate and its L1 term leaves most weights at zero, so the model is a
short list that every worker holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.tables import fold, table, with_fields
from tripmetrics.llm.words import Words, blocks, mix, runs, split_words

BUCKETS = 1 << 20
#: The model is fitted on about so many labelled texts, drawn by a hash of their
#: ids, or on all where there are fewer.
TRAINING_TEXTS = 20_000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.0
THRESHOLD = 0.3


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashed features of a block, repeats included."""
    pair, pair_at = runs(words.hash, words.doc, 2)
    gap_at = np.flatnonzero(words.doc[:-2] == words.doc[2:])
    gap = mix(words.hash[gap_at] * np.uint64(3) + mix(words.hash[gap_at + 2]))
    return (np.concatenate([words.doc, words.doc[pair_at], words.doc[gap_at]]),
            (np.concatenate([words.hash, pair, gap]) % np.uint64(BUCKETS)).astype(np.int32))


def _training_rows(batches):
    """Each text's distinct features and its label."""
    for block in blocks(batches):
        doc, feature = _features(split_words(block.column("text"), lower=True, strip=True))
        key = np.unique(doc.astype(np.int64) * BUCKETS + feature)
        upto = np.searchsorted(key, np.arange(len(block) + 1) * BUCKETS)
        data = (key % BUCKETS).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([data[a:b].tobytes() for a, b in zip(upto[:-1], upto[1:])], pa.binary()),
             block.column("toxic").cast(pa.int32())], ["features", "toxic"])


def _fit(batches):
    """FTRL-proximal over the sample, text by text; returns the nonzero weights."""
    rows = [(np.frombuffer(f, np.int32), y) for b in batches
            for f, y in zip(b.column("features").to_pylist(), b.column("toxic").to_pylist())]
    np.random.default_rng(0).shuffle(rows)
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for features, label in rows:
            at = np.append(features, BUCKETS)  # the last coordinate is the intercept
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
    w = weights(np.arange(BUCKETS + 1))
    kept = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64()), pa.array(w[kept])], ["feature", "weight"])


def fit(labelled: DataFrame, size: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights by feature, the intercept last, from rows of ``doc_id``, ``text``
    and ``toxic`` (0 or 1; rows with another label are left out).

    Without any labelled row nothing is known to be toxic, and every text scores 0.
    """
    rows = labelled.filter(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")
    count = rows.count()
    if not count:
        return np.append(np.zeros(BUCKETS, np.float32), np.float32(-np.inf))
    share = max(1, int(min(1, size / count) * 1_000_000))
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    found = (sample.mapInArrow(_training_rows, "features binary, toxic int").repartition(1)
             .mapInArrow(_fit, "feature long, weight double").toArrow())
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[found["feature"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic.

    Only the text counts.  Null and empty texts get the intercept's
    probability; a column ``score`` in ``docs`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        w = shared.value
        for block in blocks(batches):
            doc, feature = _features(split_words(block.column("text"), lower=True, strip=True))
            hit = np.flatnonzero(w[feature])
            key = np.unique(doc[hit].astype(np.int64) * BUCKETS + feature[hit])
            total = np.bincount(key // BUCKETS, w[key % BUCKETS], len(block)) + w[BUCKETS]
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(1 / (1 + np.exp(-total)))],
                                             [*block.schema.names, "score"])

    return docs.mapInArrow(run, with_fields(docs, score="double"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a toxicity label, without every fourth by id hash, which
    are held out."""
    known = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").filter(fold(F.col("doc_id"), 4) != 2).join(known, "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    weights = fit(labelled_documents(docs, table(spark, folder, "labels")))
    return score(docs, weights).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
