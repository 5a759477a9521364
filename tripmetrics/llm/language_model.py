"""A hidden Markov language model of whole texts.

The commonest words each have an emission of their own; rarer ones share
emissions by their last letters, and within such a class follow their counts.
Baum-Welch trains the latent states: every partition sums its expected counts,
Spark adds them up, and the driver only sees the table of classes, whose size is
fixed.  A text's likelihood comes from the scaled forward recursion over all of it.

Word counts are a table as large as the vocabulary.  The workers hold its
``HELD_WORDS`` commonest; the rest, none of which can be frequent, is joined.
"""

from __future__ import annotations

from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.tables import fold, stored, table, with_fields
from tripmetrics.llm.words import Words, blocks, mix, split_words

STATES = 8
ROUNDS = 4
#: Words with an emission of their own, and classes by ending for the others.
OWN_WORDS, ENDINGS = 8191, 4096
CLASSES = 1 + OWN_WORDS + ENDINGS
HELD_WORDS = 400_000
#: Training cuts texts into pieces of so many tokens; scoring never does.
PIECE = 64
SMOOTHING = 0.1
#: The token after the last word, and its class.
END, END_CLASS = 0, 0


def _ending(words: Words) -> np.ndarray:
    """Each word's class among the endings: its last four bytes, hashed."""
    value = np.zeros(len(words.start), np.uint64)
    for back in range(1, 5):
        value = value * np.uint64(257) + words.data[np.maximum(words.end - back, words.start)]
    return (1 + OWN_WORDS + mix(value) % np.uint64(ENDINGS)).astype(np.int32)


def _counted(batches):
    for block in blocks(batches):
        words = split_words(block.column("text"), lower=True)
        found, at, n = np.unique(words.hash.view(np.int64), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, END)), pa.array(np.append(_ending(words)[at], END_CLASS).astype(np.int32)),
             pa.array(np.append(n, len(block)))], ["word", "class", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), its ending's ``class`` and its count ``n``, the end
    token included."""
    return (docs.select("text").mapInArrow(_counted, "word long, class int, n long")
            .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")))


def _at_least(counts: DataFrame, most: int) -> int:
    """A count that at most ``most`` words reach."""
    steps = (counts.groupBy(F.floor(F.log2("n") * 8).alias("step"))
             .agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect())
    total, limit = 0, 1 << 62
    for s in steps:
        total += s["words"]
        if total > most:
            break
        limit = s["n"]
    return limit


class Vocabulary:
    """The held words, sorted by hash, with log weights and classes; each class's
    log mass."""

    def __init__(self, counts: DataFrame):
        held = (counts.filter((F.col("n") >= _at_least(counts, HELD_WORDS)) | (F.col("word") == END))
                .toArrow().sort_by("word"))
        self.word, n = held["word"].to_numpy(), held["n"].to_numpy()
        self.log_weight, self.seen = np.log10(n + SMOOTHING), n > 0
        self.classes = held["class"].to_numpy().copy()
        words = np.flatnonzero(self.word != END)
        own = words[np.argsort(-n[words], kind="stable")[:OWN_WORDS]]
        mass = np.full(CLASSES, SMOOTHING)  # a class of endings also holds one unseen word
        for row in counts.groupBy("class").agg(F.sum(F.col("n") + SMOOTHING).alias("mass")).collect():
            mass[row["class"]] += row["mass"]
        np.subtract.at(mass, self.classes[own], n[own] + SMOOTHING)
        self.classes[own] = 1 + np.arange(len(own))
        mass[self.classes[own]] = n[own] + SMOOTHING
        mass[END_CLASS] -= SMOOTHING
        self.log_mass = np.log10(np.maximum(mass, SMOOTHING))

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return at, self.word[at] == word


def encoded(docs: DataFrame, vocabulary) -> DataFrame:
    """``docs`` without ``text``, with each text's token classes, its sums over held
    words, and its other words (``rare``) with their counts."""
    kept = docs.drop("text")
    names = kept.columns

    def run(batches):
        v: Vocabulary = vocabulary.value
        end_at, _ = v.find(np.array([END]))
        for block in blocks(batches):
            words = split_words(block.column("text"), lower=True)
            texts, word = len(block), words.hash.view(np.int64)
            at, held = v.find(word)
            classes = np.where(held, v.classes[at], _ending(words)).astype(np.uint16)
            end = words.first[1:] + np.arange(texts)  # an end token after each text's words
            sequence = np.full(len(word) + texts, END_CLASS, np.uint16)
            sequence[np.setdiff1d(np.arange(len(sequence)), end, assume_unique=True)] = classes
            data, upto = sequence.tobytes(), np.append(0, end + 1) * 2
            weight = np.bincount(words.doc, np.where(held, v.log_weight[at], 0), texts)
            known = np.bincount(words.doc, held, texts).astype(np.int64) + int(v.seen[end_at[0]])
            inside = -np.bincount(words.doc, v.log_mass[classes], texts)
            rare = np.flatnonzero(~held)
            starts = np.searchsorted(words.doc[rare], np.arange(texts + 1))
            yield pa.RecordBatch.from_arrays([
                *(block.column(c) for c in names),
                pa.array([data[a:b] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist())], pa.binary()),
                pa.array(weight + v.log_weight[end_at[0]]), pa.array(inside - v.log_mass[END_CLASS]), pa.array(known),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(word[rare]))],
                [*names, "classes", "log_weight", "log_inside", "known", "rare"])

    return docs.select(*names, "text").mapInArrow(run, with_fields(
        kept, classes="binary", log_weight="double", log_inside="double", known="long", rare="array<bigint>"))


class Model:
    """Start, transition and emission probabilities; the first are random."""

    def __init__(self, mass: np.ndarray):
        noise = np.random.default_rng(0).uniform(0.2, 1.8, (CLASSES, STATES))
        self.start = np.full(STATES, 1 / STATES)
        self.inner = self.start  # of pieces that begin inside a text
        self.move = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
        self.emit = self._columns(noise * mass[:, None])

    @staticmethod
    def _columns(counts: np.ndarray) -> np.ndarray:
        return (counts / counts.sum(axis=0)).astype(np.float32)

    def update(self, sums: dict[int, np.ndarray], mass: np.ndarray) -> None:
        """New probabilities from expected counts: by class, and below zero those
        of starts (-1, -2) and moves (-3 and less)."""
        none = np.zeros(STATES)
        counts = np.array([sums.get(c, none) for c in range(CLASSES)])
        prior = mass / mass.sum()
        self.emit = self._columns(counts + 20 * prior[:, None])
        self.start, self.inner = ((x + 0.1) / (x + 0.1).sum() for x in (sums.get(-1, none), sums.get(-2, none)))
        move = np.array([sums.get(-3 - s, none) for s in range(STATES)]) + 0.1
        self.move = move / move.sum(axis=1, keepdims=True)


def _pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' tokens as padded rows of ``PIECE``; the rows' lengths; which rows
    begin a text."""
    texts = [np.frombuffer(x, np.uint16) for x in column.to_pylist()]
    size = np.array([len(t) for t in texts])
    rows = -(-size // PIECE)
    first = np.cumsum(rows) - rows
    out = np.zeros((rows.sum(), PIECE), np.uint16)
    flat = np.repeat(first * PIECE - (np.cumsum(size) - size), size) + np.arange(size.sum())
    out.ravel()[flat] = np.concatenate(texts)
    length = np.full(len(out), PIECE)
    length[first + rows - 1] = size - (rows - 1) * PIECE
    begins = np.zeros(len(out), bool)
    begins[first] = True
    return out, length, begins


def _expected(model: Model, tokens: np.ndarray, length: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Expected counts over padded pieces: a row per class, then starts and moves."""
    order = np.argsort(-length, kind="stable")
    tokens, length, begins = tokens[order].T, length[order], begins[order]
    active = [int(np.searchsorted(-length, -t, side="left")) for t in range(PIECE)]  # pieces longer than t
    move, emitted = model.move.astype(np.float32), model.emit[tokens]
    ahead = np.zeros(emitted.shape, np.float32)
    state = np.where(begins[:, None], model.start, model.inner).astype(np.float32)
    ones = np.ones((STATES, STATES), np.float32)  # a product with it sums each row, in every column
    for t in range(PIECE):
        n = active[t]
        if not n:
            break
        state = (state[:n] if t == 0 else state[:n] @ move) * emitted[t, :n]
        state /= state @ ones
        ahead[t, :n] = state
    sums = np.zeros((CLASSES + 2 + STATES, STATES))
    back, moves = np.ones((len(length), STATES), np.float32), np.zeros((STATES, STATES))
    for t in range(PIECE - 1, -1, -1):
        n = active[t]
        if t + 1 < PIECE and (m := active[t + 1]):
            seen = back[:m] * emitted[t + 1, :m]
            before = seen @ move.T
            scale = (ahead[t, :m] * before) @ ones
            back[:m] = before / scale
            moves += ahead[t, :m].T @ (seen / scale)
        ahead[t, :n] *= back[:n]
    sums[CLASSES + 2:] = moves * move
    sums[CLASSES] = ahead[0, begins].sum(axis=0)
    sums[CLASSES + 1] = ahead[0, ~begins].sum(axis=0)
    inside = np.arange(PIECE)[:, None] < length
    seen, weight = tokens[inside], ahead[inside]
    for s in range(STATES):
        sums[:CLASSES, s] = np.bincount(seen, weight[:, s], CLASSES)
    return sums


def train(texts: DataFrame, log_mass: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over the ``classes`` of all ``texts``."""
    mass, context = 10 ** log_mass, texts.sparkSession.sparkContext
    model, states = Model(mass), [f"s{s}" for s in range(STATES)]
    names = np.concatenate([np.arange(CLASSES), -1 - np.arange(2 + STATES)]).astype(np.int32)
    for _ in range(rounds):
        shared = context.broadcast(model)

        def expect(batches, shared=shared):
            total = np.zeros((len(names), STATES))
            for block in blocks(batches, "classes", 400_000):
                total += _expected(shared.value, *_pieces(block.column("classes")))
            some = total.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(names[some]), *map(pa.array, total[some].T)], ["name", *states])

        sums = (texts.select("classes").mapInArrow(expect, "name int, " + ", ".join(f"{s} double" for s in states))
                .groupBy("name").agg(*(F.sum(s).alias(s) for s in states)).collect())
        model.update({row["name"]: np.array(row[1:]) for row in sums}, mass)
    return model


def log_likelihoods(model: Model, texts: list[bytes]) -> np.ndarray:
    """log10 of each token sequence's probability, by the scaled forward recursion.

    Texts advance together, the longest first in the rows, so those that have
    ended drop off the end.
    """
    sequences = [np.frombuffer(t, np.uint16) for t in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(sequences[i]))
    length = np.array([len(sequences[i]) for i in order])
    first = np.cumsum(length) - length
    tokens = np.concatenate([sequences[i] for i in order])
    total, state = np.zeros(len(order)), np.tile(model.start, (len(order), 1))
    for t in range(length[0]):
        n = int(np.searchsorted(-length, -t, side="left"))
        state = (state[:n] if t == 0 else state[:n] @ model.move) * model.emit[tokens[first[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def _forward(model):
    def run(batches):
        for block in blocks(batches, "classes", 20_000_000):
            texts = block.column("classes").to_pylist()
            yield pa.RecordBatch.from_arrays([
                block.column("row"), pa.array([len(t) // 2 for t in texts], pa.int64()),
                pa.array(log_likelihoods(model.value, texts))], ["row", "n_tokens", "log_classes"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, learnt from the rows that are not ``held_out``.

    ``base_score`` is the text's log10 probability by smoothed word counts,
    ``score`` that by the hidden Markov model.  A null or empty text is its end
    token alone.  Each input row gives one row, repeated ones too; with every row
    held out, all words are unknown.  Columns of the results' names are replaced, and
    all others kept.
    """
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    given = F.struct(*[c for c in docs.columns if c not in ("text", *results)])
    docs = docs.select(given.alias("given"), "text", "held_out", F.monotonically_increasing_id().alias("row"))
    context = docs.sparkSession.sparkContext
    counts = stored(word_counts(docs.filter("NOT held_out")), "word_counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    held = Vocabulary(counts if size["words"] else counts.union(
        docs.sparkSession.sql(f"SELECT {END}L, {END_CLASS}, 0L")))
    texts = stored(encoded(docs, context.broadcast(held)), "tokens")
    model = context.broadcast(train(texts.filter("NOT held_out"), held.log_mass))
    likelihood = texts.select("row", "classes").mapInArrow(_forward(model), "row long, n_tokens long, log_classes double")
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_weight"),
                 F.count("n").alias("rare_known")))
    total = log10(size["tokens"] + SMOOTHING * (size["words"] + 1))
    weight = F.col("log_weight") + F.coalesce("rare_weight", F.lit(0.0))
    return (texts.drop("classes", "rare").join(likelihood, "row").join(rare, "row", "left")
            .withColumn("n_known", F.col("known") + F.coalesce("rare_known", F.lit(0)))
            .withColumn("train_tokens", F.lit(size["tokens"]).cast("long"))
            .withColumn("base_score", weight - F.col("n_tokens") * total)
            .withColumn("score", F.col("log_classes") + F.col("log_inside") + weight)
            .select("given.*", *results))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, with every tenth by id hash held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 10) == 0).alias("held_out"))
    return score_texts(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
