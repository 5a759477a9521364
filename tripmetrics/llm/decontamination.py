"""Benchmark leaks in a corpus, by latent semantic retrieval.

Passages become TF-IDF vectors over hashed words.  A randomised decomposition of the
whole corpus, summed over partitions in one pass, gives a few latent dimensions.
Windows of every text close to a benchmark item there are checked by the longest
common subsequence of words, as a whole and for the item's answer, which finds
copies and paraphrases and leaves texts on the same subject alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.tables import stored, table
from tripmetrics.llm.words import Words, blocks, runs, split_words

#: Hashed words of the vectors; latent dimensions, and further ones for accuracy.
WORDS, LATENT, EXTRA = 8192, 64, 8
#: Power of the inverse document frequency: rare words tell items apart.
RARITY = 3
#: Words of a training passage, and the step of windows.
PASSAGE, STEP = 64, 8
#: Low, since a missed window is a missed leak; the comparison of words drops the others.
MIN_COSINE = 0.4
#: Shares of an item's words, and of its answer's, that must follow in order.
MIN_SHARED, MIN_ANSWER = 0.65, 0.5
#: Shorter items say too little for vectors; they are matched as exact word sequences.
MIN_ITEM_WORDS = 8
#: Steps on either side of a window that are compared too.
AROUND = 2
#: Items compared at a time.
ITEMS = 256
#: Coded words are handled in blocks of so many bytes, which processor caches hold.
BLOCK_BYTES = 200_000
#: No word's code.
PAD = 1 << 16


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _words(column: pa.Array) -> Words:
    return split_words(column, lower=True, strip=True)


def _codes(words: Words) -> list[np.ndarray]:
    """Each text's words in lower case, as 16-bit hashes."""
    return np.split((words.hash >> np.uint64(48)).astype(np.uint16), words.first[1:-1])


class ShortItems:
    """Benchmark items of under ``MIN_ITEM_WORDS`` words, found as exact word sequences."""

    def __init__(self, ids: list, words: Words):
        counts = words.counts
        self.by_length = {}
        for n in range(1, MIN_ITEM_WORDS):
            own = np.flatnonzero(counts == n)
            if len(own):
                value, at = runs(words.hash, words.doc, n)
                value = value[np.isin(words.doc[at], own)]
                order = np.argsort(value, kind="stable")
                self.by_length[n] = value[order], np.array([ids[i] for i in own], np.int64)[order]

    def found(self, words: Words, texts: int) -> list[list[int]]:
        """The items that each text holds."""
        out: list[set[int]] = [set() for _ in range(texts)]
        for n, (items, ids) in self.by_length.items():
            value, at = runs(words.hash, words.doc, n)
            here = np.flatnonzero(np.isin(value, items))
            low, high = (np.searchsorted(items, value[here], side=side) for side in ("left", "right"))
            for doc, a, b in zip(words.doc[at[here]].tolist(), low, high):
                out[doc].update(ids[a:b].tolist())
        return [sorted(o) for o in out]


def _coded(short: ShortItems):
    def run(batches):
        for block in blocks(batches):
            words = _words(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_key"), pa.array([c.tobytes() for c in _codes(words)], pa.binary()),
                 pa.array(short.found(words, len(block)), pa.list_(pa.int64()))], ["doc_id", "text_key", "codes", "short_items"])
    return run


def _rows(codes: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All words' codes as rows of ``width``, padded by ``PAD``; each text's first row."""
    size = np.array([len(c) for c in codes])
    count = -(-size // width)
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.full((first[-1], width), PAD, np.int32)
    flat = np.repeat(first[:-1] * width - (np.cumsum(size) - size), size) + np.arange(size.sum())
    out.ravel()[flat] = np.concatenate(codes) if len(codes) else 0
    return out, first


def _hashed(codes: np.ndarray) -> np.ndarray:
    """Each code's place among the ``WORDS`` hashed words, the padding after them."""
    return np.where(codes == PAD, WORDS, codes % WORDS)


def _summed(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row of words the sum of their vectors."""
    total = np.zeros((len(rows), vectors.shape[1]), np.float32)
    for column in rows.T:
        total += vectors.take(column, axis=0)
    return total


def _read(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(c, np.uint16) for c in batch.column("codes").to_pylist()]


def _frequencies(batches):
    """In how many passages each hashed word stands; at ``WORDS``, the passages."""
    total = np.zeros(WORDS + 1, np.int64)
    for block in blocks(batches, "codes", BLOCK_BYTES):
        rows = np.sort(_hashed(_rows(_read(block), PASSAGE)[0]), axis=1)
        new = np.ones(rows.shape, bool)
        new[:, 1:] = rows[:, 1:] != rows[:, :-1]
        found = np.bincount(rows[new], minlength=WORDS + 1)
        found[WORDS] = len(rows)
        total += found
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(WORDS + 1)), pa.array(total)], ["word", "n"])


def _sketched(weighted):
    """The corpus' word-by-word product with a random matrix, summed over passages."""
    def run(batches):
        start = weighted.value
        total = np.zeros((start.shape[1], WORDS + 1))
        for block in blocks(batches, "codes", BLOCK_BYTES):
            rows = _hashed(_rows(_read(block), PASSAGE)[0])
            if not len(rows):
                continue
            for k, passage in enumerate(_summed(start, rows).T.astype(np.float64)):
                total[k] += np.bincount(rows.ravel(), np.repeat(passage, PASSAGE), WORDS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(WORDS)), *map(pa.array, total[:, :WORDS])],
                                         ["word", *(f"y{k}" for k in range(len(total)))])
    return run


def latent_vectors(coded: DataFrame) -> np.ndarray:
    """A vector per hashed word, by which a passage's vector is the sum of its words'.

    The sketch ``Y = AᵀAΩ`` of the TF-IDF matrix ``A`` gives its leading right singular
    vectors by the Nyström formula, so one pass over the corpus is enough.
    """
    frequency = np.zeros(WORDS + 1)
    for row in coded.mapInArrow(_frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        frequency[row["word"]] = row["n"]
    idf = np.log((1 + frequency[WORDS]) / (1 + frequency[:WORDS]))[:, None] ** RARITY
    size = LATENT + EXTRA
    random = np.linalg.qr(np.random.default_rng(0).standard_normal((WORDS, size)))[0]
    weighted = np.vstack([idf * random, np.zeros(size)]).astype(np.float32)
    names = [f"y{k}" for k in range(size)]
    # Each task returns a whole sketch, so there are only a few for each core.
    tasks = 4 * coded.sparkSession.sparkContext.defaultParallelism
    sums = (coded.coalesce(tasks).mapInArrow(_sketched(coded.sparkSession.sparkContext.broadcast(weighted)),
                             "word long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("word").agg(*(F.sum(n).alias(n) for n in names)).toArrow().sort_by("word"))
    y = np.stack([sums[n].to_numpy() for n in names], axis=1) * idf if len(sums) else np.zeros((WORDS, size))
    shift = 1e-6 * np.linalg.norm(y) + 1e-9
    y = y + shift * random
    inner = random.T @ y
    root = np.linalg.cholesky((inner + inner.T) / 2 + shift * np.eye(size))
    left, scale, _ = np.linalg.svd(np.linalg.solve(root, y.T).T, full_matrices=False)
    # Over its singular value each dimension varies alike, so common themes do not
    # make all texts look close.
    return np.vstack([idf * left[:, :LATENT] / scale[:LATENT], np.zeros(LATENT)]).astype(np.float32)


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, a column of its table at a time
    held in the bits of one number."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full
    for word in b:
        here = open_ & places.get(word, 0)
        open_ = (open_ + here | open_ - here) & full
    return len(a) - open_.bit_count()


class Items:
    """Benchmark items, their latent vectors, and the number of steps each spans."""

    def __init__(self, ids: list, codes: list[np.ndarray], vectors: np.ndarray):
        long = [i for i, c in enumerate(codes) if len(c) >= MIN_ITEM_WORDS]
        self.ids, self.codes, self.vectors = [ids[i] for i in long], [codes[i] for i in long], vectors
        own = np.array([vectors[c % WORDS].sum(axis=0) for c in self.codes]).reshape(-1, LATENT)
        self.own = (own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        self.length = np.array([len(c) for c in self.codes], int)
        self.steps = np.array([max(2, round(len(c) / STEP)) for c in self.codes], int)

    def leaks(self, texts: list[np.ndarray]):
        """(text, item, cosine, shared) of every leak in ``texts``."""
        rows, first = _rows(texts, STEP)
        sums = np.zeros((len(rows) + 1, LATENT))
        np.cumsum(_summed(self.vectors, _hashed(rows)), axis=0, out=sums[1:])
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        begin, end = first[text], first[text + 1]
        by_steps = np.argsort(self.steps, kind="stable")
        for low in range(0, len(by_steps), ITEMS):
            tile = by_steps[low:low + ITEMS]
            words = self._item_words(rows, tile)
            found: dict[tuple[int, int], list[tuple[int, float, int]]] = {}
            for steps in np.unique(self.steps[tile]):
                at = np.arange(len(text))
                window = (sums[np.minimum(at + steps, end)] - sums[:-1]).astype(np.float32)
                window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-9)
                same = np.flatnonzero(self.steps[tile] == steps)
                cosine = self.own[tile[same]] @ window.T
                near = (words[same].take(np.minimum(at + steps + AROUND, end), axis=1)
                        - words[same].take(np.maximum(at - AROUND, begin), axis=1))
                enough = np.ceil(MIN_SHARED * self.length[tile[same]]).astype(np.int32)
                for k, row in zip(*np.nonzero((near >= enough[:, None]) & (cosine >= MIN_COSINE))):
                    found.setdefault((int(text[row]), int(tile[same[k]])), []).append(
                        (int(near[k, row]), float(cosine[k, row]), int(row)))
            for (i, k), windows in found.items():
                confirmed = self._confirmed(texts[i], k, windows, int(first[i]))
                if confirmed:
                    yield i, self.ids[k], *confirmed

    def _item_words(self, rows: np.ndarray, tile: np.ndarray) -> np.ndarray:
        """For each item of ``tile``, how many words before each row are among its own."""
        codes = np.concatenate([self.codes[k] for k in tile])
        known, place = np.unique(codes, return_inverse=True)
        has = np.zeros((len(known) + 1, len(tile)), np.uint8)
        has[place, np.repeat(np.arange(len(tile)), self.length[tile])] = 1
        code = np.full(PAD + 1, len(known))
        code[known] = np.arange(len(known))
        here = np.zeros((len(rows), len(tile)), np.uint8)
        for column in code[rows].T:
            here += has.take(column, axis=0)
        total = np.zeros((len(tile), len(rows) + 1), np.int32)
        np.cumsum(here.T.copy(), axis=1, out=total[:, 1:])
        return total

    def _confirmed(self, text: np.ndarray, k: int, windows: list, first: int) -> tuple[float, float] | None:
        """Cosine and shared part of the first window to hold item ``k``; the one with
        most words may be another passage with the item's words."""
        item = self.codes[k].tolist()
        answer = item[-max(4, len(item) // 5):]
        for _, cosine, row in sorted(windows, reverse=True):
            at = (row - first) * STEP
            near = text[max(0, at - AROUND * STEP):at + (int(self.steps[k]) + AROUND) * STEP].tolist()
            there = set(near)
            if sum(map(there.__contains__, item)) < MIN_SHARED * len(item):
                continue  # no subsequence holds more of the item
            shared = common_words(item, near) / len(item)
            if shared >= MIN_SHARED and common_words(answer, near) >= MIN_ANSWER * len(answer):
                return cosine, shared
        return None


def _search(items):
    def run(batches):
        for block in blocks(batches, "codes", BLOCK_BYTES):
            exact = [(i, item, 1.0, 1.0) for i, own in enumerate(block.column("short_items").to_pylist()) for item in own]
            found = [*exact, *items.value.leaks(_read(block))]
            at = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(at), block.column("text_key").take(at), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.float64())],
                ["doc_id", "text_key", "item_id", "cosine", "shared"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_id``, ``cosine`` and ``shared`` (the share of the
    item's words found in order) for every text of ``docs`` that holds an item.

    ``benchmark`` (``item_id``, ``text``) is the query set: every worker holds it, at
    under 1 KB an item.  Items under ``MIN_ITEM_WORDS`` words are found where a text has
    exactly their words in a row, so an item of one common word is found in many texts.
    Null and empty texts and items hold nothing; repeated rows repeat their leaks.
    """
    asked = benchmark.select("item_id", "text").filter("item_id IS NOT NULL").toArrow().combine_chunks()
    ids, words = asked["item_id"].to_pylist(), _words(asked["text"])
    coded = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        _coded(ShortItems(ids, words)), "doc_id long, text_key long, codes binary, short_items array<long>"), "coded_words")
    items = Items(ids, _codes(words) if ids else [], latent_vectors(coded))
    return coded.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(items)),
                            "doc_id long, text_key long, item_id long, cosine double, shared double")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the rows whose text holds a benchmark item."""
    leaked = stored(benchmark_leaks(docs, benchmark), "leaks").select("text_key").distinct()
    return docs.join(leaked, text_key(docs["text"]) == leaked["text_key"], "left_anti")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, a row for each document and item."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_key")
