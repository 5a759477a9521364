"""Byte-level BPE encoding and decoding of whole text columns.

A text is cut by the vocabulary's split pattern; each distinct piece of a batch
is merged once, in numpy matrices that hold pieces of similar length as padded
rows of token ids.  In each round every row merges its pair of minimum rank,
leftmost first, and is compacted.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tripmetrics.llm.tables import table, with_fields
from tripmetrics.llm.words import blocks

#: What one match of the pattern holds is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: So many pieces' ids are remembered at most, to bound memory.
KNOWN = 400_000
#: Cells of one padded matrix.
MATRIX_CELLS = 2_000_000
_NONE = np.uint32(0xFFFFFFFF)


class PairTable:
    """An open-addressing hash table from a pair of ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = self._key(left, right)
        self.bits = max(8, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.uint32)
        self.probes, pending, slot = 0, np.arange(len(keys)), self._slot(keys)
        while len(pending):
            self.probes += 1
            free = self.keys[slot[pending]] == -1
            _, chosen = np.unique(slot[pending[free]], return_index=True)  # one key a slot
            placed = pending[free][chosen]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], merged[placed]
            pending = np.setdiff1d(pending, placed, assume_unique=True)
            slot[pending] = (slot[pending] + 1) & ((1 << self.bits) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, which is its rank too, or ``_NONE``."""
        keys = self._key(left, right)
        slot = self._slot(keys)
        out = np.full(keys.shape, _NONE, np.uint32)
        open_ = np.flatnonzero(np.ones(keys.shape, bool))
        keys, slot, flat = keys.ravel(), slot.ravel(), out.ravel()
        for _ in range(self.probes):
            there = self.keys[slot[open_]]
            hit = there == keys[open_]
            flat[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
        return flat.reshape(out.shape)


class Encoder:
    """Encodes texts by ``ranks`` (token bytes to id, lower merges first)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.token_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_length[list(ranks.values())] = [len(t) for t in ranks]
        self.token_end = np.cumsum(self.token_length)
        self.token_bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        pairs = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self.pairs = PairTable(*np.array(pairs or np.zeros((0, 3)), np.uint32).T)
        self.pieces: dict[str, bytes] = {}
        self.spaced: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as little-endian unsigned 32-bit integers.

        The pattern always cuts before a single space between two other
        characters, so such parts of a text are looked up whole.  A text with
        other white space around a space is cut by the pattern alone.
        """
        if len(self.pieces) + len(self.spaced) > KNOWN:
            self.pieces, self.spaced = {}, {}
        cut = [t.split(" ") for t in texts]
        self._learn_spaced(list(set().union(*cut).difference(self.spaced)))
        find, heads, tails = self.spaced.__getitem__, [], []
        for text, (head, *parts) in zip(texts, cut):
            ids = list(map(find, parts))
            plain = None in ids or parts and (not head or head[-1].isspace())
            heads.append(text if plain else head)
            tails.append(b"" if plain else b"".join(ids))
        return [head + tail for head, tail in zip(self._encode_pieces(heads), tails)]

    def _learn_spaced(self, parts: list[str]) -> None:
        """Ids of each part with a space before it; None where the cut would be wrong."""
        good = [p for p in parts if p and not p[0].isspace() and not p[-1].isspace()]
        self.spaced.update(dict.fromkeys(parts))
        self.spaced.update(zip(good, self._encode_pieces([" " + p for p in good])))

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        cut = list(map(self.split, texts))
        new = list(set().union(*cut).difference(self.pieces))
        self.pieces.update(zip(new, self._merge_all([p.encode("utf-8", "replace") for p in new])))
        find = self.pieces.__getitem__
        return [b"".join(map(find, pieces)) for pieces in cut]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each row of ids stands for."""
        tokens = np.frombuffer(b"".join(ids), "<u4")
        length = self.token_length[tokens]
        end = np.cumsum(length)
        shift = np.repeat(self.token_end[tokens] - end, length)
        data = self.token_bytes[shift + np.arange(len(shift))].tobytes()
        upto = np.concatenate([[0], end])[np.cumsum([0] + [len(x) // 4 for x in ids])]
        return [data[a:b] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist())]

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece; pieces of similar length share a matrix."""
        length = np.array([len(p) for p in pieces], np.int64)
        order, out, at = np.argsort(length, kind="stable"), [b""] * len(pieces), 0
        while at < len(order):
            limit = 1 << int(length[order[at]] - 1).bit_length()  # up to the next power of two
            to = min(int(np.searchsorted(length[order], limit, side="right")), at + max(1, MATRIX_CELLS // limit))
            rows = order[at:to]
            width = int(length[rows].max())
            data = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8)
            cells = self.byte_ids[data.reshape(len(rows), width)]
            for i, ids in zip(rows, self._merge(cells, length[rows].copy())):
                out[i] = ids
            at = to
        return out

    def _merge(self, ids: np.ndarray, length: np.ndarray) -> list[bytes]:
        """Merge padded rows until none has a known pair.

        A round merges every place of the row's minimum pair that does not
        overlap one to its left.  That equals merging one place after the other:
        a merged token only forms pairs of higher rank.
        """
        out: list[bytes] = [b""] * len(ids)
        row = np.arange(len(ids))
        ranks = self._ranks(ids, length)
        while len(ids):
            least = ranks.min(axis=1) if ranks.shape[1] else np.full(len(ids), _NONE)
            done = least == _NONE
            if done.any():
                inside = np.arange(ids.shape[1]) < length[done, None]
                data, upto = ids[done][inside].astype("<u4").tobytes(), np.cumsum(length[done]) * 4
                for i, a, b in zip(row[done].tolist(), [0, *upto.tolist()], upto.tolist()):
                    out[i] = data[a:b]
            ids, length, row, ranks, least = (x[~done] for x in (ids, length, row, ranks, least))
            if not len(ids):
                break
            here = ranks == least[:, None]
            here = _every_other(here)
            keep = np.ones(ids.shape, bool)
            keep[:, 1:] = ~here
            ids[:, :-1][here] = np.broadcast_to(least[:, None], here.shape)[here]
            keep &= np.arange(ids.shape[1]) < length[:, None]
            length = keep.sum(axis=1)
            packed = np.zeros((len(ids), int(length.max())), np.uint32)
            packed[np.arange(packed.shape[1]) < length[:, None]] = ids[keep]
            ids = packed
            ranks = self._ranks(ids, length)
        return out

    def _ranks(self, ids: np.ndarray, length: np.ndarray) -> np.ndarray:
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        ranks[np.arange(1, ids.shape[1]) >= length[:, None]] = _NONE
        return ranks


def _every_other(here: np.ndarray) -> np.ndarray:
    """Of each run of neighbouring true cells in a row, the first, third, ..."""
    at = np.arange(here.shape[1])
    begin = here.copy()
    begin[:, 1:] &= ~here[:, :-1]
    since = at - np.maximum.accumulate(np.where(begin, at, -1), axis=1)
    return here & (since % 2 == 0)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """A rank file: per line a token in base 64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    """One encoder per worker process, built when first needed."""
    return Encoder(read_ranks(ranks))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs``' columns and ``token_ids``: the ids of ``text`` as little-endian
    unsigned 32-bit integers; ``decoded``: the bytes they stand for.

    A null or empty text has no ids.  Columns of ``docs`` named ``token_ids`` or
    ``decoded`` are replaced.  The rank file (under 1 MB) is read once and
    sent to the workers.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    docs = docs.drop("token_ids", "decoded")

    def encode(batches):
        encoder = _encoder(ranks.value)
        for block in blocks(batches):
            ids = encoder.encode([t or "" for t in block.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.binary())],
                [*block.schema.names, "token_ids", "decoded"])

    schema = with_fields(docs, token_ids="binary", decoded="binary")
    return docs.mapInArrow(encode, schema)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, rank_file or default_rank_file()).selectExpr(
        "doc_id", "octet_length(token_ids) DIV 4 AS n_tokens", "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256")
