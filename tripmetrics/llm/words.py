"""Words of a whole Arrow text column at once.

A word is a maximal run of bytes other than the space and ``\\t \\n \\v \\f \\r``;
since UTF-8 never uses these bytes inside a longer character, cutting bytes
and cutting characters give the same words.  All functions work on the
column's own byte buffer with numpy, so a batch costs a few vector passes
however its words are spread over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about so many bytes, to bound a task's memory.
BLOCK_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``start``/``end`` are byte offsets into ``data``; ``doc`` is each word's
    text number; ``first`` has each text's first word (one more entry than
    texts); ``hash`` identifies the word's bytes.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offset in them; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches, column: str = "text", size: int = BLOCK_BYTES, more: str | None = None) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices holding about ``size`` bytes of text; a
    longer text is a slice of its own.  ``more`` names a column of text lists whose
    bytes count too."""
    for batch in batches:
        ends = np.cumsum(_lengths(batch.column(column)))
        if more:
            lists = batch.column(more)
            ends += np.append(0, np.cumsum(_lengths(lists.values)))[lists.offsets.to_numpy()[1:]]
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def split_words(column: pa.Array, lower: bool = False, strip: bool = False) -> Words:
    """The words of every text of ``column``; ``lower`` turns A-Z into a-z first,
    ``strip`` takes up to three ASCII marks off either end of a word."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets[:-1]] |= inside[offsets[:-1]]  # a text's first byte starts a word
    closes = np.zeros(n + 1, bool)
    closes[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(closes)
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    for _ in range(3 * strip):
        start = start + (_MARK[data[start]] & (end - start > 1))
        end = end - (_MARK[data[end - 1]] & (end - start > 1))
    return Words(data, offsets, start, end, doc, first, span_hash(data, start, end))


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, by differences of one running
    polynomial: equal bytes hash alike wherever they stand."""
    if not len(start):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=running[1:])
    value = (running[end] - running[start]) * inverse[start]
    return mix(value + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


_table: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64, grown as needed."""
    global _table
    if len(_table[0]) < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(int(_BASE), -1, 1 << 64)
        _table = tuple(np.multiply.accumulate(
            np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
            for b in (int(_BASE), inverse))
    return _table


def runs(hashes: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` successive words of one text, and the place
    of each run's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, np.uint64)
    for k in range(width):
        value = value * np.uint64(0x5851F42D4C957F2D) + hashes[k:k + n]
    at = np.flatnonzero(doc[:n] == doc[width - 1:])
    return mix(value[at]), at
