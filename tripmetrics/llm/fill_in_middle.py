"""Training texts for filling in a missing middle.

A text is cut at two unit boundaries and its parts are written out of order, marked
by sentinels.  The boundaries come from a wavelet matrix over the classes of a text
block's bytes: it tells in a few lookups how many bytes of a class lie before any
place, so one matrix serves all texts of the block and all kinds of units.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.tables import table
from tripmetrics.llm.words import blocks, text_bytes

#: Classes of bytes.  UTF-8 uses bytes of the last one only after a character's first.
OTHER, LINE_END, SENTENCE_END, CONTINUATION = range(4)
_CLASS = np.zeros(256, np.uint8)
_CLASS[ord("\n")] = LINE_END
_CLASS[[ord(c) for c in ".!?"]] = SENTENCE_END
_CLASS[0x80:0xC0] = CONTINUATION
_BITS = 2

#: The classes that end a unit; what follows the last such byte is a unit too.
UNITS = {"lines": (LINE_END,), "sentences": (LINE_END, SENTENCE_END)}


class WaveletMatrix:
    """Counts of each class before any place of a sequence, and the places of its members.

    A level holds one bit of every symbol, highest bit first, as running counts of
    ones; symbols with a 0 come first on the next level, in unchanged order.
    """

    def __init__(self, symbols: np.ndarray, bits: int = _BITS):
        self.bits, self.ones, self.zeros = bits, [], []
        for bit in reversed(range(bits)):
            one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int64)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def _path(self, symbol: int):
        return [(symbol >> bit & 1, ones, zeros)
                for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros)]

    def _down(self, symbol: int, place):
        for one, ones, zeros in self._path(symbol):
            place = zeros + ones[place] if one else place - ones[place]
        return place

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How many of ``symbol`` lie before each place."""
        return self._down(symbol, place) - self._down(symbol, 0)

    def select(self, symbol: int, number: np.ndarray) -> np.ndarray:
        """The place of each ``number``-th ``symbol``, counted from 0."""
        place = self._down(symbol, 0) + number
        for one, ones, zeros in reversed(self._path(symbol)):
            if one:
                place = np.searchsorted(ones, place - zeros + 1) - 1
            else:
                place = _first(lambda at: at - ones[at] > place, np.zeros_like(place), len(ones) - 1) - 1
        return place


def _first(holds, low: np.ndarray, high) -> np.ndarray:
    """By bisection, the first place after ``low`` where ``holds`` is true; it must be at ``high``."""
    low, high = low.copy(), np.broadcast_to(high, low.shape).copy()
    while (high - low > 1).any():
        middle = (low + high) // 2
        true = holds(middle)
        high, low = np.where(true, middle, high), np.where(true, low, middle)
    return high


@dataclass
class Texts:
    """A block of texts, cut into units."""

    matrix: WaveletMatrix
    start: np.ndarray
    end: np.ndarray
    ends: tuple[int, ...]

    @classmethod
    def of(cls, column: pa.Array, unit: str) -> Texts:
        data, offsets = text_bytes(column)
        return cls(WaveletMatrix(_CLASS[data]), offsets[:-1], offsets[1:], UNITS[unit])

    def before(self, place: np.ndarray) -> np.ndarray:
        """Unit ends before a place of the block: one rank for each class that ends a unit."""
        return sum(self.matrix.rank(c, place) for c in self.ends)

    def units(self) -> np.ndarray:
        closed = self.before(self.end)
        last = np.maximum(self.end - 1, self.start)
        return closed - self.before(self.start) + ((self.end > self.start) & (self.before(last) == closed))

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The place after the first ``units`` units of each text."""
        wanted = self.before(self.start) + units
        inside = (units > 0) & (wanted <= self.before(self.end))
        place = np.where(units > 0, self.end, self.start)
        if len(self.ends) == 1:
            place[inside] = self.matrix.select(self.ends[0], wanted[inside] - 1) + 1
        else:
            place[inside] = _first(lambda at: self.before(at) >= wanted[inside], self.start[inside], self.end[inside])
        return place

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        rank = self.matrix.rank
        return end - start - (rank(CONTINUATION, end) - rank(CONTINUATION, start))


def cuts(text: Column, first: Column, second: Column, unit: str = "lines") -> Column:
    """A struct of the number of units ``n`` of a text and the characters before and
    between its two cuts (``prefix_chars``, ``middle_chars``).

    The cuts follow ``first % (n + 1)`` and ``second % (n + 1)`` units, the smaller first.
    """
    fields = {"n": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}

    @F.arrow_udf("n long, prefix_chars long, middle_chars long")
    def find(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        out = [pa.array([], pa.struct(fields.items()))]
        for part in blocks([pa.RecordBatch.from_arrays([text, first, second], ["text", "first", "second"])]):
            texts = Texts.of(part.column("text"), unit)
            n = texts.units()
            a, b = (texts.cut(part.column(c).to_numpy() % (n + 1)) for c in ("first", "second"))
            a, b = np.minimum(a, b), np.maximum(a, b)
            found = n, texts.characters(texts.start, a), texts.characters(a, b)
            out.append(pa.StructArray.from_arrays([pa.array(v) for v in found], fields=list(out[0].type)))
        return pa.concat_arrays(out)

    return find(text, first, second)


@dataclass(frozen=True)
class Format:
    """How texts are rearranged: the sentinels before prefix, suffix and middle, and the
    percentages of texts rearranged, and of those with the suffix first."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rate: int = 100
    suffix_first: int = 50

    def __post_init__(self):
        for mark in self.marks:
            if not mark or any(mark[0] in other[1:] or mark != other and other.startswith(mark) for other in self.marks):
                raise ValueError("a sentinel's first character must stand nowhere else in one, and none may begin another")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(docs: DataFrame, how: Format = Format(), seed: int = 7, unit: str = "lines") -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every text.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and
    ``plain``, the unchanged text: an empty one, one that holds a sentinel, or one
    left out by ``how.rate``.  A null text is empty.  All choices follow from the id and
    ``seed``, so equal ids have equal cuts; a null id counts as an empty text.  The
    two counts of characters are null for plain texts.  Other columns are ignored.
    """
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("digits", at, 8), 16, 10).cast("long").alias(f"h{i}") for i, at in enumerate((1, 9, 17, 25))]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digits.alias("digits"))
    rows = rows.select("doc_id", "text", *draws)
    rows = rows.select("*", cuts(F.col("text"), F.col("h0"), F.col("h1"), unit).alias("cut"))
    plain = (F.col("text") == "") | (F.col("h2") % 100 >= how.rate)
    for mark in how.marks:
        plain |= F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(F.col("h3") % 100 < how.suffix_first, "spm").otherwise("psm")
    before, between = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(how.prefix), F.substring("text", F.lit(1), before))
    middle = F.concat(F.lit(how.middle), F.substring("text", before + 1, between))
    suffix = F.concat(F.lit(how.suffix), F.substring("text", before + between + 1, F.length("text")))
    rows = rows.withColumn("form", form)
    arranged = F.col("form") != "plain"
    return rows.select(
        "doc_id", "cut.n", "form", F.when(arranged, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(arranged, F.col("cut.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column, how: Format = Format()) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in how.marks), -1)
    part = [F.get(parts, F.lit(i)) for i in range(4)]
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every text of ``documents`` was cut, with digests of the training text and of
    the text restored from it, which must equal that of the source."""
    rows = fill_in_middle(table(spark, folder, "documents"))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
