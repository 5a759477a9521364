"""Fill-in-middle texts against regular expressions, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmetrics.llm import fill_in_middle as fim

PATTERNS = {"lines": r"[^\n]*\n|[^\n]+", "sentences": r"[^\n.!?]*[\n.!?]|[^\n.!?]+"}
TEXTS = [None, "", "\n", "\n\n\n", "one line", "one\ntwo\n", "one\ntwo\nthree", "ä\nöü\r\n€ 5. 𝄞!\n?", "holds <S> itself\nx",
         "almost <S\n>P> a mark\n<", "\x00\n x\n", "a\nb\n" * 5000, "x" * 100_000, "one\ntwo\n", "z.\n" * 7 + "ß"]


def _expected(doc_id, text, unit):
    text = text or ""
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[at:at + 8], 16) for at in (0, 8, 16, 24)]
    units = re.findall(PATTERNS[unit], text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", sorted(PATTERNS))
def test_outputs_equal_the_expression_and_restore_the_text(spark, unit):
    rows = [(i, text, "other", 1) for i, text in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    out = fim.fill_in_middle(docs, unit=unit)
    out = out.withColumn("restored", fim.restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in out} == {i: _expected(i, text, unit) for i, text, *_ in rows}
    assert all(r.restored == (rows[r.doc_id][1] or "") for r in out)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_rate_leaves_texts_plain(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    forms = {r.form: r["count"] for r in fim.fill_in_middle(docs, fim.Format(rate=40, suffix_first=100)).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "spm"} and 700 < forms["spm"] < 900


def test_ambiguous_sentinels_are_refused():
    for marks in (("<P>", "<S>", ""), ("<P", "<PX", "<M"), ("<P<", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fim.Format(*marks)


def test_wavelet_matrix_counts_and_finds():
    symbols = np.random.default_rng(0).integers(0, 4, 500).astype(np.uint8)
    matrix, places = fim.WaveletMatrix(symbols), np.arange(501)
    for symbol in range(4):
        assert (matrix.rank(symbol, places) == [(symbols[:p] == symbol).sum() for p in places]).all()
        at = np.flatnonzero(symbols == symbol)
        assert (matrix.select(symbol, np.arange(len(at))) == at).all()
