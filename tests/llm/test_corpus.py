"""Corpus operators on small made-up texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import pickle
import re

import numpy as np
import pyarrow as pa
import pytest

from tripmetrics.llm import (
    bpe, chat, decontamination, near_duplicates, page_text, private_data, toxicity,
)
from tripmetrics.llm.words import split_words

#: Made up for the test: nulls, empty and repeated texts, odd white space, a long text.
ODD = [None, "", " \n\t ", "one", "one", "Zwei  Wörter x", "a b c d e f g h " * 40, "x" * 5000]


def _prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "de", None) for i, t in enumerate(ODD)] + [(3, "one", "de", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_words_match_the_expression():
    words = split_words(pa.array(ODD), lower=True)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    lower = {i: i + 32 for i in range(65, 91)}
    assert found == [w for t in ODD for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))]


def test_near_duplicates_link_through_others(spark):
    words = _prose(1, 200).split()
    first, second, third = (" ".join(words[k:k + 180]) for k in (0, 10, 20))
    docs = spark.createDataFrame(
        [(7, first), (5, second), (9, third), (11, first), (2, _prose(2, 200))], "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {7: (5, False), 5: (5, True), 9: (5, False), 11: (5, False), 2: (2, True)}


def test_near_duplicates_meet_among_texts_with_common_matter(spark):
    rng, rows = np.random.default_rng(0), []
    for k in range(4000):
        words = [f"w{x}" for x in rng.permutation(600)[:300]]  # any two texts share about a third of their words
        rows.append((k, " ".join(words)))
        if k < 60:
            rows.append((10_000 + k, " ".join(words[24:] + [f"e{k}x{i}" for i in range(24)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    how = near_duplicates.Similarity(words=1)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs, how).collect()}
    assert [k for k in range(60) if found[k] != found[10_000 + k]] == []


def test_leaks_copies_and_paraphrases(spark):
    item = _prose(4, 40)
    changed = " ".join(w if i % 8 else "other" for i, w in enumerate(item.split()))
    docs = spark.createDataFrame(
        [(k, _prose(100 + k, 120)) for k in range(60)]
        + [(100, f"{_prose(5, 50)} {item} {_prose(6, 50)}"), (101, f"{_prose(7, 48)} {changed}"), (102, None)],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {100, 101}
    assert decontamination.without_leaks(docs, benchmark).count() == 61


def test_leak_is_found_beside_a_similar_passage(spark):
    item = _prose(4, 40)
    shuffled = " ".join(np.random.default_rng(0).permutation(item.split()))
    text = f"{_prose(5, 80)} {item} {_prose(6, 80)} {item.split()[0]} {shuffled} {' '.join(item.split()[:9])} {_prose(7, 80)}"
    docs = spark.createDataFrame([(k, _prose(100 + k, 120)) for k in range(60)] + [(100, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()] == [100]


def test_short_items_are_found_at_any_offset(spark):
    item = _prose(17, 9)
    docs = spark.createDataFrame(
        [(k, _prose(100 + k, 120)) for k in range(200)]
        + [(1000 + k, f"{_prose(300 + k, 40 + k)} {item} {_prose(400 + k, 60)}") for k in range(8)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {1000 + k for k in range(8)}


def test_items_of_few_words_are_found_as_exact_sequences(spark):
    docs = spark.createDataFrame([(1, "So: The quick, brown fox!"), (2, "quick the brown fox"), (3, None), (4, "the quick"),
                                  (1, "So: The quick, brown fox!")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "the quick brown fox"), (6, "quick brown"), (7, "the quick brown fox"), (8, " ")],
                                      "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect())
    assert found == [(1, 5), (1, 5), (1, 6), (1, 6), (1, 7), (1, 7)]
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_many_items_stay_small():
    rng = np.random.default_rng(0)
    codes = [rng.integers(0, 1 << 16, 40).astype(np.uint16) for _ in range(10_000)]
    items = decontamination.Items(list(range(10_000)), codes, np.ones((decontamination.WORDS + 1, decontamination.LATENT), np.float32))
    assert len(pickle.dumps(items)) < 10_000_000
    text = np.concatenate([rng.integers(0, 1 << 16, 50).astype(np.uint16), codes[9000]])
    assert [(t, k) for t, k, _, _ in items.leaks([text[:50], text])] == [(1, 9000)]


def test_bpe_equals_tiktoken():
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in ODD] + [" a  b\n c", "don't  1234 ...", "a" * 999 + "ab" * 500, "　x é\x1c y"]
    ours = bpe.Encoder(ranks)
    ids = ours.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [known.encode_ordinary(t) for t in texts]
    assert ours.decode(ids) == [t.encode() for t in texts]


def test_chat_reads_back_control_strings(spark):
    said = [("user", "<|end|>\n <\\|a<|"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "<"),
            ("assistant", "|><\\\\|"), ("user", None)]  # made up to look like control strings
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)],
                                  "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(turns).first()
    whole = "".join(f"{r}\n{t or ''}\n" for r, t in said)
    assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256((said[1][1] + said[3][1]).encode()).hexdigest()
    assert chat.prefix_target_examples(turns).count() == 3


def test_page_text_drops_other_matter():
    page = ("<nav><a href=/>Home</a></nav><div class=ad>Buy this now, it is cheap.</div><article><h1>Head &amp; line</h1>"
            "<p>Some <b>bo</b>ld text.<p>Short.</article><div class='comments'><article>I agree.</article></div>")
    assert page_text.main_text(page, page_text.trained_tree()) == "Head & line Some bold text. Short."


def test_context_finds_numbers_of_unknown_form(spark):
    # Made-up identifiers: the context of plain phone numbers leads to one of another form.
    rows = [(k, f"please call me +1 (20{k}) 555-010{k} today") for k in range(9)] + [(20, "please call me 0049/30/5550 now")]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [s.kind for s in found.filter("doc_id = 20").first().found] == ["phone"]


def test_context_finds_numbers_in_groups(spark):
    # Made-up numbers: a national one, written in groups, after the context of plain ones.
    rows = [(k, f"please call me +1 (20{k}) 555-010{k} today") for k in range(9)] + [(20, "please call me 030 555 0199 now")]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(s.start, s.kind, s.stop) for s in found.filter("doc_id = 20").first().found] == [(15, "phone", 27)]


def test_toxic_words_are_learnt(spark):
    rows = [(k, _prose(k, 30) + (" vile" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(docs.filter("doc_id >= 600"), toxicity.fit(docs.filter("doc_id < 600")))
    assert scored.filter(f"(score >= {toxicity.THRESHOLD}) <> (toxic = 1)").count() <= 3
