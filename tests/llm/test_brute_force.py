"""Corpus operators against plain versions that try everything, on texts made up for the test."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from tripmetrics.llm import language_model, near_duplicates, private_data, quality, toxicity

LOWER = {i: i + 32 for i in range(65, 91)}
#: Odd white space, repeated lines that differ in spaces only, and repeated windows.
TEXTS = [None, "", " \n ", "  foo\nbar\n  foo", "foo\nfoo ", "One one ONE", "a\x0bb c d", "x # $ <a> |\nx # $ <a> |\n\n",
         "w1 w2 w3 w4 w5 w6 w7 w8 " * 3 + "end", "one two three four five six seven eight nine ten " * 2]


def _words(text, lower=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER) if lower else text)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def _measures(text):
    words, lines = _words(text), [line for line in (text or "").split("\n") if _words(line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r)[1:] for r in quality.measures(docs).select("doc_id", *names).collect()}
    assert found == {i: _measures(t) for i, t in enumerate(TEXTS)}


def test_word_scores_and_given_columns(spark, docs):
    given = docs.selectExpr("doc_id", "text", "doc_id % 3 = 0 AS held_out", "'mine' AS row", "'mine' AS known", "'old' AS score")
    rows = language_model.score_texts(given).collect()
    tokens = {i: [*_words(t, lower=True), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    assert {r.row for r in rows} == {r.known for r in rows} == {"mine"} and len(rows) == len(TEXTS)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), sum(counts.values()))
        assert math.isclose(r.base_score, sum(math.log10(counts[w] + 0.1) - total for w in own), abs_tol=1e-9)
        assert r.score < 0


def test_forward_recursion_sums_over_all_state_paths():
    model = language_model.Model(np.random.default_rng(3).uniform(1, 9, language_model.CLASSES))
    model.start = np.arange(1, language_model.STATES + 1) / 36
    texts = [np.array(t, np.uint16) for t in ([5, 9, 5, 0], [0], [7, 0])]
    for text, found in zip(texts, language_model.log_likelihoods(model, [t.tobytes() for t in texts])):
        total = 0.0
        for path in itertools.product(range(language_model.STATES), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for (a, b), token in zip(itertools.pairwise(path), text[1:]):
                p *= model.move[a, b] * model.emit[token, b]
            total += p
        assert math.isclose(found, math.log10(total), rel_tol=1e-5)


def test_near_duplicate_components_equal_all_pairs(spark):
    rng, texts = np.random.default_rng(8), [*TEXTS]
    for _ in range(12):
        words = [f"w{x}" for x in rng.integers(0, 400, 60)]
        for changes in (0, 1, 3, 5, 9):  # from equal sets to ones well below the threshold
            copy = list(words)
            for at in rng.choice(60, changes, replace=False):
                copy[at] = f"new{rng.integers(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = _words(t, lower=True)
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(root.copy(), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(df, near_duplicates.Similarity(words=3, percent=85))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root))


def test_texts_with_a_common_template_are_not_compared(spark):
    how = near_duplicates.Similarity(words=3, percent=85)
    template = [f"t{i}" for i in range(60)]
    texts = {k: " ".join(template + [f"own{k}x{i}" for i in range(30)]) for k in range(300)}
    for k in range(5):  # and some near copies of them
        texts[1000 + k] = texts[k].replace(f"own{k}x29", "changed")
    rows = [(k, t, 1, len(t.split()) - 2, k) for k, t in texts.items()]
    df = spark.createDataFrame(rows, "node long, text string, family long, n_shingles long, part long")
    left = near_duplicates._with_shared_matter(df.drop("text"), df.select("node", "text"), how)
    assert {r.node for r in left.collect()} == {*range(5), *range(1000, 1005)}
    found = near_duplicates.near_duplicate_classes(df.select(df.node.alias("doc_id"), "text"), how).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k % 1000 for k in texts}


def test_members_of_a_hubs_family_meet_no_more(spark):
    rng = np.random.default_rng(5)
    cells = rng.integers(0, 60_000, (22, near_duplicates.REGISTERS)).astype(np.uint16)
    cells[1:21, :90] = cells[0, :90]  # 20 texts that are like the first by 70 percent; the last is like none
    rows = [(k, k, 100, k, bytearray(c.tobytes()), [7, 8]) for k, c in enumerate(cells)]
    profiles = spark.createDataFrame(
        rows, "doc_id long, text_key long, n_shingles long, node long, registers binary, bands array<long>")
    _, pairs = near_duplicates._similar_sets(profiles, 0.85)
    assert sorted((r.a, r.b) for r in pairs.collect()) == [(k, 0) for k in range(1, 22)]


def test_members_of_one_family_meet_no_more_under_an_unlike_hub(spark):
    rng = np.random.default_rng(6)
    cells = rng.integers(0, 60_000, (21, near_duplicates.REGISTERS)).astype(np.uint16)
    cells[2:, :70] = cells[1, :70]  # all but the first, which is like none, are of one family
    rows = [(k, k, 100, k, bytearray(c.tobytes()), [7, 8] if k else [7]) for k, c in enumerate(cells)]
    profiles = spark.createDataFrame(
        rows, "doc_id long, text_key long, n_shingles long, node long, registers binary, bands array<long>")
    _, pairs = near_duplicates._similar_sets(profiles, 0.85)
    assert sorted((r.b, r.a) for r in pairs.collect()) == [*((0, k) for k in range(1, 21)), *((1, k) for k in range(2, 21))]


def _profiles(spark, cells):
    """Profiles of texts with such registers, each with all of its bands."""
    bands = cells[:, :near_duplicates.BAND * near_duplicates.BANDS].reshape(len(cells), near_duplicates.BANDS, -1)
    rows = [(k, k, 100, k, bytearray(c.tobytes()), [hash((i, *b.tolist())) for i, b in enumerate(own)])
            for k, (c, own) in enumerate(zip(cells, bands))]
    return spark.createDataFrame(
        rows, "doc_id long, text_key long, n_shingles long, node long, registers binary, bands array<long>")


def test_half_alike_texts_under_unlike_hubs_are_paired_a_few_times_each(spark):
    rng = np.random.default_rng(7)
    cells = rng.integers(0, 60_000, (62, near_duplicates.REGISTERS)).astype(np.uint16)
    cells[:, :20] = cells[0, :20]  # all share four bands
    cells[10:60, 20:64] = cells[10, 20:64]  # 50 texts of one family, alike by half
    cells[61, :120] = cells[60, :120]  # and two near copies, which are like no other text
    _, pairs = near_duplicates._similar_sets(_profiles(spark, cells), 0.85)
    found = [{r.a, r.b} for r in pairs.filter("estimate > 0.85").collect()]
    assert {60, 61} in found and pairs.count() < 3 * len(cells)


@pytest.mark.parametrize("block", [4, 256])
def test_near_copies_meet_in_a_crowd_of_unlike_texts(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = np.random.default_rng(8)
    cells = rng.integers(0, 60_000, (40, near_duplicates.REGISTERS)).astype(np.uint16)
    cells[:, :15] = cells[0, :15]
    cells[30:, :115] = cells[20:30, :115]  # ten pairs
    _, pairs = near_duplicates._similar_sets(_profiles(spark, cells), 0.85)
    assert {(min(r.a, r.b), max(r.a, r.b)) for r in pairs.filter("estimate > 0.85").collect()} == {(k, k + 10) for k in range(20, 30)}


def test_longer_keys_take_only_bands_in_which_a_text_is_left(spark):
    member = spark.createDataFrame([(1, 1, 70, 0), (1, 1, 73, 3), (2, 2, 70, 0), (2, 2, 73, 3), (2, 2, 99, 20), (3, 3, 70, 0)],
                                   "node long, family long, bucket long, at int")
    nodes = spark.createDataFrame([(k, list(range(70, 95))) for k in (1, 2, 3)], "node long, bands array<long>")
    rows = near_duplicates._under_longer_keys(member, nodes).collect()
    assert sorted((r.node, r.at) for r in rows) == [(1, 3), (2, 3)] and len({r.bucket for r in rows}) == 1


def test_plain_private_data(spark):
    # Made-up addresses and numbers, among them parts over 255 and a failing check digit.
    text = "a.b@c-d.example, x@y é 10.0.0.255 1.2.3.256 4111 1111 1111 1111 4111 1111 1111 1112 +49 (30) 555-0199 +1"
    row = private_data.find_private_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = {(s["kind"], text[s["start"]:s["stop"]]) for s in row.plain}
    assert {("email", "a.b@c-d.example"), ("ip", "10.0.0.255"), ("phone", "+49 (30) 555-0199")} <= found
    assert not any(k == "ip" and v.startswith("1.2") for k, v in found)


def test_without_labels_nothing_is_toxic(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    weights = toxicity.fit(toxicity.labelled_documents(docs, labels))
    assert {r.score for r in toxicity.score(docs, weights).collect()} == {0.0}
