"""Near duplicates by HyperMinHash.

A text is the set of its word shingles.  Every set gets ``REGISTERS`` registers;
a shingle's hash picks one, which keeps the smallest hash it gets as a
leading-zero count and a few mantissa bits.  Sets that agree on a band of registers
are candidates, registers estimate their similarity, and full sets confirm it.

Equal sets are one node from the start, and a bucket's nodes are compared with one
node of it, not with each other, so large groups of copies cost what their texts
cost.  Members unlike that node meet again: up to ``BLOCK`` of them in one task, with
one new node after another to compare with, more of them under longer keys.
Where the stars leave a family of similar texts in several parts, the texts outside
its largest part are compared with the whole family, in blocks.  Texts that have too
few shingles in common with all others of the family together, such as pages that
share a template only, can be near none of them and are left out first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.components import connected_components
from tripmetrics.llm.tables import stored, table
from tripmetrics.llm.words import blocks, mix, runs, split_words

REGISTERS, BAND, BANDS = 128, 5, 25
MANTISSA_BITS = 10
_EMPTY = np.uint16(0xFFFF)
#: Chance that two registers over disjoint sets agree, for sets of like size.
CHANCE = 1 / 3 / (1 << MANTISSA_BITS)
#: Standard errors that an estimate may fall short of the threshold.
MARGIN = 5
#: Estimated similarity that puts two texts into one family.
FAMILY = 0.4
#: Longer keys join a bucket's with one of so many bands after it: near duplicates share
#: many bands, and unlike texts few.
AHEAD = 8
#: Texts of one side of a block comparison, and members of a bucket that meet in one task.
BLOCK = 256
_BUCKETS = "array<struct<bucket: long, at: int>>"


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; texts at or over ``percent`` percent Jaccard
    similarity are near duplicates.  ``lower`` turns A-Z into a-z first."""

    words: int = 5
    percent: int = 80
    lower: bool = True


def shingles(column: pa.Array, how: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of the distinct shingles, sorted by both.  A text with
    fewer words than a shingle has one, of all its words; one without words has none."""
    words = split_words(column, lower=how.lower)
    value, at = runs(words.hash, words.doc, how.words)
    short = np.flatnonzero((words.counts > 0) & (words.counts < how.words))
    whole = [_folded(words.hash[words.first[i]:words.first[i + 1]])[0] for i in short]
    doc = np.concatenate([words.doc[at], short])
    value = np.concatenate([value, np.array(whole, np.uint64)])
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]


def near_duplicates(a: str, b: str, how: Similarity = Similarity()) -> bool:
    """Whether two texts' full shingle sets are similar enough."""
    _, value = shingles(pa.array([a, b]), how)
    union = len(np.unique(value))
    return 100 * (len(value) - union) >= how.percent * union


def _folded(hashes: np.ndarray) -> np.ndarray:
    """One hash of a short sequence, unlike that of any longer one."""
    value = np.full(1, len(hashes), np.uint64)
    for h in hashes:
        value = mix(value + h)
    return value


def registers(doc: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """HyperMinHash registers, a row per text, from its sorted shingles."""
    bits = REGISTERS.bit_length() - 1
    slot = doc * REGISTERS + (value >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))  # sorted, so the least of its register
    rest = (value[first] & np.uint64((1 << 64 - bits) - 1)).astype(np.float64) + 1
    fraction, exponent = np.frexp(rest)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    out = np.full(texts * REGISTERS, _EMPTY)
    out[slot[first]] = (64 - bits + 1 - exponent << MANTISSA_BITS) + mantissa
    return out.reshape(texts, REGISTERS)


def _profile(how: Similarity):
    def run(batches):
        for block in blocks(batches):
            doc, value = shingles(block.column("text"), how)
            n = np.bincount(doc, minlength=len(block))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value))])
            upto = np.concatenate([[0], np.cumsum(n)])
            node = mix((total[upto[1:]] - total[upto[:-1]]) ^ n.astype(np.uint64)).view(np.int64)
            cells = registers(doc, value, len(block))
            banded = cells[:, :BAND * BANDS].reshape(len(block), BANDS, BAND)
            key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(block), 1))
            for k in range(BAND):
                key = mix(key * np.uint64(65537) + banded[:, :, k])
            used = (banded != _EMPTY).any(axis=2)
            starts = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("text_key"), pa.array(n), pa.array(node, mask=n == 0),
                pa.array([c.tobytes() for c in cells], pa.binary()),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(key[used].view(np.int64)))],
                ["doc_id", "text_key", "n_shingles", "node", "registers", "bands"])
    return run


def _agreement(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of register rows, corrected for chance agreement, and the
    number of registers it rests on."""
    used = ((a != _EMPTY) | (b != _EMPTY)).sum(axis=1)
    agree = ((a == b) & (a != _EMPTY)).sum(axis=1) / used
    return (agree - CHANCE) / (1 - CHANCE), used


def _cells(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _estimate(batches):
    """Estimated similarity of register pairs."""
    for batch in batches:
        if not len(batch):
            continue
        estimate, used = _agreement(_cells(batch.column("registers_a")), _cells(batch.column("registers_b")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(estimate), pa.array(used), batch.column("buckets")],
            ["a", "b", "estimate", "used", "buckets"])


def _star_after_star(least: float):
    """Similar pairs of a bucket's members, who meet one hub after another until those
    left are of one family.  Told are each member's pair with the hub at which it leaves,
    and one pair for every two families joined."""
    def run(rows: pa.Table) -> pa.Table:
        cells, node = _cells(rows.column("registers")), rows.column("node").to_numpy()
        family, left, found = rows.column("family").to_numpy().copy(), np.arange(len(rows)), []
        while len(left) and (family[left] != family[left[0]]).any():
            hub, left = left[0], left[1:]
            estimate, used = _agreement(cells[left], cells[hub])
            leaves = estimate >= FAMILY + 1 - least
            joins = np.flatnonzero((estimate >= FAMILY) & (family[left] != family[hub]))
            joined, first = np.unique(family[left[joins]], return_index=True)
            told = leaves.copy()
            told[joins[first]] = True
            found.append((node[left[told]], np.full(told.sum(), node[hub]), estimate[told], used[told]))
            family[np.isin(family, joined)] = family[hub]
            left = left[~leaves]
        return pa.table(dict(zip(("a", "b", "estimate", "used"), map(np.concatenate, zip(*found)))))
    return run


def _confirm(how: Similarity):
    """Pairs whose full shingle sets are similar enough."""
    def run(batches):
        for block in blocks(batches, "text_a"):
            both = [shingles(block.column(c), how) for c in ("text_a", "text_b")]
            doc, value = (np.concatenate(x) for x in zip(*both))
            order = np.lexsort((value, doc))
            doc, value = doc[order], value[order]
            shared = np.bincount(doc[1:][(doc[1:] == doc[:-1]) & (value[1:] == value[:-1])], minlength=len(block))
            union = np.bincount(doc, minlength=len(block)) - shared
            yield block.select(["a", "b"]).filter(pa.array(100 * shared >= how.percent * union))
    return run


def _compare_block(how: Similarity):
    """Links from the queries of a block to members of other parts, one for each
    query and part."""
    def run(rows: pa.Table) -> pa.Table:
        doc, value = shingles(rows.column("text"), how)
        n = np.bincount(doc, minlength=len(rows))
        part, node = rows.column("part").to_numpy(), rows.column("node").to_numpy()
        query = rows.column("query").to_numpy()
        asks, members = np.flatnonzero(query), np.flatnonzero(~query)
        _, code = np.unique(value, return_inverse=True)
        order = np.argsort(code, kind="stable")
        doc, code = doc[order], code[order]
        shared = np.zeros((len(asks), len(members)), np.float32)
        place = np.zeros(len(rows), np.int64)
        place[asks], place[members] = np.arange(len(asks)), np.arange(len(members))
        for low in range(0, int(code[-1]) + 1 if len(code) else 0, 8192):  # some shingles at a time
            a, b = np.searchsorted(code, [low, low + 8192])
            at, which, asked = place[doc[a:b]], code[a:b] - low, query[doc[a:b]]
            left, right = (np.zeros((len(x), 8192), np.float32) for x in (asks, members))
            left[at[asked], which[asked]] = 1
            right[at[~asked], which[~asked]] = 1
            shared += left @ right.T
        union = n[asks][:, None] + n[members] - shared
        i, j = np.nonzero((100 * shared >= how.percent * union) & (part[asks][:, None] != part[members]))
        _, one = np.unique(np.stack([i, part[members[j]]]), axis=1, return_index=True)
        return pa.table({"a": node[asks[i[one]]], "b": node[members[j[one]]]})
    return run


def _shingle_rows(how: Similarity):
    """A row for every shingle of every family member."""
    def run(batches):
        for block in blocks(batches):
            doc, value = shingles(block.column("text"), how)
            yield pa.RecordBatch.from_arrays(
                [block.column("family").take(pa.array(doc)), block.column("node").take(pa.array(doc)),
                 pa.array(value.view(np.int64))], ["family", "node", "shingle"])
    return run


def _with_shared_matter(member: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """``member`` without the texts that can have no near duplicate in their family.

    A near duplicate holds at least ``how.percent`` percent of a text's shingles, so
    as many must stand in other members too.
    """
    rows = member.join(texts, "node").select("family", "node", "text").mapInArrow(
        _shingle_rows(how), "family long, node long, shingle long")
    counted = rows.groupBy("family", "shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = counted.filter("node = last").groupBy("node").agg(F.count("*").alias("own"))
    return (member.join(own, "node", "left")
            .filter(100 * (F.col("n_shingles") - F.coalesce("own", F.lit(0))) >= how.percent * F.col("n_shingles")).drop("own"))


def _with_hubs(member: DataFrame) -> DataFrame:
    """Each bucket's nodes with its smallest, and the buckets in which a pair meets.  A
    bucket of one family has no pair to find."""
    hubs = (member.groupBy("bucket").agg(F.min("node").alias("hub"), F.min("family").alias("low"), F.max("family").alias("high"))
            .filter("low <> high").select("bucket", "hub"))
    return (member.join(hubs, "bucket").filter("node <> hub").groupBy(F.col("node").alias("a"), F.col("hub").alias("b"))
            .agg(F.collect_list(F.struct("bucket", "at")).alias("buckets")))


def _under_longer_keys(member: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members keyed by their bucket and one of the next bands, of those in which they are
    left in a crowd too: texts that share another band have met there."""
    ends = member.groupBy("node").agg(F.collect_set("at").alias("ends")).join(nodes.select("node", "bands"), "node")
    later = F.filter("ends", lambda end: (end > F.col("at")) & (end <= F.col("at") + AHEAD))
    longer = F.transform(later, lambda end: F.struct(F.xxhash64("bucket", F.get("bands", end)).alias("bucket"), end.alias("at")))
    return member.join(ends, "node").select("node", "family", F.inline(longer))


def _similar_sets(profiles: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """The distinct sets (``node``) with a document each, and candidate pairs of them
    with estimates.

    Distances (one less similarity) obey the triangle inequality, so whatever is near a
    member is at most ``1 - least`` less similar to the hub than that member.  A member
    that is so much over ``FAMILY`` leaves the bucket, since all near it are of the hub's
    family too.  The others stay while they are of several families: texts of one family
    need not meet again, as those that may be near are all compared in the end.
    """
    nodes = stored(profiles.filter("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key", "n_shingles", "registers", "bands")).alias("one")).select("node", "one.*"), "shingle_sets")
    pairs = _with_hubs(nodes.select("node", F.col("node").alias("family"), F.posexplode("bands").alias("at", "bucket")))
    found, similar = [], []
    while True:
        for side in ("a", "b"):
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("registers").alias(f"registers_{side}")), side)
        found.append(stored(pairs.select("a", "b", "registers_a", "registers_b", "buckets").mapInArrow(
            _estimate, f"a long, b long, estimate double, used long, buckets {_BUCKETS}"), "candidate_pairs"))
        if len(found) == 1:  # the later pairs are few and join hardly any more
            families = connected_components(found[0].filter(F.col("estimate") >= FAMILY).select("a", "b"))
        left = (found[-1].filter(F.col("estimate") < FAMILY + 1 - least)
                .select(F.col("a").alias("node"), "estimate", "buckets").join(families, "node", "left")
                .select("node", F.coalesce("component", "node").alias("family"), "estimate", F.inline("buckets")))
        mixed = (left.groupBy("bucket").agg(F.count("*").alias("n"), F.min("estimate").alias("lowest"),
                                            F.min("family").alias("low"), F.max("family").alias("high"))
                 .filter((F.col("lowest") < FAMILY) & (F.col("low") != F.col("high"))).select("bucket", "n"))
        left = stored(left.join(mixed, "bucket").select("node", "family", "bucket", "at", "n"), "unlike_members")
        few = left.filter(F.col("n") <= BLOCK).join(nodes.select("node", "registers"), "node")
        similar.append(stored(few.select("bucket", "node", "family", "registers").groupBy("bucket").applyInArrow(
            _star_after_star(least), "a long, b long, estimate double, used long").dropDuplicates(["a", "b"]), "similar_members"))
        crowds = left.filter(F.col("n") > BLOCK)
        if crowds.isEmpty():
            return nodes, reduce(DataFrame.union, [*(x.drop("buckets") for x in found), *similar])
        pairs = _with_hubs(_under_longer_keys(crowds, nodes))


def near_duplicate_classes(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts linked by near duplicates, directly or through others, share a component,
    named by its smallest ``doc_id``; ``kept`` marks that document.  Null texts and
    texts without words have no shingles and stand alone.  Rows that repeat an id
    each get a row.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profiles = stored(texts.mapInArrow(
        _profile(how), "doc_id long, text_key long, n_shingles long, node long, registers binary, bands array<long>"),
        "shingle_profiles")
    least = how.percent / 100
    nodes, candidates = _similar_sets(profiles, least)

    likely = candidates.filter(F.col("estimate") >= least - MARGIN * F.sqrt(least * (1 - least) / F.col("used")))
    family = candidates.filter(F.col("estimate") >= FAMILY)
    needed = likely.union(family).select(F.explode(F.array("a", "b")).alias("node")).distinct()
    full = stored(texts.join(nodes.join(needed, "node").select("node", "n_shingles", "doc_id", "text_key"), ["doc_id", "text_key"])
                  .select("node", "n_shingles", "text").dropDuplicates(["node"]), "candidate_texts")
    pairs = likely.select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(full.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    links = stored(pairs.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(how), "a long, b long"), "links")

    parts = connected_components(links)
    stars = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    between = _links_between_parts(parts, family.select("a", "b").union(stars), full, how)
    root = connected_components(stars.union(between))
    placed = (profiles.drop("registers", "bands", "text_key").join(root, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    names = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("smallest", "doc_id")).alias("kept"))


def _links_between_parts(parts: DataFrame, family: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Links that join parts of one family which the stars left apart."""
    families = connected_components(family)
    member = (texts.select("node", "n_shingles").join(parts, "node", "left").withColumnRenamed("component", "part")
              .join(families, "node", "left")
              .select("node", "n_shingles", F.coalesce("part", "node").alias("part"),
                      F.coalesce("component", "node").alias("family")))
    apart = member.groupBy("family").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low <> high")
    member = stored(_with_shared_matter(member.join(apart.select("family"), "family"), texts.select("node", "text"), how),
                    "likely_members")
    sizes = member.groupBy("family", "part").agg(F.count("*").alias("n"))
    split = (sizes.groupBy("family").agg(F.count("*").alias("parts"), F.sum("n").alias("n"),
                                         F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("most"))
             .filter("parts > 1").select("family", "main", F.ceil(F.col("n") / BLOCK).alias("member_blocks"),
                                         F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("query_blocks")))
    member = stored(member.join(split, "family"), "family_members")
    own = F.xxhash64("node")
    queries = member.filter("part <> main").select(
        "family", "node", "part", F.lit(True).alias("query"), F.pmod(own, F.col("query_blocks")).alias("q"),
        F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("m"))
    others = member.select(
        "family", "node", "part", F.lit(False).alias("query"),
        F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("q"), F.pmod(own, F.col("member_blocks")).alias("m"))
    return (queries.union(others).join(texts.select("node", "text"), "node").groupBy("family", "q", "m")
            .applyInArrow(_compare_block(how), "a long, b long"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, over three-word shingles at 85 percent."""
    return near_duplicate_classes(table(spark, folder, "documents"), Similarity(words=3, percent=85))
