"""Personal data: emails, IP addresses, card and phone numbers.

Fixed expressions find the plain forms.  These seed a bootstrap: the words before
a seed are a pattern, patterns and the identifiers seen after them form a graph,
and scores pass to and fro between them as DataFrame joins and aggregates.
Identifiers of unknown form that follow trusted patterns are reported too.
"""

from __future__ import annotations

import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.tables import stored, table, with_fields
from tripmetrics.llm.words import blocks

KINDS = ("email", "ip", "card", "phone")
#: Rounds of passing trust between patterns and identifiers.
ROUNDS = 3
#: A pattern needs so many different seeds, and an identifier so much trust.
MIN_SEEDS = 3
MIN_TRUST = 0.7

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: A word with a digit or an at sign may be an identifier; up to two words before it are its context.
_CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGE = ".,;:!?()[]{}<>\"'"
#: So may groups of digits joined by spaces, brackets or hyphens, up to the end of a word.
_GROUPS = re.compile(r"(?<!\S)[(\[]?[0-9]++(?:[ ()\[\]-]{1,3}[0-9]++)+(?=[" + re.escape(_EDGE) + r"]*(?:\s|\Z))")
SPAN = "struct<start: int, kind: string, stop: int>"
_HINT = "array<struct<pattern: string, identifier: string, kind: string, start: int, stop: int>>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    """Leftmost matches: the local part runs back from the at sign, but not into
    the match before."""
    free = 0
    for m in _DOMAIN.finditer(text):
        before = text[free:m.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            yield m.start() - local, m.end()
            free = m.end()


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, stop) of every plain identifier, by start and kind."""
    found = [(a, "email", b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), "ip", m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), "card", m.end()))
        found += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15] if "+" in text else []
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def _pattern(text: str, start: int) -> str:
    """The two words before ``start``, in lower case."""
    return " ".join(text[max(0, start - 80):start].lower().split()[-2:])


def _hints(text: str, spans: list) -> list[dict]:
    """Seeds and possible further identifiers, each with its pattern."""
    hints = [{"pattern": _pattern(text, a), "identifier": text[a:b], "kind": k, "start": a, "stop": b}
             for a, k, b in spans]
    taken = [(a, b) for a, _, b in spans]
    possible = set()
    for m in chain(_CANDIDATE.finditer(text), _GROUPS.finditer(text)) if "@" in text or _DIGIT.search(text) else ():
        word = m[0].rstrip(_EDGE)
        possible.add((m.start() + len(word) - len(word.lstrip(_EDGE)), m.start() + len(word)))
    for start, stop in sorted(possible):
        if stop - start >= 6 and not any(a < stop and start < b for a, b in taken):
            hints.append({"pattern": _pattern(text, start), "identifier": text[start:stop], "kind": None,
                          "start": start, "stop": stop})
    return [h for h in hints if h["pattern"]]


def _scan(batches):
    for block in blocks(batches):
        texts = [t or "" for t in block.column("text").to_pylist()]
        spans = [plain_spans(t) for t in texts]
        yield pa.RecordBatch.from_arrays([
            block.column("doc_id"),
            pa.array([[{"start": a, "kind": k, "stop": b} for a, k, b in s] for s in spans],
                     pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("stop", pa.int32())]))),
            pa.array([_hints(t, s) for t, s in zip(texts, spans)], pa.list_(pa.struct(
                [("pattern", pa.string()), ("identifier", pa.string()), ("kind", pa.string()),
                 ("start", pa.int32()), ("stop", pa.int32())])))], ["doc_id", "plain", "hints"])


def trusted_identifiers(hints: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(``pattern``, ``identifier``, ``kind``) of new identifiers worth trusting.

    ``hints`` has ``pattern``, ``identifier`` and ``kind`` (null where unknown).
    A seed has trust 1.  A pattern's trust is that of its identifiers over their
    number plus one; a new identifier's is its best pattern's.  Patterns with
    fewer than ``MIN_SEEDS`` different seeds of one kind are left out first, so
    the graph is as small as the recurring contexts are few.
    """
    seeds = (hints.filter("kind IS NOT NULL").groupBy("pattern", "kind")
             .agg(F.count_distinct("identifier").alias("seeds")).filter(F.col("seeds") >= MIN_SEEDS)
             .groupBy("pattern").agg(F.max_by("kind", F.struct("seeds", "kind")).alias("pattern_kind")))
    edges = stored(hints.join(seeds, "pattern").groupBy("pattern", "pattern_kind", "identifier")
                   .agg(F.max((F.col("kind").isNotNull()).cast("double")).alias("seed")), "identifier_graph")
    trust = edges.withColumn("trust", F.col("seed"))
    for _ in range(rounds):
        patterns = trust.groupBy("pattern").agg((F.sum("trust") / (F.count("*") + 1)).alias("pattern_trust"))
        known = edges.join(patterns, "pattern")
        best = known.groupBy("identifier").agg(F.max("pattern_trust").alias("best"))
        trust = known.join(best, "identifier").withColumn("trust", F.greatest("seed", "best"))
    return (trust.filter((F.col("seed") == 0) & (F.col("pattern_trust") >= MIN_TRUST))
            .select("pattern", "identifier", F.col("pattern_kind").alias("kind")))


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``plain`` and ``found`` spans of every row of ``docs``.

    A span is (start, kind, stop) in characters, stop exclusive.  ``plain`` has
    those of the fixed expressions, ``found`` also the bootstrapped ones.  Null
    texts count as empty; repeated rows and ids each get their own row.
    """
    scanned = docs.select("doc_id", "text").mapInArrow(
        _scan, with_fields(docs.select("doc_id"), plain=f"array<{SPAN}>", hints=_HINT))
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "private_data")
    hints = scanned.select("row", F.inline("hints"))
    new = (hints.filter("kind IS NULL").drop("kind").join(trusted_identifiers(hints), ["pattern", "identifier"])
           .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("new")))
    every = F.concat("plain", F.coalesce("new", F.array().cast(f"array<{SPAN}>")))
    return scanned.join(new, "row", "left").select("doc_id", "plain", every.alias("found"))


def _written(spans: Column) -> Column:
    """``kind:start:stop`` by start, then kind, joined by commas."""
    order = F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["kind"], s["stop"]))
    return F.array_join(F.transform(F.sort_array(order), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["stop"])), ",")


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_private_data(table(spark, folder, "documents"))
    counts = [F.expr(f"CAST(size(filter(plain, s -> s.kind = '{k}')) AS long) AS n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("plain")), 256).alias("base_sha256"),
                        _written(F.col("found")).alias("spans"))
