"""Document quality by weak supervision.

Each rule looks at one measure of a text and votes good (1), bad (-1) or
abstains (0).  Expectation-maximisation over the counts of vote patterns
estimates how often each rule is right on good and on bad texts, and a text is
kept when its posterior probability of being good is at least one half.  A
single unlucky measure thus no longer rejects a text.  Everything runs as
DataFrame expressions; only a few sums per round reach the driver.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.tables import stored, table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A sentence, heading or list item ends with one of these.
SENTENCE_ENDS = ".!?:;…»”\"')"
#: Very common words of English, French, German and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "in", "that", "is", "with",
                "de", "la", "le", "et", "les", "des", "en", "que",
                "der", "die", "und", "von", "zu", "den", "das", "ist",
                "el", "los", "las", "y", "se", "un", "una", "por")
#: Words of a repeated window (the hashes below double up to it).
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
ROUNDS = 12
#: A rule is taken to be right more often than not, and never always.
ACCURACY_RANGE = (0.55, 0.995)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures the rules vote on, for every row of ``docs``.

    A null text counts as empty.  ``n_repeat_words`` counts the words covered
    by ``WINDOW``-word windows that occur twice or more in the text.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = df.select("*", F.btrim("text", F.lit(SPACES)).alias("trimmed"))
    df = df.select(
        "doc_id", "text",
        F.when(F.col("trimmed") != "", F.split("trimmed", r"[\x20\x09-\x0D]+")).otherwise(F.array()).alias("words"),
        F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"))
    df = df.select("*", F.array_join("words", "").alias("joined"))
    df = df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length("joined").cast("long").alias("word_chars"),
        (F.length("joined") - F.length(F.regexp_replace("joined", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda l: F.right(F.rtrim(l, F.lit(SPACES)), F.lit(1)).isin(*SENTENCE_ENDS))).alias("n_ended_lines"),
        F.length(F.regexp_replace("joined", r"[^\p{L}]+", "")).alias("n_letters"),
        F.size(F.array_intersect(F.array(*map(F.lit, COMMON_WORDS)), "words")).alias("n_common_words"),
        "words")
    # Each step reads the one before it more than once, so Spark keeps them apart
    # and computes every array once per text.  Hashes of 2 and 4 words double up to
    # those of WINDOW words; the last ones, over fewer words, equal no other.
    df = df.withColumn("pairs", F.expr("transform(words, (w, i) -> xxhash64(w, get(words, i + 1)))"))
    df = df.withColumn("fours", F.expr("transform(pairs, (h, i) -> xxhash64(h, get(pairs, i + 2)))"))
    df = df.withColumn("windows", F.expr("transform(fours, (h, i) -> xxhash64(h, get(fours, i + 4)))"))
    df = df.withColumn("ordered", F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows) THEN "
        "sort_array(transform(windows, (h, i) -> struct(h, i))) END"))
    df = df.withColumn("repeats", F.expr(
        "CASE WHEN ordered IS NOT NULL THEN sort_array(transform(filter(ordered, (x, k) -> "
        "coalesce(get(ordered, k - 1).h = x.h, false) OR coalesce(get(ordered, k + 1).h = x.h, false)), "
        "x -> x.i)) END"))
    covered = F.expr(
        f"coalesce(aggregate(transform(repeats, (p, k) -> least({WINDOW}, coalesce(get(repeats, k + 1) - p, "
        f"{WINDOW}))), 0L, (a, b) -> a + b), 0L)")
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     covered.alias("n_repeat_words"), "n_lines", "n_ended_lines", "n_letters",
                     "n_common_words")


def _vote(measure: Column, good: Column, bad: Column) -> Column:
    return F.when(measure.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Each rule's vote from the measures."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    length = F.col("word_chars") / words
    symbols = F.col("n_symbols") / words
    shown = F.col("n_letters") / F.nullif(F.col("word_chars"), F.lit(0))
    lines = F.nullif(F.col("n_lines"), F.lit(0))
    repeated, twice = F.col("n_repeat_words") / words, F.col("n_dup_lines") / lines
    ended, common = F.col("n_ended_lines") / lines, F.col("n_common_words")
    return {
        "word_length": _vote(length, length.between(3, 9), ~length.between(2, 12)),
        "symbols": _vote(symbols, symbols <= 0.02, symbols > 0.1),
        "letters": _vote(shown, shown >= 0.9, shown < 0.75),
        "repeated_windows": _vote(repeated, repeated <= 0.05, repeated > 0.2),
        "repeated_lines": _vote(twice, (twice == 0) & (lines > 1), twice > 0.2),
        "ended_lines": _vote(ended, ended >= 0.7, ended < 0.2),
        "common_words": _vote(common, common >= 3, (common < 2) & (words >= 40)),
    }


def rule_accuracies(votes: DataFrame, names: list[str], rounds: int = ROUNDS) -> tuple[float, dict]:
    """The share of good texts, and each rule's accuracy on good and bad ones.

    ``votes`` has a row per vote pattern with its count ``n``; there are at
    most 3 to the power of the number of rules, however many texts there are.
    The first round takes a text with two bad votes or more for a bad one.
    """
    good = F.when(sum((F.col(c) == -1).cast("int") for c in names) < 2, 0.95).otherwise(0.05)
    share, accuracy = 0.5, {}
    low, high = ACCURACY_RANGE
    for _ in range(rounds):
        p = votes.withColumn("p", good)
        sums = [F.sum("n").alias("n"), F.sum(F.col("n") * F.col("p")).alias("good")]
        for c in names:
            for kind, weight, right in ((1, F.col("p"), 1), (0, 1 - F.col("p"), -1)):
                w = F.col("n") * weight
                sums += [F.sum(F.when(F.col(c) == right, w).otherwise(0)).alias(f"{c}_{kind}_right"),
                         F.sum(F.when(F.col(c) != 0, w).otherwise(0)).alias(f"{c}_{kind}_all")]
        s = p.agg(*sums).first()
        if not s["n"]:
            return share, {c: (0.7, 0.7) for c in names}
        share = min(max(s["good"] / s["n"], 0.02), 0.98)
        accuracy = {c: tuple(min(max((s[f"{c}_{k}_right"] + 7) / (s[f"{c}_{k}_all"] + 10), low), high)
                             for k in (1, 0)) for c in names}
        good = posterior(share, accuracy)
    return share, accuracy


def posterior(share: float, accuracy: dict[str, tuple[float, float]]) -> Column:
    """The probability that a text with these votes is good."""
    odds = F.lit(log(share / (1 - share)))
    for c, (on_good, on_bad) in accuracy.items():
        odds += (F.when(F.col(c) == 1, log(on_good / (1 - on_bad)))
                 .when(F.col(c) == -1, log((1 - on_good) / on_bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def quality(docs: DataFrame) -> DataFrame:
    """``docs``' ids with measures, ``probability`` of being good, ``base_failed``
    and ``kept``.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with over
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated windows; these are
    never kept.  One row per input row, repeated ids included; an empty table
    gives an empty result.
    """
    votes = rules()
    scored = stored(measures(docs).select("*", *(v.cast("tinyint").alias(k) for k, v in votes.items())), "quality")
    patterns = scored.groupBy(*votes).agg(F.count("*").alias("n"))
    chance = posterior(*rule_accuracies(stored(patterns, "quality_votes"), list(votes)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (scored.withColumn("probability", chance).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "probability")
