"""Operators against brute-force statements of the same rule, on small rows
the tests build, including hot keys, ties, NULL keys and chunk boundaries."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmetrics.operators.dedup import first_per_key
from tripmetrics.operators.ordered import prior_max
from tripmetrics.operators.percentiles import attach_group_percentile, grouped_percentiles
from tripmetrics.operators.quality import CheckSpec, run_checks
from tripmetrics.operators.sessions import merge_sessions, sessionize

BASE = dt.datetime(2019, 10, 1)


def _events(n=3000, seed=3):
    """Made-up trip events: a hot pair, NULL keys, repeated times and gaps
    that straddle bucket edges."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < 0.4
        pu = 1 if hot else rnd.choice([2, 3, None])
        do = 1 if hot else rnd.choice([4, None])
        t = BASE + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 40000), 3600 * rnd.randint(0, 10)]))
        rows.append((i, pu, do, t, rnd.choice([None, 1.0, 2.5]), rnd.choice([None, 1.0])))
    # Exactly five minutes apart merge; one second more splits.
    rows += [(n, 9, 9, BASE, 1.0, 1.0), (n + 1, 9, 9, BASE + dt.timedelta(minutes=5), 1.0, 1.0),
             (n + 2, 9, 9, BASE + dt.timedelta(minutes=10, seconds=1), 1.0, 1.0)]
    return rows


def _collect(df):
    cols = ["pu", "do", "session_start", "session_end", "session_duration", "n", "d", "p"]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def _textbook_sessions(df, keys, ts, gap_seconds, aggs):
    """One window per key: the plain statement of the rule."""
    w = Window.partitionBy(*keys).orderBy(ts)
    t = F.unix_micros(F.col(ts))
    rows = df.filter(F.col(ts).isNotNull()).withColumn(
        "__tm_new", F.when(F.lag(t).over(w).isNull()
                           | (t - F.lag(t).over(w) > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
    rows = rows.withColumn("__tm_sid", F.sum("__tm_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    out = rows.groupBy(*keys, "__tm_sid").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("__tm_last"), *aggs)
    end = F.col("__tm_last") + F.make_dt_interval(secs=F.lit(gap_seconds))
    return (out.withColumn("session_end", end)
            .withColumn("session_duration",
                        ((F.unix_micros("session_end") - F.unix_micros("session_start"))
                         / F.lit(1_000_000)).cast("long"))
            .drop("__tm_last", "__tm_sid"))


def test_bucketed_sessions_equal_the_textbook_form(spark):
    df = spark.createDataFrame(_events(), "id long, pu int, do int, ts timestamp, d double, p double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("d").alias("d"), F.sum("p").alias("p")]
    expected = _collect(_textbook_sessions(df, ["pu", "do"], "ts", 300, aggs))
    for bucket in (60, 600, 3600):
        got = _collect(sessionize(df, ["pu", "do"], "ts", 300, aggs, bucket_seconds=bucket))
        assert got == expected
    three = [r for r in expected if r[0] == 9]
    assert [(r[5], r[4]) for r in three] == [(2, 600), (1, 300)]


def test_sessions_of_separate_parts_merge_into_those_of_all_rows(spark):
    df = spark.createDataFrame(_events(), "id long, pu int, do int, ts timestamp, d double, p double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("d").alias("d"), F.sum("p").alias("p")]
    part = [sessionize(df.filter(F.col("id") % 3 == i), ["pu", "do"], "ts", 300, aggs) for i in range(3)]
    two = merge_sessions(part[0].unionByName(part[1]), ["pu", "do"], ["n", "d", "p"])
    got = merge_sessions(two.unionByName(part[2]), ["pu", "do"], ["n", "d", "p"])
    assert _collect(got) == _collect(_textbook_sessions(df, ["pu", "do"], "ts", 300, aggs))


def test_prior_max_matches_a_scan(spark):
    rnd = random.Random(5)
    rows = [(off, rnd.choice(["a", "b"]), rnd.choice([None, rnd.randint(0, 1000)]))
            for off in rnd.sample(range(100000), 4000)]
    df = spark.createDataFrame(rows, "off long, g string, v long")
    got = {r.off: r.m for r in prior_max(df, ["g"], "off", "v", "m", chunk=97).collect()}
    best = {}
    for off, g, v in sorted(rows):
        assert got[off] == best.get(g)
        if v is not None:
            best[g] = max(best.get(g, v), v)


def test_first_per_key_ignores_partitioning(spark):
    rows = [(k % 7, k % 3, None if k % 5 == 0 else float(k % 11), f"x{k % 13}") for k in range(500)]
    df = spark.createDataFrame(rows, "k int, t int, a double, b string")
    one = sorted(first_per_key(df, ["k", "t"], ["a", "b"]).collect())
    two = sorted(first_per_key(df.repartition(17), ["k", "t"], ["a", "b"]).collect())
    assert one == two and len(one) == 21
    for k, t, a, b in one:
        group = [r for r in rows if r[0] == k and r[1] == t]
        best = min(group, key=lambda r: (r[2] is None, r[2] or 0.0, r[3]))
        assert (a, b) == (best[2], best[3])


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 3.0), ("g", 10.01)], "k string, v double")
    row = grouped_percentiles(df, ["k"], "v", {"p97": 0.97, "p95": 0.95, "p90": 0.90}).first()
    assert abs(row.p90 - 7.907) < 1e-9 and abs(row.p95 - 8.9585) < 1e-9 and abs(row.p97 - 9.3791) < 1e-9
    each = attach_group_percentile(df, ["k"], "v", 0.9, "p90").collect()
    assert len(each) == 4 and all(abs(r.p90 - 7.907) < 1e-9 for r in each)


def test_declared_checks_count_violations(spark):
    rel = spark.createDataFrame([("a", None, 1), ("a", 264, 9), ("b", 999, None), (None, 1, 0)],
                                "tripid string, loc int, pay int")
    zones = spark.createDataFrame([(1,), (264,)], "locationid long")
    specs = [CheckSpec("r", "tripid", "unique"), CheckSpec("r", "tripid", "not_null", "error"),
             CheckSpec("r", "loc", "relationships"),
             CheckSpec("r", "pay", "accepted_values", values=(1, 2, 3, 4, 5, 6))]
    got = {(r.test_name, r.violations, r.status) for r in run_checks({"r": rel}, specs, zones).collect()}
    assert got == {("unique", 2, "warn"), ("not_null", 1, "error"), ("relationships", 1, "warn"),
                   ("accepted_values", 2, "warn")}
