"""Session windows (gaps and islands) that scale with hot keys.

Per key, rows sorted by time form one session while consecutive times are at
most ``gap`` apart; a session ends at its last time plus ``gap``.

The textbook form (lag, flag, running sum, all over a window per key) puts a
hot key in one task, as does Spark's ``session_window`` aggregate.  Here time
is cut into buckets: row-level windows run per (key, bucket), and only one
summary row per non-empty bucket is windowed per key, to carry the previous
bucket's last time and the start of the session still open at its end.
The final aggregate is grouped by (key, session start) with partial
aggregation on the map side, so even one long session of a hot key is
combined across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


def _join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str],
               cols: Sequence[str]) -> DataFrame:
    """Left-join per-(key, bucket) summary columns onto the rows; keys match
    NULL to NULL."""
    renamed = summary.select(*[F.col(k).alias(f"__tm_k{i}") for i, k in enumerate(keys)],
                             F.col("__tm_b").alias("__tm_kb"), *cols)
    cond = [F.col(k).eqNullSafe(F.col(f"__tm_k{i}")) for i, k in enumerate(keys)]
    cond.append(F.col("__tm_b") == F.col("__tm_kb"))
    return rows.join(renamed, cond, "left").drop(
        *[f"__tm_k{i}" for i in range(len(keys))], "__tm_kb")


def assign_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int = 300,
                    bucket_seconds: int = 3600, out: str = "session_start") -> DataFrame:
    """Add ``out``, the start time of each row's session (rows with a NULL
    ``ts`` are dropped).  NULL keys form their own groups."""
    gap = gap_seconds * _US
    t = F.unix_micros(F.col(ts))
    base = (df.filter(F.col(ts).isNotNull())
            .withColumn("__tm_t", t)
            .withColumn("__tm_b", F.floor(F.col("__tm_t") / F.lit(bucket_seconds * _US)).cast("long")))
    kb = [*keys, "__tm_b"]

    # Bucket level, pass 1: the last time of the previous non-empty bucket.
    buckets = base.groupBy(*kb).agg(F.max("__tm_t").alias("__tm_bmax"))
    per_key = Window.partitionBy(*keys).orderBy("__tm_b")
    buckets = buckets.select(*kb, F.lag("__tm_bmax").over(per_key).alias("__tm_prev_bmax"))

    # Row level: flag rows that open a session.
    in_bucket = Window.partitionBy(*kb).orderBy("__tm_t")
    rows = _join_back(base, buckets, keys, ["__tm_prev_bmax"])
    prev_t = F.coalesce(F.lag("__tm_t").over(in_bucket), F.col("__tm_prev_bmax"))
    rows = rows.withColumn(
        "__tm_open", F.when(prev_t.isNull() | (F.col("__tm_t") - prev_t > F.lit(gap)),
                            F.col("__tm_t")))

    # Bucket level, pass 2: the start of the session open at each bucket's end,
    # carried into the following buckets.
    opened = rows.groupBy(*kb).agg(F.max("__tm_open").alias("__tm_last_open"))
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    opened = opened.select(*kb, F.max("__tm_last_open").over(before).alias("__tm_carry"))

    # A range frame: rows with equal times are peers, so a duplicate of a
    # session's first row sees the start however the tie is ordered.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__tm_run_open", F.max("__tm_open").over(running))
    joined = _join_back(rows, opened, keys, ["__tm_carry"])
    start = F.coalesce(F.col("__tm_run_open"), F.col("__tm_carry"))
    return joined.withColumn(out, F.timestamp_micros(start)).drop(
        "__tm_t", "__tm_b", "__tm_prev_bmax", "__tm_open", "__tm_run_open", "__tm_carry")


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int = 300,
               aggs: Sequence[Column] = (), bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` (last
    time plus the gap), ``session_duration`` in seconds, and ``aggs``."""
    rows = assign_sessions(df, keys, ts, gap_seconds, bucket_seconds)
    out = rows.groupBy(*keys, "session_start").agg(
        F.max(ts).alias("__tm_last"), *aggs)
    end = F.col("__tm_last") + F.make_dt_interval(secs=F.lit(gap_seconds))
    return (out.withColumn("session_end", end)
            .withColumn("session_duration",
                        ((F.unix_micros("session_end") - F.unix_micros("session_start"))
                         / F.lit(_US)).cast("long"))
            .drop("__tm_last"))


def merge_sessions(sessions: DataFrame, keys: Sequence[str], totals: Sequence[str]) -> DataFrame:
    """Join sessions found in separate parts of the rows (``session_start``,
    ``session_end`` and ``session_duration`` as ``sessionize`` gives them) where
    their times are at most the gap apart, and add up ``totals``.

    A window holds one key's sessions, not its rows.
    """
    earlier = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    # session_end is the last time plus the gap, so a start up to it still belongs.
    reach = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    rows = sessions.withColumn("__tm_open", F.when(
        reach.isNull() | (F.col("session_start") > reach), F.col("session_start")))
    rows = rows.withColumn("__tm_start", F.max("__tm_open").over(
        earlier.rowsBetween(Window.unboundedPreceding, 0)))
    merged = rows.groupBy(*keys, "__tm_start").agg(
        F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in totals])
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(_US)
    return (merged.withColumnRenamed("__tm_start", "session_start")
            .withColumn("session_duration", length.cast("long")).select(sessions.columns))
