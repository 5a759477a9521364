"""Running maxima and totals along an order, without one task per group.

A plain ``max(...).over(Window.partitionBy(g).orderBy(o))`` sends every row
of a group to one task; a broker partition or a hot key can hold a third of
all rows.  Here the order column is cut into fixed-width chunks: rows are
windowed within (group, chunk), and only one summary row per chunk is
windowed per group to carry the maximum of all earlier chunks forward.
Every window then holds at most one chunk of rows or one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_max(df: DataFrame, groups: Sequence[str], order: str, value: str | Column,
              out: str, chunk: int = 1 << 20) -> DataFrame:
    """Add ``out``: the largest non-NULL ``value`` among rows of the same
    ``groups`` with a strictly smaller ``order`` (NULL when there is none).

    ``order`` must be an integer column unique within a group (such as a
    broker offset).  ``chunk`` is the width of one chunk of ``order``
    values; it bounds the rows one window task sees.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("__tm_v", v).withColumn(
        "__tm_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))
    keys = [*groups, "__tm_chunk"]
    per_chunk = base.groupBy(*keys).agg(F.max("__tm_v").alias("__tm_chunk_max"))
    before = Window.partitionBy(*groups).orderBy("__tm_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_chunk.select(*[F.col(k).alias(f"__tm_k{i}") for i, k in enumerate(keys)],
                               F.max("__tm_chunk_max").over(before).alias("__tm_carry"))
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("__tm_run", F.max("__tm_v").over(within))
    cond = [F.col(k).eqNullSafe(F.col(f"__tm_k{i}")) for i, k in enumerate(keys)]
    joined = rows.join(carried, cond, "left")
    return joined.withColumn(out, F.greatest("__tm_carry", "__tm_run")) \
        .drop("__tm_v", "__tm_chunk", "__tm_run", "__tm_carry",
              *[f"__tm_k{i}" for i in range(len(keys))])


def running_total(df: DataFrame, groups: Sequence[str], part: str, order: str, value: str,
                  out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``groups`` up to
    each row's ``order``, rows of equal order included.

    ``part`` grows with ``order`` and cuts a group into parts that fit in a task
    each; totals are carried from part to part.  Groups and parts must not be NULL.
    """
    keys = [*groups, part]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("__tm_sum"))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*keys, F.coalesce(F.sum("__tm_sum").over(before), F.lit(0)).alias("__tm_carry"))
    within = F.sum(value).over(Window.partitionBy(*keys).orderBy(order))
    return (df.withColumn(out, within).join(carried, keys)
            .withColumn(out, F.col(out) + F.col("__tm_carry")).drop("__tm_carry"))
