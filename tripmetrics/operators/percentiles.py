"""Exact continuous percentiles.

Spark's ``percentile`` is exact: position p*(n-1) with linear interpolation,
repeats counted.  Its aggregation buffer is a map from distinct value to count,
merged partially on the map side, so memory grows with the number of distinct
values in a group (fares in cents, durations in seconds), not with its rows.
That keeps hot groups - a whole month of one service - safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_percentiles(df: DataFrame, keys: Sequence[str | Column], value: str | Column,
                        ps: dict[str, float]) -> DataFrame:
    """One row per group with one exact percentile column per ``name -> p``."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    names = list(ps)
    arr = F.percentile(v, F.array(*[F.lit(float(ps[n])) for n in names]))
    tmp = "__tm_percentiles"
    out = df.groupBy(*keys).agg(arr.alias(tmp))
    return out.select(*[c for c in out.columns if c != tmp],
                      *[F.col(tmp)[i].alias(n) for i, n in enumerate(names)])


def attach_group_percentile(df: DataFrame, keys: Sequence[str], value: str, p: float,
                            name: str) -> DataFrame:
    """Every row with its group's exact percentile, as a window percentile
    would give, but computed as one grouped aggregate joined back on the keys.

    A window over the group would put each whole group (a month of trips) in
    one task; the aggregate is combined partially instead.  The per-group
    result has one row per group; adaptive execution measures it after the
    aggregate runs and broadcasts it only when it is under the broadcast
    threshold, else the join stays a shuffle join.
    """
    per_group = grouped_percentiles(df, keys, value, {name: p})
    side = per_group.select(*[F.col(k).alias(f"__tm_key{i}") for i, k in enumerate(keys)],
                            F.col(name))
    cond = [F.col(k).eqNullSafe(F.col(f"__tm_key{i}")) for i, k in enumerate(keys)]
    return df.join(side, cond, "left").drop(*[f"__tm_key{i}" for i in range(len(keys))])
