"""Keep one row per key.

The winner is the first row when ordered by the given columns ascending with
NULLs last, so the result does not depend on how the input is partitioned.
``row_number() == 1`` over a key window plans as a partial ``WindowGroupLimit``
before the shuffle and a final one after it, so duplicate rows are dropped on
the map side and only one candidate per key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str | Column],
                  order_by: Sequence[str | Column]) -> DataFrame:
    """One row per distinct ``keys``: the first in ``order_by`` (ascending,
    NULLs last).  NULL keys form their own group."""
    order = [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__tm_row_number"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
