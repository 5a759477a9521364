"""Vectors of whole numbers, in which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A component x becomes floor(SCALE * x).
SCALE = 1024
#: Components reach so far from 0 at most, so that squared distances fit in 64 bits.
REACH = 2 ** 17


def whole_vectors(vectors: DataFrame, dims: int | None = None, *more: Column) -> DataFrame:
    """``vec_id`` and ``values`` (array<int>) of every row of ``vectors`` (``vec_id``,
    ``embedding``) whose components are all finite numbers, and ``dims`` in number
    where that is given.  ``more`` are further columns to compute.

    Rows without an id or a vector, or with a null or non-finite component, are left
    out; other columns are ignored and repeated rows stay.  A component outside
    +-131,072 raises.
    """
    def whole(x):
        value = F.floor(x.cast("double") * SCALE).cast("int")
        return F.when(F.abs(x) <= REACH, value).otherwise(
            F.raise_error(F.lit(f"a vector component lies beyond {REACH}")).cast("int"))

    def finite(x):
        return x.isNotNull() & (F.abs(x) < float("inf"))

    kept = vectors.filter(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
    if dims is not None:
        kept = kept.filter(F.size("embedding") == dims)
    return kept.select("vec_id", F.transform("embedding", whole).alias("values"), *more)


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a list column as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(column), max(sizes, default=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows
