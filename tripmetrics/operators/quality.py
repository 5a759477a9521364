"""Data tests over relations.

Each check returns the violating rows or values as a DataFrame, so it can be
written, joined or counted.  ``CheckSpec`` and ``run_checks`` run a declared
list of checks as one result table with a status per test.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicated_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def count_nulls(df: DataFrame, col: str) -> int:
    return df.filter(F.col(col).isNull()).count()


def orphan_rows(df: DataFrame, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL ``col`` is missing from ``parent[parent_key]``.

    Spark broadcasts the distinct parent keys while they are small, so the
    (large) child is not shuffled.
    """
    keys = parent.select(F.col(parent_key).alias("__tm_parent_key")).distinct()
    return (df.filter(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("__tm_parent_key"), "left_anti"))


def unaccepted_rows(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


@dataclass(frozen=True)
class CheckSpec:
    """One declared test: ``kind`` is unique, not_null, relationships or
    accepted_values."""

    relation: str
    column: str
    kind: str
    severity: str = "warn"
    values: tuple = ()


def _violates(df: DataFrame, spec: CheckSpec, parent: DataFrame | None, parent_key: str,
              flag: str) -> DataFrame:
    """``df`` with a column that says whether a row violates a check other than ``unique``."""
    col = F.col(spec.column)
    if spec.kind == "not_null":
        return df.withColumn(flag, col.isNull())
    if spec.kind == "accepted_values":
        return df.withColumn(flag, col.isNotNull() & ~col.isin(*spec.values))
    if spec.kind == "relationships":
        keys = parent.select(F.col(parent_key).alias(f"{flag}_key")).distinct()
        return (df.join(keys, col == F.col(f"{flag}_key"), "left")
                .withColumn(flag, col.isNotNull() & F.col(f"{flag}_key").isNull()).drop(f"{flag}_key"))
    raise ValueError(f"unknown check kind {spec.kind!r}")


def count_violations(df: DataFrame, specs: Sequence[CheckSpec], parent: DataFrame | None = None,
                     parent_key: str = "locationid") -> DataFrame:
    """One row with the violations ``v0``, ``v1``, ... of each check, in one pass over ``df``.

    Rows are counted by the value of the column that must be unique, if any, before
    they are summed up; all rows of a repeated value violate.
    """
    unique = {spec.column for spec in specs if spec.kind == "unique"}
    if len(unique) > 1:
        raise ValueError(f"one pass checks one unique column, not {sorted(unique)}")
    flags = {i: spec for i, spec in enumerate(specs) if spec.kind != "unique"}
    for i, spec in flags.items():
        df = _violates(df, spec, parent, parent_key, f"v{i}")
    counts = df.groupBy(*unique).agg(F.count(F.lit(1)).alias("__tm_rows"),
                                     *[F.count_if(f"v{i}").alias(f"v{i}") for i in flags])
    for i in set(range(len(specs))) - set(flags):
        repeated = F.col(specs[i].column).isNotNull() & (F.col("__tm_rows") > 1)
        counts = counts.withColumn(f"v{i}", F.when(repeated, F.col("__tm_rows")))
    return counts.agg(*[F.coalesce(F.sum(f"v{i}"), F.lit(0)).cast("long").alias(f"v{i}") for i in range(len(specs))])


def run_checks(relations: dict[str, DataFrame], specs: Sequence[CheckSpec],
               parent: DataFrame | None = None) -> DataFrame:
    """One row per check: test name, relation, column, violation count,
    severity, and status (``pass`` when there are no violations, else the
    severity).  All checks of a relation share one pass over it."""
    results = []
    for relation in dict.fromkeys(spec.relation for spec in specs):
        own = [spec for spec in specs if spec.relation == relation]
        rows = F.array(*[F.struct(
            F.lit(spec.kind).alias("test_name"), F.lit(relation).alias("relation"),
            F.lit(spec.column).alias("column_name"), F.col(f"v{i}").alias("violations"),
            F.lit(spec.severity).alias("severity"),
            F.when(F.col(f"v{i}") == 0, "pass").otherwise(spec.severity).alias("status"))
            for i, spec in enumerate(own)])
        results.append(count_violations(relations[relation], own, parent).select(F.inline(rows)))
    return reduce(DataFrame.union, results)
