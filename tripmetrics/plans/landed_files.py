"""Monthly files as they were delivered: their layouts and contents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from tripmetrics.sources.landed import TRIP_TABLES, Lake
from tripmetrics.sources.sinks import write_and_read


# ---------------------------------------------------------------------------
# One table from files of different layouts.
# ---------------------------------------------------------------------------

def _converted(name: str, given: DataType, wanted: DataType) -> Column:
    """A column in another type; a value that this would alter raises."""
    value = F.col(name)
    if given == wanted:
        return value
    new = value.try_cast(wanted)
    problem = F.concat(F.lit(f"{name} doesn't fit {wanted.simpleString()}: "), value.cast("string"))
    return F.when(value.isNull() | new.cast(given).eqNullSafe(value), new).otherwise(F.raise_error(problem).cast(wanted))


def in_layout(df: DataFrame, layout: StructType) -> DataFrame:
    """``df`` with the columns and types of ``layout``, matched by name without regard to
    case.  Missing columns are NULL; unknown ones raise, as their values would be lost."""
    given = {f.name.lower(): f for f in df.schema}
    unknown = set(given) - {f.name.lower() for f in layout}
    if unknown:
        raise ValueError(f"columns outside the layout: {sorted(unknown)}")
    return df.select(*[
        (_converted(given[f.name.lower()].name, given[f.name.lower()].dataType, f.dataType)
         if f.name.lower() in given else F.lit(None).cast(f.dataType)).alias(f.name) for f in layout])


def unify_files(spark: SparkSession, files: Sequence[str], layout: StructType, path: str) -> DataFrame:
    """One stored table at ``path`` of all rows of Parquet ``files`` whose layouts differ.

    Only footers are read to group the files by layout; each group is one scan, so the
    number of scans doesn't grow with the files.  Raises if the table doesn't hold as
    many rows as the files.
    """
    groups = defaultdict(list)
    for file in files:
        groups[spark.read.parquet(file).schema.json()].append(file)
    scans = [spark.read.parquet(*group) for group in groups.values()]
    table = write_and_read(reduce(DataFrame.union, [in_layout(scan, layout) for scan in scans]), path)
    written, expected = table.count(), sum(scan.count() for scan in scans)
    if written != expected:
        raise RuntimeError(f"the unified table holds {written} rows, its files {expected}")
    return table


# ---------------------------------------------------------------------------
# What the columns of each file hold.
# ---------------------------------------------------------------------------

#: Standard error of distinct counts; six of them stay within a tenth.
SKETCH_ERROR = 0.016


def profile_files(rows: DataFrame) -> DataFrame:
    """Per ``filename`` and other column of ``rows``: the file's rows, the column's NULLs,
    and about how many distinct values it has (0 for only NULLs).

    All columns are profiled in one pass.  Distinct values are counted in sketches of a few
    kilobytes, which tasks merge, so a large file is spread over many tasks.
    """
    def value(field) -> Column:
        # 0.0 and -0.0 are one value; adding 0.0 gives both the same bits.
        return F.col(field.name) + F.lit(0.0) if isinstance(field.dataType, (DoubleType, FloatType)) else F.col(field.name)

    fields = [f for f in rows.schema if f.name.lower() != "filename"]
    measures = []
    for i, field in enumerate(fields):
        measures += [F.count_if(F.col(field.name).isNull()).alias(f"nulls_{i}"),
                     F.approx_count_distinct(value(field), SKETCH_ERROR).alias(f"distinct_{i}")]
    files = rows.groupBy("filename").agg(F.count(F.lit(1)).alias("row_count"), *measures)
    columns = F.array(*[F.struct(F.lit(f.name.lower()).alias("column_name"), F.col(f"nulls_{i}").alias("null_count"),
                                 F.col(f"distinct_{i}").alias("distinct_values")) for i, f in enumerate(fields)])
    return files.select("filename", "row_count", F.inline(columns)).select(
        "filename", "column_name", "row_count", "null_count", "distinct_values")


def profile_landed_files_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The profile of every column of every file of the four trip tables."""
    lake = Lake(spark, lake_dir)
    return reduce(DataFrame.union, [
        profile_files(lake.table(name)).select(F.lit(name).alias("table_name"), "*") for name in TRIP_TABLES.values()])
