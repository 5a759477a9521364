"""Writing tables and reading them back.

Tables are Parquet folders.  A written table also cuts the lineage of a long
plan: later stages read the files instead of recomputing the inputs, which
also makes them survive the loss of the executors that computed them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table."""
    write_parquet(df, path, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], values: Sequence[tuple]) -> None:
    """Replace the partitions ``values`` of the table at ``path`` by the rows of ``df``,
    which must all belong to them; the others stay as they are.

    ``df`` may be computed from the table itself.  A partition that ``df`` has no
    rows for ends up empty.
    """
    seen = Observation()
    (df.observe(seen, F.collect_set(F.struct(*by)).alias("filled"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
    filled = {tuple(v) for v in seen.get.get("filled") or ()}
    none = df.sparkSession.createDataFrame([], df.drop(*by).schema)
    for value in set(values) - filled:
        folder = "/".join(f"{column}={part}" for column, part in zip(by, value))
        none.write.mode("overwrite").parquet(f"{path}/{folder}")


@contextmanager
def files_kept_apart(spark: SparkSession) -> Iterator[None]:
    """Writes run inside read each file, or part of a large one, in a task of its own.

    Where a file's rows all belong to one partition of the table written, tasks then
    don't sort them by partition.  Rows of a task's second partition on are still sorted.
    """
    settings = {"spark.sql.files.openCostInBytes": spark.conf.get("spark.sql.files.maxPartitionBytes"),
                "spark.sql.maxConcurrentOutputFileWriters": "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace catalog table ``name`` stored at ``path`` from ``df``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def insert_append(df: DataFrame, name: str) -> None:
    """Append rows to an existing catalog table, matching columns by name.

    A column that the table lacks raises, since its values would be lost.
    """
    spark = df.sparkSession
    target_cols = spark.table(name).columns
    unknown = {c.lower() for c in df.columns} - {c.lower() for c in target_cols}
    if unknown:
        raise ValueError(f"{name} has no columns {sorted(unknown)}")
    df.select(*target_cols).write.mode("append").format("parquet").saveAsTable(name)


def external_table(spark: SparkSession, name: str, location: str,
                   source: str = "parquet") -> DataFrame:
    """Register files in place as catalog table ``name`` (nothing is copied).

    An external table of that name is replaced, which leaves its files alone.  Any
    other table or view raises: dropping a table that Spark manages deletes its rows.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is in use by a table or view of type {kind}")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source=source)
    return spark.table(name)


def write_repartitioned(df: DataFrame, n: int, path: str) -> None:
    """Rewrite ``df`` as exactly ``n`` Parquet files of similar row counts.

    ``repartition(n)`` deals rows round-robin, so file sizes differ by at
    most one row per input partition.
    """
    df.repartition(n).write.mode("overwrite").parquet(path)


def view_sql(df: DataFrame, name: str, query: str) -> DataFrame:
    """Name ``df`` as a temporary view and run a SQL query (CTEs allowed) over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
