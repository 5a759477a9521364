"""Lake maintenance: landing monthly files, partitioned copies, external
tables, table assembly and file compaction.

Writes go to Parquet folders the caller names.  A rerun replaces what it
wrote (whole tables, or only the partitions it loads), never doubling rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.columns import file_month, file_year
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.sinks import create_table_as, external_table, insert_append, replace_partitions
from tripmetrics.sources.workspace import run_dir

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Landing monthly files.
# ---------------------------------------------------------------------------

def ingest_monthly_files(raw: DataFrame, year_months: Sequence[tuple[int, int]] | None,
                         path: str) -> DataFrame:
    """Land the rows of the listed file months (all that ``raw`` has, if None) in a
    table partitioned by file year and month, replacing only those partitions.

    The month comes from the file name, never from the pickup time, so a
    stray timestamp cannot overwrite another month's partition.  Rows are
    written unchanged plus ``year`` and ``month``; loading the same months
    twice gives the same table, and other months stay intact.  A listed month
    without rows ends up empty.

    No shuffle: a split of a monthly file holds one month, so each task
    writes one file into that month's folder.
    """
    rows = raw.withColumn("year", file_year("filename")).withColumn("month", file_month("filename"))
    if year_months is not None:
        wanted = F.array(*[F.lit(y * 100 + m) for y, m in year_months])
        rows = rows.filter(F.array_contains(wanted, F.col("year") * 100 + F.col("month")))
    replace_partitions(rows, path, ("year", "month"), year_months or ())
    return raw.sparkSession.read.parquet(path)


def read_landed_files(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet",
                      schema=None, **options) -> DataFrame:
    """Read monthly files (Parquet or headered CSV, gzip included) and add
    the source file name of every row as ``filename``."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(list(paths))
    return df.withColumn("filename", F.col("_metadata.file_name"))


# ---------------------------------------------------------------------------
# Date-partitioned, vendor-clustered copy.
# ---------------------------------------------------------------------------

def write_partitioned_by_dropoff_date(trips: DataFrame, path: str,
                                      ts: str = "tpep_dropoff_datetime",
                                      cluster_by: Sequence[str] = ("vendorid",)) -> DataFrame:
    """Write ``trips`` partitioned by the UTC date of ``ts`` and ordered by
    ``cluster_by`` within each partition; return the written table after
    checking it holds as many rows as the input.

    Rows are range-partitioned on (date, cluster columns, ts): each task
    writes a contiguous slice, so a busy day is spread over several tasks
    and files instead of one, and row groups inside a file are sorted by
    vendor, letting Parquet min/max statistics skip them.  Range partitioning
    costs one sampling pass over the sort keys; in return file sizes follow
    the data (adaptive execution sizes the ranges) with no per-date tuning.
    The input count is observed while the write runs, so the input is not
    scanned again for the check.
    """
    seen = Observation("partitioned_copy_input")
    df = trips.withColumn("dropoff_date", F.to_date(F.col(ts)))
    # Observed after the range shuffle: the sampling pass that picks the
    # range bounds also runs the plan below it and would count twice.
    ordered = df.repartitionByRange("dropoff_date", *cluster_by, ts) \
        .sortWithinPartitions("dropoff_date", *cluster_by) \
        .observe(seen, F.count(F.lit(1)).alias("rows"))
    ordered.write.mode("overwrite").partitionBy("dropoff_date").parquet(path)
    table = trips.sparkSession.read.parquet(path)
    written, expected = table.count(), seen.get["rows"]
    if written != expected:
        raise RuntimeError(f"partitioned copy holds {written} rows, input has {expected}")
    return table


def vendors_in_period(partitioned: DataFrame, lo: str, hi: str) -> DataFrame:
    """Distinct non-NULL vendors with trips dropped off on dates in [lo, hi],
    with their row counts; the date filter prunes partitions."""
    return (partitioned
            .filter(F.col("dropoff_date").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))
            .filter(F.col("vendorid").isNotNull())
            .groupBy("vendorid").agg(F.count(F.lit(1)).alias("trips")))


# ---------------------------------------------------------------------------
# External table, stored copy and reconciliation.
# ---------------------------------------------------------------------------

RECONCILE_METRICS = ["rows", "distinct_pickup_locations", "zero_fares", "distinct_vendors"]


def _metrics(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pulocationid").alias("distinct_pickup_locations"),
        F.count_if(F.col("fare_amount") == 0).cast("long").alias("zero_fares"),
        F.count_distinct("vendorid").alias("distinct_vendors"),
    )


def reconcile(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("external", "stored")
              ) -> DataFrame:
    """One row per metric: the value on each side and whether they match
    (NULL on both sides counts as a match)."""
    def long_form(df, side):
        m = _metrics(df)
        pairs = F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("long").alias("v"))
                          for k in RECONCILE_METRICS])
        return m.select(F.inline(pairs)).withColumnRenamed("v", f"{side}_value")

    a, b = long_form(left, names[0]), long_form(right, names[1])
    return a.join(b, "metric").select(
        "metric", f"{names[0]}_value", f"{names[1]}_value",
        F.col(f"{names[0]}_value").eqNullSafe(F.col(f"{names[1]}_value")).alias("matches"))


def copy_and_reconcile(spark: SparkSession, location: str, stored_path: str,
                       external_name: str = "yellow_trips_external",
                       stored_name: str = "yellow_trips_stored") -> DataFrame:
    """Register ``location`` as an external table, create or replace a stored
    copy at ``stored_path``, and reconcile the two."""
    ext = external_table(spark, external_name, location)
    stored = create_table_as(ext, stored_name, stored_path)
    return reconcile(ext, stored)


# ---------------------------------------------------------------------------
# Assembling a raw table from yearly extracts with foreign column names.
# ---------------------------------------------------------------------------

def foreign_names(pickup: str, dropoff: str) -> dict[str, str]:
    """Foreign column names of the yearly public extracts -> lake names."""
    return {
        "vendor_id": "vendorid",
        "pickup_datetime": pickup,
        "dropoff_datetime": dropoff,
        "rate_code": "ratecodeid",
        "imp_surcharge": "improvement_surcharge",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
    }


def conform_names(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, matching the old names case-insensitively."""
    lower = {k.lower(): v for k, v in mapping.items()}
    return df.withColumnsRenamed({c: lower[c.lower()] for c in df.columns if c.lower() in lower})


def assemble_raw_table(spark: SparkSession, extracts: Sequence[DataFrame], mapping: dict[str, str],
                       name: str, path: str) -> DataFrame:
    """Create or replace table ``name`` from the first extract, append the
    rest, and check the row count equals the extracts' total."""
    conformed = [conform_names(e, mapping) for e in extracts]
    create_table_as(conformed[0], name, path)
    for extra in conformed[1:]:
        insert_append(extra, name)
    table = spark.table(name)
    expected = sum(e.count() for e in conformed)
    got = table.count()
    if got != expected:
        raise RuntimeError(f"table {name} holds {got} rows, extracts have {expected}")
    return table


# ---------------------------------------------------------------------------
# Rewriting a month as n files.
# ---------------------------------------------------------------------------

def convert_to_parquet_files(trips: DataFrame, filename: str, n: int, path: str) -> dict:
    """Rewrite the rows of one monthly file as exactly ``n`` Parquet files of
    similar row counts; return the folder's file count and mean file size."""
    rows = trips.filter(F.col("filename") == filename)
    rows.repartition(n).write.mode("overwrite").parquet(path)
    return parquet_folder_stats(trips.sparkSession, path)


def parquet_folder_stats(spark: SparkSession, path: str) -> dict:
    """Number of data files in a Parquet folder and their mean size in bytes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    sizes = [s.getLen() for s in fs.listStatus(p)
             if s.isFile() and s.getPath().getName().endswith(".parquet")]
    return {"files": len(sizes), "mean_bytes": (sum(sizes) / len(sizes)) if sizes else 0.0}


# ---------------------------------------------------------------------------
# Runnable jobs over a lake folder.
# ---------------------------------------------------------------------------

def ingest_monthly_trip_files_job(spark: SparkSession, lake_dir: str, service: str = "green",
                                  year_months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Land the listed months, or all, of one service into a partitioned lake table,
    reading the rows with the service's declared raw schema."""
    raw = Lake(spark, lake_dir).trips_declared(service)
    return ingest_monthly_files(raw, year_months, f"{run_dir(spark, 'lake')}/{service}_tripdata")


def partitioned_trip_table_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write yellow trips partitioned by dropoff date and clustered by vendor."""
    path = f"{run_dir(spark, 'lake')}/yellow_tripdata_partitioned"
    return write_partitioned_by_dropoff_date(Lake(spark, lake_dir).yellow(), path)


def vendors_in_period_job(spark: SparkSession, lake_dir: str, lo: str = "2020-03-01",
                          hi: str = "2020-03-15") -> DataFrame:
    """Vendors with dropoffs in [lo, hi], read from the partitioned copy."""
    table = partitioned_trip_table_job(spark, lake_dir)
    return vendors_in_period(table, lo, hi)


def warehouse_copy_reconcile_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """External table over the landed yellow files, stored copy, reconciliation."""
    lake = Lake(spark, lake_dir)
    return copy_and_reconcile(spark, lake.path("yellow_trips"),
                              f"{run_dir(spark, 'lake')}/yellow_trips_stored")


def convert_trip_files_to_parquet_job(spark: SparkSession, lake_dir: str,
                                      table: str = "yellow_trips",
                                      filename: str = "yellow_tripdata_2019-10.parquet",
                                      n: int = 4) -> DataFrame:
    """Rewrite one monthly file as ``n`` Parquet files; return them read back."""
    path = f"{run_dir(spark, 'lake')}/{filename.split('.')[0]}"
    stats = convert_to_parquet_files(Lake(spark, lake_dir).table(table), filename, n, path)
    log.info("%s: %d files, mean size %.0f bytes", path, stats["files"], stats["mean_bytes"])
    return spark.read.parquet(path)
