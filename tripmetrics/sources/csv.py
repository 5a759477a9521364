"""Headered CSV trip files.

``scan_inferred`` is for exploration: column types are inferred from every
row (``sampling_ratio=1.0``), which costs one extra pass over the files.
``load_typed`` is for loading: it reads against a declared schema and sets
aside rows that do not fit it, with the raw line and the file they came from,
so a bad row never silently becomes NULLs in the main output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.functions.columns import TRIP_TIME_FORMAT
from tripmetrics.session import pin_utc

_CORRUPT = "_corrupt_record"


def _reader(spark: SparkSession, **options):
    pin_utc(spark)
    return (spark.read.option("header", "true")
            .option("timestampFormat", TRIP_TIME_FORMAT)
            .option("recursiveFileLookup", "true")
            .options(**options))


def scan_inferred(spark: SparkSession, paths: str | Sequence[str], infer: bool = True,
                  sampling_ratio: float = 1.0) -> DataFrame:
    """Read headered CSV; with ``infer`` each column's type comes from its
    non-empty values (int, double, timestamp, else string), without it every
    column is text.  Empty fields read as NULL."""
    reader = _reader(spark, inferSchema=str(infer).lower(), samplingRatio=str(sampling_ratio),
                     preferDate="false")
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def load_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
               out_path: str) -> tuple[DataFrame, DataFrame]:
    """Load headered CSV against ``schema`` into Parquet at ``out_path``.

    Returns (rows, rejects), both read back from the written folders: rows
    whose non-empty fields all convert, and the other rows as ``raw_line``
    and ``file_name`` (the CSV file).  Together they are every data row of
    the files.  The files are parsed once; one write stores both parts,
    split by a validity flag.  A header that names other columns raises.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    parsed = (_reader(spark, mode="PERMISSIVE", enforceSchema="false", columnNameOfCorruptRecord=_CORRUPT)
              .schema(with_corrupt)
              .csv(paths if isinstance(paths, str) else list(paths))
              .withColumn("file_name", F.col("_metadata.file_name"))
              .withColumn("valid", F.col(_CORRUPT).isNull()))
    parsed.write.mode("overwrite").partitionBy("valid").parquet(out_path)
    names = [f.name for f in schema.fields]
    good = _read_part(spark, f"{out_path}/valid=true", with_corrupt, names)
    rejects = _read_part(spark, f"{out_path}/valid=false", with_corrupt, [_CORRUPT, "file_name"]) \
        .withColumnRenamed(_CORRUPT, "raw_line")
    return good, rejects


def _read_part(spark: SparkSession, path: str, schema: T.StructType, cols: list[str]) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.read.parquet(path).select(*cols)
    full = T.StructType(list(schema.fields) + [T.StructField("file_name", T.StringType())])
    return spark.createDataFrame([], full).select(*cols)


def write_headered_csv(df: DataFrame, path: str, one_file_per: str | None = None) -> None:
    """Write headered CSV with NULLs as empty fields.

    With ``one_file_per`` each value of that column gets its own file in its
    own folder (the column stays in the rows); all rows of one value pass
    through one task, so use it for per-month exports.
    """
    out = df
    if one_file_per:
        out = df.withColumn("__tm_file_key", F.col(one_file_per)).repartition("__tm_file_key")
    writer = (out.write.mode("overwrite").option("header", "true")
              .option("nullValue", "").option("emptyValue", "")
              .option("timestampFormat", TRIP_TIME_FORMAT))
    if one_file_per:
        writer = writer.partitionBy("__tm_file_key")
    writer.csv(path)


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None
              ) -> DataFrame:
    """Load a small lookup CSV (a seed) as text, then cast the named columns.

    Values such as ``NA`` and ``N/A`` stay literal text; only empty fields
    are NULL.
    """
    df = _reader(spark, inferSchema="false").csv(path)
    for name, type_name in (column_types or {}).items():
        df = df.withColumn(name, F.col(name).try_cast(type_name))
    return df
