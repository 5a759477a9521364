"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tripmetrics.sources.workspace import run_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bits of the map that tells which keys a set may hold (4 MiB).
_MAP_BITS = 1 << 25


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files on the executors' disks."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs a reread and not the
    steps before, and what was shuffled for them is deleted at once.
    """
    path = run_dir(df.sparkSession, name)
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_possible(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: true for every row whose ``key``, a long of
    even low bits, is in the column ``key`` of ``keys``, and for few others.

    The bits of all keys take 4 MiB at most, so large rows that match nothing need not
    be shuffled for a join with many keys.
    """
    place = F.pmod(F.col(key), F.lit(_MAP_BITS))
    marks = keys.select(F.bitmap_bucket_number(place).alias("__tm_part"), F.bitmap_bit_position(place).alias("at"))
    marks = marks.groupBy("__tm_part").agg(F.bitmap_construct_agg("at").alias("__tm_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substr("__tm_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False))
    return (df.withColumn("__tm_part", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "__tm_part", "left")
            .withColumn(flag, held).select(*df.columns, flag))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def with_fields(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with further fields."""
    return StructType([*df.schema, *(StructField(name, DataType.fromDDL(t)) for name, t in types.items())])
