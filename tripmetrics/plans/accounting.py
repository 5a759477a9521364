"""What became of every landed trip row on its way to the fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.columns import MONEY
from tripmetrics.plans.facts import known_zones
from tripmetrics.plans.staging import TRIP_KEYS, first_rows
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.sinks import write_and_read
from tripmetrics.sources.workspace import run_dir

SERVICES = {"green": "Green", "yellow": "Yellow", "fhv": "FHV"}


def row_digest(columns: list[str]) -> Column:
    """64 bits that are equal for equal values of ``columns``, and else differ but for chance.

    The hash passes over nulls, so where they are is hashed too.
    """
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def row_fates(raw: DataFrame, zones: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and their ``total_amount`` per ``filename`` and fate.

    ``no_key``: without vendor or base.  ``copy``: staging kept another row of the same
    trip key that equals this one but for the file name.  ``same_key``: it kept one that
    differs.  ``unknown_zone``: kept, but an end lies in no known zone.  ``in_facts``: the rest.

    Each row is compared with the one kept for its key.  The kept row equals itself, so
    the kept rows are taken off the copies again; no window holds all rows of a key.
    Rows are compared by digest, since they needn't be shuffled whole for that.
    """
    amount = F.col("total_amount") if "total_amount" in raw.columns else F.lit(None).cast(MONEY)
    rest = row_digest([c for c in raw.columns if c not in (*keys, "filename")])
    kept = first_rows(raw, keys)

    winners = kept.select(*[F.col(k).alias(f"__tm_{k}") for k in keys], rest.alias("__tm_rest"))
    same = [F.col(k).eqNullSafe(F.col(f"__tm_{k}")) for k in keys]
    fate = (F.when(F.col(keys[0]).isNull(), "no_key")
            .when(F.col("__tm_row").eqNullSafe(F.col("__tm_rest")), "copy").otherwise("same_key"))
    rows = raw.select(*keys, "filename", amount.alias("amount"), rest.alias("__tm_row")).join(winners, same, "left")

    located = kept.select("filename", amount.alias("amount"), "pulocationid", "dolocationid")
    known = known_zones(zones).select("locationid")
    for end in ("pulocationid", "dolocationid"):
        located = located.join(known.select(F.col("locationid").alias(f"__tm_{end}")), F.col(end) == F.col(f"__tm_{end}"), "left")
    in_facts = F.col("__tm_pulocationid").isNotNull() & F.col("__tm_dolocationid").isNotNull()

    def summed(df: DataFrame, fate: Column) -> DataFrame:
        return df.groupBy("filename", fate.alias("fate")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col("amount").cast(MONEY)).alias("amount"))

    staged = summed(located, F.when(in_facts, "in_facts").otherwise("unknown_zone"))
    themselves = staged.select("filename", F.lit("copy"), -F.col("rows"), -F.col("amount"))
    return (summed(rows, fate).union(staged).union(themselves).groupBy("filename", "fate")
            .agg(F.sum("rows").alias("row_count"), F.sum("amount").cast(MONEY).alias("total_amount"))
            .filter("row_count > 0"))


def trip_row_accounting(landed: dict[str, DataFrame], zones: DataFrame, path: str) -> DataFrame:
    """The fates of the rows of all services, stored at ``path``.

    Raises where a file's fates don't add up to its rows.
    """
    parts = [row_fates(raw, zones, TRIP_KEYS[service]).select(F.lit(SERVICES[service]).alias("service_type"), "*")
             for service, raw in landed.items()]
    accounts = write_and_read(reduce(DataFrame.unionByName, parts), path)
    files = [raw.select(F.lit(SERVICES[service]).alias("service_type"), "filename", F.lit(1).alias("landed"))
             for service, raw in landed.items()]
    both = reduce(DataFrame.unionByName, files).unionByName(
        accounts.select("service_type", "filename", (-F.col("row_count")).alias("landed")))
    wrong = both.groupBy("service_type", "filename").agg(F.sum("landed").alias("open")).filter("open <> 0").take(5)
    if wrong:
        raise RuntimeError(f"rows without an account: {wrong}")
    return accounts


def trip_row_accounting_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return trip_row_accounting({s: lake.trips(s) for s in SERVICES}, lake.zones(), run_dir(spark, "row_accounts"))
