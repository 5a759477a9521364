"""Staging: clean, type and deduplicate the raw trip tables.

Each staging function takes a raw DataFrame and returns a lazy relation; the
caller decides whether to write it.  Deduplication keeps the first row per
key when ordered by the remaining raw columns (ascending, NULLs last), so the
winner is the same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.columns import (
    MONEY, cast_safe_int, decode_payment_type, parse_trip_time, surrogate_key, time_key_text,
)
from tripmetrics.operators.dedup import first_per_key

# The staging columns shared by green and yellow trips, in output order.
TRIP_STAGING_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

FHV_STAGING_COLUMNS = [
    "tripid", "dispatching_base_num", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "sr_flag", "affiliated_base_number",
]

# What tells trips of one service apart: who drove, and when the trip began.
TRIP_KEYS = {
    "green": ["vendorid", "lpep_pickup_datetime"],
    "yellow": ["vendorid", "tpep_pickup_datetime"],
    "fhv": ["dispatching_base_num", "pickup_datetime"],
}

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]


def _others(df: DataFrame, keys: list[str]) -> list[str]:
    """The raw columns other than the key, in table order."""
    lower = {k.lower() for k in keys}
    return [c for c in df.columns if c.lower() not in lower]


def first_rows(raw: DataFrame, keys: list[str]) -> DataFrame:
    """The raw row that staging keeps of every trip key, the vendor or base first in ``keys``.

    Rows without one are dropped.  The choice among more rows, and among those it
    was made from before, comes out the same.
    """
    return first_per_key(raw.filter(F.col(keys[0]).isNotNull()), keys, _others(raw, keys))


def _staged_trip(df: DataFrame, pickup, dropoff, tripid, trip_type, ehail_fee) -> DataFrame:
    payment = F.coalesce(F.col("payment_type"), F.lit(0))
    return df.select(
        tripid.alias("tripid"),
        F.col("vendorid").cast("int").alias("vendorid"),
        F.col("ratecodeid").cast("int").alias("ratecodeid"),
        F.col("pulocationid").cast("int").alias("pickup_locationid"),
        F.col("dolocationid").cast("int").alias("dropoff_locationid"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        trip_type.cast("int").alias("trip_type"),
        *[F.col(c).cast(MONEY).alias(c) for c in _AMOUNTS],
        ehail_fee.cast(MONEY).alias("ehail_fee"),
        F.col("improvement_surcharge").cast(MONEY).alias("improvement_surcharge"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        payment.cast("int").alias("payment_type"),
        decode_payment_type(payment).alias("payment_type_description"),
    )


def stage_green(raw: DataFrame, limit: int | None = None, dedup: bool = True) -> DataFrame:
    """Green staging: 21 columns, one row per (vendor, pickup text).

    Rows without a vendor are dropped.  Times are parsed from
    ``yyyy-MM-dd HH:mm:ss`` text (junk gives NULL), money and distance become
    ``decimal(38,9)``, a missing payment type becomes 0 and is decoded.
    ``limit`` caps the output for quick development runs; rows that were
    deduplicated before need no ``dedup``.
    """
    kept = first_rows(raw, TRIP_KEYS["green"]) if dedup else raw
    out = _staged_trip(
        kept,
        pickup=parse_trip_time("lpep_pickup_datetime"),
        dropoff=parse_trip_time("lpep_dropoff_datetime"),
        tripid=surrogate_key(F.col("vendorid"), F.col("lpep_pickup_datetime")),
        trip_type=F.col("trip_type"),
        ehail_fee=F.col("ehail_fee"),
    )
    return out.limit(limit) if limit is not None else out


def stage_yellow(raw: DataFrame, limit: int | None = None, dedup: bool = True) -> DataFrame:
    """Yellow staging: the green layout with trip type 1 and e-hail fee 0."""
    kept = first_rows(raw, TRIP_KEYS["yellow"]) if dedup else raw
    out = _staged_trip(
        kept,
        pickup=F.col("tpep_pickup_datetime"),
        dropoff=F.col("tpep_dropoff_datetime"),
        tripid=surrogate_key(F.col("vendorid"), time_key_text("tpep_pickup_datetime")),
        trip_type=F.lit(1),
        ehail_fee=F.lit(0),
    )
    return out.limit(limit) if limit is not None else out


def stage_fhv(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """For-hire staging: eight columns keyed by base and pickup time.

    Rows without a base are dropped; with ``dedup`` one row is kept per
    (base, pickup time), compared exactly.
    """
    keys = TRIP_KEYS["fhv"]
    kept = first_rows(raw, keys) if dedup else raw.filter(F.col(keys[0]).isNotNull())
    return kept.select(
        surrogate_key(F.col("dispatching_base_num"), time_key_text("pickup_datetime")).alias("tripid"),
        F.col("dispatching_base_num"),
        cast_safe_int("pulocationid").alias("pickup_locationid"),
        cast_safe_int("dolocationid").alias("dropoff_locationid"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("sr_flag"),
        F.col("affiliated_base_number"),
    )
