"""Core layer: the zone dimension and the two trip fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.joins import attach_zone_names
from tripmetrics.plans.staging import TRIP_STAGING_COLUMNS

UNKNOWN_BOROUGH = "Unknown"


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """The zone dimension: id as bigint, ``Boro`` renamed ``Green`` in the
    service zone.  ``Unknown`` rows and the literal names NA and N/A stay."""
    return lookup.select(
        F.col("locationid").cast("long").alias("locationid"),
        F.col("borough"),
        F.col("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones a fact may point at: every row except the Unknown borough."""
    return zones.filter(F.col("borough") != F.lit(UNKNOWN_BOROUGH))


TRIP_FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

FHV_FACT_COLUMNS = [
    "tripid", "dispatching_base_num", "service_type",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "year", "month",
    "sr_flag", "affiliated_base_number",
]


def union_tagged(frames: dict[str, DataFrame], label_col: str = "service_type") -> DataFrame:
    """UNION ALL of conformed frames, each tagged with its label."""
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(label_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def trip_facts(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow staged trips with borough and zone at both ends.

    A trip is kept only when both ids match a known zone; NULL, unmatched
    and Unknown-borough ids drop it.  The key is (service_type, tripid).
    """
    return located_trips(union_tagged({"Green": green.select(*TRIP_STAGING_COLUMNS),
                                       "Yellow": yellow.select(*TRIP_STAGING_COLUMNS)}), zones)


def located_trips(tagged: DataFrame, zones: DataFrame) -> DataFrame:
    """The facts of staged trips that carry their ``service_type``."""
    joined = attach_zone_names(
        tagged, known_zones(zones),
        {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
        how="inner", with_borough=True)
    return joined.select(*TRIP_FACT_COLUMNS)


def fhv_trip_facts(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips tagged FHV, with both zones and the pickup year
    and month; trips without two known zones are dropped."""
    joined = attach_zone_names(
        fhv.withColumn("service_type", F.lit("FHV")), known_zones(zones),
        {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
        how="inner", with_borough=True)
    return joined.select(
        *[c for c in FHV_FACT_COLUMNS if c not in ("year", "month")],
        F.year("pickup_datetime").cast("long").alias("year"),
        F.month("pickup_datetime").cast("long").alias("month"),
    ).select(*FHV_FACT_COLUMNS)
