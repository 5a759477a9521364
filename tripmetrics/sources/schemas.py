"""Declared schemas of the raw inputs.

Column names are lower snake case; Spark resolves names case-insensitively, so
files that spell them ``VendorID`` or ``PUlocationID`` read into these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Green trips as parsed from the monthly CSV files: both times are text.
GREEN_RAW = _schema(
    ("vendorid", _I), ("lpep_pickup_datetime", _S), ("lpep_dropoff_datetime", _S),
    ("store_and_fwd_flag", _S), ("ratecodeid", _I), ("pulocationid", _I),
    ("dolocationid", _I), ("passenger_count", _I), ("trip_distance", _D),
    ("fare_amount", _D), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D),
    ("tolls_amount", _D), ("ehail_fee", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("payment_type", _I), ("trip_type", _I),
    ("congestion_surcharge", _D),
)

# The green columns with both times typed, as the typed CSV scan declares them.
GREEN_TYPED = _schema(*[
    (f.name, _TS if f.name.endswith("_datetime") else f.dataType) for f in GREEN_RAW.fields
])

# Yellow trips as landed from the monthly Parquet files.
YELLOW_RAW = _schema(
    ("vendorid", _I), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _I), ("trip_distance", _D), ("ratecodeid", _I),
    ("store_and_fwd_flag", _S), ("pulocationid", _I), ("dolocationid", _I),
    ("payment_type", _I), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("congestion_surcharge", _D), ("airport_fee", _D),
)

# For-hire dispatches.
FHV_RAW = _schema(
    ("dispatching_base_num", _S), ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
    ("pulocationid", _L), ("dolocationid", _L), ("sr_flag", _S),
    ("affiliated_base_number", _S),
)

# High-volume for-hire trips.
HVFHV_RAW = _schema(
    ("hvfhs_license_num", _S), ("dispatching_base_num", _S), ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS), ("pulocationid", _I), ("dolocationid", _I), ("sr_flag", _S),
)

# The zone lookup seed.
ZONES = _schema(("locationid", _L), ("borough", _S), ("zone", _S), ("service_zone", _S))

# Raw broker messages as archived from the topics.
MESSAGES = _schema(
    ("msg_offset", _L), ("topic", _S), ("topic_partition", _I), ("payload", _S),
    ("published_at", _TS),
)

RAW_BY_SERVICE = {"green": GREEN_RAW, "yellow": YELLOW_RAW, "fhv": FHV_RAW, "hvfhv": HVFHV_RAW}


def with_filename(schema: T.StructType) -> T.StructType:
    """The schema plus the ``filename`` column loaders add to every row."""
    return T.StructType(list(schema.fields) + [T.StructField("filename", _S, True)])
