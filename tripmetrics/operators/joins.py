"""Joins against small dimensions.

No side is marked for broadcasting.  Spark broadcasts a dimension while its size in
bytes is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The zone lookup renamed for one end of a trip (``pickup``/``dropoff``)."""
    return zones.select(
        F.col("locationid").alias(f"__{role}_zone_id"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
    )


def attach_zone_names(trips: DataFrame, zones: DataFrame, roles: dict[str, str],
                      how: str = "left", with_borough: bool = False) -> DataFrame:
    """Add ``<role>_zone`` (and ``<role>_borough``) for each ``role -> id column``.

    ``how='left'`` keeps trips whose id has no zone (NULL names);
    ``how='inner'`` drops them.  Both roles read the same dimension.
    """
    dim = zones.select("locationid", "borough", "zone")
    out = trips
    for role, id_col in roles.items():
        side = zone_role(dim, role)
        if not with_borough:
            side = side.drop(f"{role}_borough")
        key = f"__{role}_zone_id"
        out = out.join(side, out[id_col] == side[key], how).drop(key)
    return out
