"""Ad-hoc reports over the raw trip tables.

Each report is a short DataFrame plan: a pushed-down filter, one grouped or
global aggregate (partial aggregation on the map side), and at most a join
against the 265-row zone lookup, broadcast after a size check.  Nothing is
collected to the driver except the single zone id a named-zone report needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.base_id import base_id
from tripmetrics.functions.columns import (
    day_range, file_month, file_year, hours_between, parse_trip_time, period_range, text_range,
)
from tripmetrics.operators.joins import attach_zone_names
from tripmetrics.sources.landed import Lake

# Trip-distance band labels and their upper edges in miles; the last band is open.
DISTANCE_BANDS = ["up_to_1", "1_to_3", "3_to_7", "7_to_10", "over_10"]
DISTANCE_EDGES = [1.0, 3.0, 7.0, 10.0]


def distance_bands(green: DataFrame, start: str = "2019-10-01", end: str = "2019-11-01",
                   edges: Sequence[float] = DISTANCE_EDGES,
                   labels: Sequence[str] = DISTANCE_BANDS) -> DataFrame:
    """Trips per distance band, for pickup date >= start and dropoff date < end.

    Rows with an unparseable time or no distance count nowhere.  One pass with
    one conditional count per band; every band is listed, zero counts included.
    There is one label more than there are edges.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(f"{len(edges)} edges make {len(edges) + 1} bands; {len(labels)} labels given")
    pickup = parse_trip_time("lpep_pickup_datetime")
    dropoff = parse_trip_time("lpep_dropoff_datetime")
    d = F.col("trip_distance")
    near = text_range("lpep_pickup_datetime", start=start) & text_range("lpep_dropoff_datetime", end=end)
    rows = green.filter(near & (F.to_date(pickup) >= F.to_date(F.lit(start)))
                        & (F.to_date(dropoff) < F.to_date(F.lit(end))) & d.isNotNull())
    conds = []
    lo = None
    for hi in edges:
        conds.append((d <= hi) if lo is None else ((d > lo) & (d <= hi)))
        lo = hi
    conds.append(d > lo)
    counts = rows.agg(*[F.count_if(c).alias(f"b{i}") for i, c in enumerate(conds)])
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(lbl).alias("band"),
                               F.col(f"b{i}").cast("long").alias("trips"))
                      for i, lbl in enumerate(labels)])
    return counts.select(F.inline(pairs)).select("band", "trips")


def longest_trip_day(green: DataFrame) -> DataFrame:
    """The pickup date(s) of the longest trip by distance, with the distance."""
    rows = green.select(F.to_date(parse_trip_time("lpep_pickup_datetime")).alias("pickup_date"),
                        "trip_distance") \
        .filter(F.col("pickup_date").isNotNull() & F.col("trip_distance").isNotNull())
    top = rows.agg(F.max("trip_distance").alias("max_trip_distance"))
    return (rows.join(F.broadcast(top), rows["trip_distance"] == top["max_trip_distance"])
            .select("pickup_date", "max_trip_distance").distinct())


def top_pickup_zones(green: DataFrame, zones: DataFrame, day: str = "2019-10-18",
                     min_total: float = 13000.0) -> DataFrame:
    """Zone names whose summed total on ``day`` exceeds ``min_total``, largest
    first; ids without a zone row group under a NULL name."""
    # Later times of the day sort after the bare date and before the date with a "~".
    near = text_range("lpep_pickup_datetime", start=day, end=f"{day}~")
    rows = green.filter(near & (F.to_date(parse_trip_time("lpep_pickup_datetime")) == F.to_date(F.lit(day))))
    named = attach_zone_names(rows.select("pulocationid", "total_amount"), zones,
                              {"pickup": "pulocationid"})
    return (named.groupBy(F.col("pickup_zone").alias("zone"))
            .agg(F.sum("total_amount").alias("total_amount"))
            .filter(F.col("total_amount") > min_total)
            .orderBy(F.col("total_amount").desc(), F.col("zone").asc()))


def zone_id_by_name(zones: DataFrame, name: str) -> int:
    """The id of the one zone called ``name``; raises unless exactly one matches."""
    ids = [r[0] for r in zones.filter(F.col("zone") == name).select("locationid").limit(2).collect()]
    if len(ids) != 1:
        raise ValueError(f"zone name {name!r} matches {len(ids)} zones, expected exactly one")
    return ids[0]


def largest_tip_zone(green: DataFrame, zones: DataFrame, pickup_zone: str = "Orrin Hollow North",
                     start: str = "2019-10-01", end: str = "2019-11-01") -> DataFrame:
    """For trips from the named zone picked up in [start, end): the dropoff
    zone name(s) of the trip(s) with the largest tip."""
    zone_id = zone_id_by_name(zones, pickup_zone)
    pickup = parse_trip_time("lpep_pickup_datetime")
    rows = green.filter((F.col("pulocationid") == zone_id) & text_range("lpep_pickup_datetime", start, end)
                        & period_range(pickup, start, end))
    rows = rows.select("dolocationid", "tip_amount")
    top = rows.agg(F.max("tip_amount").alias("max_tip_amount"))
    best = rows.join(F.broadcast(top), rows["tip_amount"] == top["max_tip_amount"])
    named = attach_zone_names(best, zones, {"dropoff": "dolocationid"})
    return named.select("dropoff_zone", "max_tip_amount").distinct()


def trips_on_day(yellow: DataFrame, day: str = "2019-10-15") -> DataFrame:
    """Raw yellow trips picked up on the UTC date ``day`` (one row)."""
    return (yellow.filter(day_range("tpep_pickup_datetime", day))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.to_date(F.lit(day)).alias("day"), "trips"))


def longest_trip_hours(yellow: DataFrame,
                       filename: str = "yellow_tripdata_2019-10.parquet") -> DataFrame:
    """The longest trip of one monthly file, in fractional hours (one row)."""
    return (yellow.filter(F.col("filename") == filename)
            .agg(F.max(hours_between("tpep_pickup_datetime", "tpep_dropoff_datetime"))
                 .alias("longest_hours"))
            .select(F.lit(filename).alias("filename"), "longest_hours"))


def least_frequent_pickup_zone(yellow: DataFrame, zones: DataFrame,
                               filename: str = "yellow_tripdata_2019-10.parquet",
                               k: int = 1) -> DataFrame:
    """Pickup ids with the k smallest trip counts of one file (ties at the
    k-th count included), with their zone names."""
    counts = (yellow.filter(F.col("filename") == filename)
              .groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips")))
    # The k-th smallest count, from a top-k over the per-id counts.
    kth = counts.orderBy("trips").limit(k).agg(F.max("trips").alias("__tm_kth"))
    kept = counts.join(F.broadcast(kth), counts["trips"] <= kth["__tm_kth"]).drop("__tm_kth")
    named = attach_zone_names(kept, zones, {"pickup": "pulocationid"})
    return named.select("pulocationid", "trips", F.col("pickup_zone").alias("zone"))


def zero_fare_trips(yellow: DataFrame) -> DataFrame:
    """Raw yellow rows with a fare of exactly zero (one row)."""
    return yellow.agg(F.count_if(F.col("fare_amount") == 0).cast("long").alias("zero_fares"))


def distinct_pickup_locations(yellow: DataFrame, files: Sequence[str]) -> DataFrame:
    """Exact distinct pickup ids and row count over the given monthly files."""
    return (yellow.filter(F.col("filename").isin(*files))
            .agg(F.count_distinct("pulocationid").alias("distinct_pickup_locations"),
                 F.count(F.lit(1)).alias("rows")))


def monthly_files(service: str, ext: str, year_months: Sequence[tuple[int, int]]) -> list[str]:
    return [f"{service}_tripdata_{y:04d}-{m:02d}.{ext}" for y, m in year_months]


def rows_by_source_file(spark: SparkSession, tables: dict[str, DataFrame],
                        patterns: Sequence[str]) -> DataFrame:
    """Rows per LIKE pattern on ``filename``, in the table named by the
    pattern's prefix (``yellow_...`` reads ``tables['yellow']``).

    Each table is first reduced to one count per file name, so matching the
    patterns works on a few hundred rows whatever the table size.
    """
    per_file = None
    for service, df in tables.items():
        part = df.groupBy("filename").agg(F.count(F.lit(1)).alias("n")) \
            .withColumn("service", F.lit(service))
        per_file = part if per_file is None else per_file.unionByName(part)
    pats = spark.createDataFrame(
        [(p, p.split("_", 1)[0]) for p in dict.fromkeys(patterns)], "pattern string, service string")
    matched = pats.join(per_file, "service").filter(F.like(F.col("filename"), F.col("pattern")))
    totals = matched.groupBy("pattern").agg(F.sum("n").alias("rows"))
    return (pats.join(totals, "pattern", "left")
            .select("pattern", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def pickup_month_mismatch(frames: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per file: rows, rows whose UTC pickup month differs from the file's
    month, and rows whose pickup text does not parse.

    ``frames`` maps a service to its raw table and pickup column; a string
    pickup column is parsed as ``yyyy-MM-dd HH:mm:ss``.
    """
    out = None
    for _, (df, pickup_col) in frames.items():
        is_text = dict(df.dtypes)[pickup_col] == "string"
        ts = parse_trip_time(pickup_col) if is_text else F.col(pickup_col)
        fy, fm = file_year("filename"), file_month("filename")
        mism = ts.isNotNull() & ((F.year(ts) != fy) | (F.month(ts) != fm)
                                 | fy.isNull() | fm.isNull())
        part = df.groupBy("filename").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(mism).cast("long").alias("mismatched"),
            F.count_if(ts.isNull()).cast("long").alias("unparsed"))
        out = part if out is None else out.unionByName(part)
    return out


def trips_with_zone_names(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Every yellow trip with its pickup and dropoff zone names (NULL when the
    id has no zone row); as many rows as the input."""
    return attach_zone_names(yellow, zones, {"pickup": "pulocationid", "dropoff": "dolocationid"})


def licence_trip_times(hvfhv: DataFrame, licence: str = "HV0003") -> DataFrame:
    """Times and zones of the high-volume trips of one licence."""
    return (hvfhv.filter(F.col("hvfhs_license_num") == licence)
            .select("pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"))


def licence_monthly_trips(hvfhv: DataFrame) -> DataFrame:
    """Per licence and monthly file: trips, trips picked up in the file's own
    month, and distinct dispatching bases - a reconciliation of each licence's
    volume against the files it arrived in."""
    fy, fm = file_year("filename"), file_month("filename")
    in_month = (F.year("pickup_datetime") == fy) & (F.month("pickup_datetime") == fm)
    return hvfhv.groupBy("hvfhs_license_num", fy.alias("file_year"), fm.alias("file_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(in_month).cast("long").alias("trips_in_file_month"),
        F.count_distinct("dispatching_base_num").alias("bases"),
    )


def base_id_codes(hvfhv: DataFrame) -> DataFrame:
    """Every high-volume trip with its base code, pickup and dropoff dates and zones."""
    return hvfhv.select(
        base_id("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "pulocationid", "dolocationid")


# ---------------------------------------------------------------------------
# Runnable jobs over a lake folder.
# ---------------------------------------------------------------------------

def distance_bands_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return distance_bands(Lake(spark, lake_dir).green())


def longest_trip_day_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return longest_trip_day(Lake(spark, lake_dir).green())


def top_pickup_zones_on_day_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return top_pickup_zones(lake.green(), lake.zones())


def largest_tip_dropoff_zone_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return largest_tip_zone(lake.green(), lake.zones())


def trips_on_day_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return trips_on_day(Lake(spark, lake_dir).yellow())


def longest_trip_hours_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return longest_trip_hours(Lake(spark, lake_dir).yellow())


def least_frequent_pickup_zone_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return least_frequent_pickup_zone(lake.yellow(), lake.zones())


def zero_fare_trips_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return zero_fare_trips(Lake(spark, lake_dir).yellow())


def distinct_pickup_locations_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    files = monthly_files("yellow", "parquet", [(2019, m) for m in range(1, 7)])
    return distinct_pickup_locations(Lake(spark, lake_dir).yellow(), files)


def rows_by_source_file_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return rows_by_source_file(
        spark, {"yellow": lake.yellow(), "green": lake.green()},
        ["yellow_tripdata_2020%", "green_tripdata_2020%", "yellow_tripdata_2019-03%"])


def pickup_month_mismatch_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return pickup_month_mismatch({
        "yellow": (lake.yellow(), "tpep_pickup_datetime"),
        "green": (lake.green(), "lpep_pickup_datetime"),
        "fhv": (lake.fhv(), "pickup_datetime"),
        "hvfhv": (lake.hvfhv(), "pickup_datetime"),
    })


def trips_with_zone_names_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return trips_with_zone_names(lake.yellow(), lake.zones())


def licence_trip_times_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return licence_trip_times(Lake(spark, lake_dir).hvfhv())


def licence_monthly_trips_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return licence_monthly_trips(Lake(spark, lake_dir).hvfhv())


def base_id_codes_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return base_id_codes(Lake(spark, lake_dir).hvfhv())
