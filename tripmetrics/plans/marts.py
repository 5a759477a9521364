"""Marts over the trip fact tables.

Every mart is one grouped aggregate (partial aggregation on the map side, so
a hot zone or month costs one partial row per task) plus, where needed, a
small window over the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.columns import (
    growth_pct, month_start, period_range, quarter_start, seconds_between, shortest_decimal,
)
from tripmetrics.operators.percentiles import attach_group_percentile, grouped_percentiles

REVENUE_MEASURES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount",
]

# Payment descriptions counted as paid trips by the fare percentile marts.
PAID_DESCRIPTIONS = ["Cash", "Credit card"]


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Per pickup zone name, pickup month and service: the eight charge sums,
    the trip count and the mean passenger count and distance.

    Zones sharing a name merge; trips with no pickup time form groups with a
    NULL month.  A sum of only NULLs is NULL (green e-hail fees).
    """
    grouped = facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    )
    return grouped.agg(
        *[F.sum(m).alias("revenue_monthly_" + ("fare" if m == "fare_amount" else m)) for m in REVENUE_MEASURES],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance"),
    )


def quarterly_revenue_growth(facts: DataFrame, year: int = 2020) -> DataFrame:
    """Revenue per service and quarter of ``year`` against the same quarter of
    the year before, with percent growth and a sentence.

    The year filter is a timestamp range, so it reaches the scan.
    """
    rows = facts.filter(period_range("pickup_datetime", f"{year - 1}-01-01", f"{year + 1}-01-01"))
    quarterly = rows.groupBy(
        "service_type",
        F.year("pickup_datetime").alias("year"),
        F.quarter("pickup_datetime").alias("quarter"),
        quarter_start("pickup_datetime").alias("quarter_start"),
    ).agg(F.sum("total_amount").alias("quarterly_revenue"))
    # One row per service, year and quarter: at most eight per service.
    w = Window.partitionBy("service_type", "quarter").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1,
                  F.lag("quarterly_revenue").over(w))
    with_prev = quarterly.withColumn("prev_year_revenue", prev).filter(F.col("year") == year)
    growth = growth_pct("quarterly_revenue", "prev_year_revenue")
    statement = F.concat(
        F.lit(f"{year}/Q"), F.col("quarter").cast("string"), F.lit(" "), F.col("service_type"),
        F.lit(" Taxi had "), F.when(growth > 0, F.lit("+")).otherwise(F.lit("")),
        shortest_decimal(growth), F.lit("% revenue growth compared to "),
        F.lit(f"{year - 1}/Q"), F.col("quarter").cast("string"),
    )
    return with_prev.select(
        "service_type", F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"), "quarter_start",
        "quarterly_revenue", "prev_year_revenue",
        growth.cast("double").alias("revenue_growth_pct"),
        F.when(growth.isNotNull(), statement).alias("growth_statement"),
    )


def best_worst_quarter(growth: DataFrame) -> DataFrame:
    """Per service, the quarter with the largest (``best``) and the smallest
    (``worst``) growth; ties go to the lowest quarter number."""
    rows = growth.filter(F.col("revenue_growth_pct").isNotNull())
    best = F.struct(F.col("revenue_growth_pct"), -F.col("quarter"))
    worst = F.struct(-F.col("revenue_growth_pct"), -F.col("quarter"))
    per_service = rows.groupBy("service_type").agg(
        F.max_by(F.struct("quarter", "revenue_growth_pct"), best).alias("best"),
        F.max_by(F.struct("quarter", "revenue_growth_pct"), worst).alias("worst"),
    )
    return per_service.select(
        "service_type",
        F.explode(F.array(
            F.struct(F.lit("best").alias("kind"), F.col("best.quarter").alias("quarter"),
                     F.col("best.revenue_growth_pct").alias("revenue_growth_pct")),
            F.struct(F.lit("worst").alias("kind"), F.col("worst.quarter").alias("quarter"),
                     F.col("worst.revenue_growth_pct").alias("revenue_growth_pct")),
        )).alias("r"),
    ).select("service_type", "r.kind", F.col("r.quarter").cast("int").alias("quarter"),
             F.col("r.revenue_growth_pct").cast("double").alias("revenue_growth_pct"))


def valid_paid_trips(facts: DataFrame) -> DataFrame:
    """Trips with a positive fare and distance, paid in cash or by card."""
    return facts.filter(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin(*PAID_DESCRIPTIONS))


def monthly_fare_percentiles(facts: DataFrame, year: int = 2020, month: int = 4) -> DataFrame:
    """Exact fare p97, p95 and p90 per service for one month of valid paid trips."""
    end_year, end_month = (year + 1, 1) if month == 12 else (year, month + 1)
    rows = valid_paid_trips(facts).filter(period_range(
        "pickup_datetime", f"{year:04d}-{month:02d}-01", f"{end_year:04d}-{end_month:02d}-01"))
    out = grouped_percentiles(
        rows, ["service_type"], "fare_amount",
        {"fare_amount_p97": 0.97, "fare_amount_p95": 0.95, "fare_amount_p90": 0.90})
    return out.select("service_type", F.lit(year).alias("year"), F.lit(month).alias("month"),
                      "fare_amount_p97", "fare_amount_p95", "fare_amount_p90")


def fare_with_group_percentile(facts: DataFrame, p: float = 0.95) -> DataFrame:
    """Every valid paid trip with the exact fare percentile of its service and
    pickup month (a NULL pickup time forms its own group)."""
    rows = valid_paid_trips(facts).select(
        "service_type", "tripid",
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
        "fare_amount")
    return attach_group_percentile(rows, ["service_type", "year", "month"], "fare_amount",
                                   p, "fare_p95")


def route_travel_time_p90(fhv_facts: DataFrame, month: int = 11,
                          pickup_zones: Sequence[str] = (
                              "Port Alvin Airfield", "Harrowgate International Airport",
                              "Tamsin Field Airport")) -> DataFrame:
    """Exact p90 trip duration per year, month and location pair for trips
    from the named pickup zones in ``month`` of any year."""
    rows = fhv_facts.filter(
        (F.col("month") == month) & F.col("pickup_zone").isin(*pickup_zones)
        & F.col("pickup_locationid").isNotNull() & F.col("dropoff_locationid").isNotNull()
        & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
    rows = rows.withColumn("duration_s", seconds_between("pickup_datetime", "dropoff_datetime"))
    out = grouped_percentiles(
        rows, ["year", "month", "pickup_locationid", "dropoff_locationid",
               "pickup_zone", "dropoff_zone"],
        "duration_s", {"p90_trip_duration_seconds": 0.9})
    return out.withColumn("p90_trip_duration_minutes", F.col("p90_trip_duration_seconds") / 60.0)


def nth_longest_route(p90: DataFrame, n: int = 2) -> DataFrame:
    """Within each year, month and pickup zone, the routes whose p90 ranks
    ``n``-th from the longest (equal values share a rank, no gaps)."""
    w = Window.partitionBy("year", "month", "pickup_locationid").orderBy(
        F.col("p90_trip_duration_seconds").desc())
    ranked = p90.withColumn("__tm_rank", F.dense_rank().over(w))
    return ranked.filter(F.col("__tm_rank") == n).select(
        "year", "month", "pickup_locationid", "dropoff_locationid", "pickup_zone",
        "dropoff_zone", "p90_trip_duration_seconds")


def monthly_trip_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per service, pickup year and month (NULL pickup: NULL year
    and month), for reconciling against expected sizes."""
    out = None
    for _, facts in frames.items():
        part = facts.groupBy(
            "service_type",
            F.year("pickup_datetime").cast("int").alias("year"),
            F.month("pickup_datetime").cast("int").alias("month"),
        ).agg(F.count(F.lit(1)).alias("trips"))
        out = part if out is None else out.unionByName(part)
    return out


def zone_pair_demand(facts: DataFrame) -> DataFrame:
    """Demand per route: for each service, pickup month and pair of pickup
    and dropoff zone names, the trips, their summed total, the exact median
    duration in whole seconds (trips whose dropoff follows the pickup; NULL
    when none does) and the mean distance.

    One grouped aggregate; the exact median keeps a value -> count map per
    route, merged on the map side, so a busy route costs distinct durations,
    not trips.
    """
    duration = F.when(F.col("dropoff_datetime") > F.col("pickup_datetime"),
                      seconds_between("pickup_datetime", "dropoff_datetime"))
    return facts.groupBy(
        "service_type", month_start("pickup_datetime").alias("revenue_month"),
        "pickup_zone", "dropoff_zone",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.percentile(duration.cast("double"), F.lit(0.5)).alias("median_duration_seconds"),
        F.avg("trip_distance").cast("double").alias("avg_trip_distance"),
    )


def recent_trips(facts: DataFrame, as_of: str, days_back: int = 30) -> DataFrame:
    """Trips picked up at or after the start of the day ``as_of - days_back``;
    no upper bound, so later trips (and clock errors) stay."""
    start = F.to_timestamp(F.date_sub(F.to_date(F.lit(as_of)), days_back))
    return facts.filter(F.col("pickup_datetime") >= start)
