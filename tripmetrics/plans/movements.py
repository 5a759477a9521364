"""How many trips are under way at once, to size fleets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.operators.ordered import running_total
from tripmetrics.plans.warehouse import Warehouse


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per service and UTC day with a pickup, the largest number of trips under way at
    one instant and the first instant of the day with it.

    A trip is under way from its pickup up to, not including, its dropoff; one that
    doesn't end after it began is left out.  Trips begun on earlier days count, so
    midnight is the first instant where these reach the peak already.

    Changes are summed up by instant first, so a day holds 86,400 rows at most for times in
    whole seconds, and only one total a day is carried along a service.
    """
    under_way = trips.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))

    def change(at, trips: int, begins_day: bool):
        return F.struct(at.alias("at"), F.lit(trips).alias("change"), F.lit(begins_day).alias("begins_day"))

    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    changes = under_way.select("service_type", F.inline(F.array(
        change(pickup, 1, False), change(dropoff, -1, False), change(F.date_trunc("day", pickup), 0, True))))
    instants = changes.groupBy("service_type", "at").agg(
        F.sum("change").alias("change"), F.bool_or("begins_day").alias("begins_day"))
    counted = running_total(instants.withColumn("day", F.to_date("at")), ["service_type"], "day", "at", "change", "trips")
    peak = F.max(F.struct("trips", (-F.unix_micros("at")).alias("earliest")))
    return (counted.groupBy("service_type", "day").agg(peak.alias("peak"), F.bool_or("begins_day").alias("has_pickup"))
            .filter("has_pickup")
            .select("service_type", "day", F.col("peak.trips").alias("peak_trips"),
                    F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start")))


def peak_trips_under_way_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Peaks of green, yellow and for-hire trips over the trip facts."""
    wh = Warehouse(spark, lake_dir)
    columns = ["service_type", "pickup_datetime", "dropoff_datetime"]
    return peak_trips_under_way(wh.fact_trips().select(columns).unionByName(wh.fact_fhv_trips().select(columns)))
