"""The same questions asked through SQL over views and through DataFrames."""

from __future__ import annotations

import os

from tripmetrics.plans import reports
from tripmetrics.sources.csv import load_seed
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.sinks import view_sql


def test_sql_and_dataframe_agree_on_reports(spark, sf_mid):
    lake = Lake(spark, sf_mid)
    lake.zones().createOrReplaceTempView("zones")
    hours = view_sql(lake.yellow(), "yellow", """
        SELECT max((unix_micros(tpep_dropoff_datetime) - unix_micros(tpep_pickup_datetime))
                   / DOUBLE(3600000000)) AS longest_hours
        FROM yellow WHERE filename = 'yellow_tripdata_2019-10.parquet'""").first()[0]
    assert hours == reports.longest_trip_hours(lake.yellow()).first().longest_hours
    least = view_sql(lake.yellow(), "yellow", """
        WITH counts AS (
            SELECT pulocationid, count(*) AS trips FROM yellow
            WHERE filename = 'yellow_tripdata_2019-10.parquet' GROUP BY pulocationid)
        SELECT c.pulocationid, c.trips, z.zone FROM counts c
        LEFT JOIN zones z ON c.pulocationid = z.locationid
        WHERE c.trips = (SELECT min(trips) FROM counts)""")
    assert sorted(least.collect()) == sorted(reports.least_frequent_pickup_zone(
        lake.yellow(), lake.zones()).collect())


def test_seed_keeps_literal_na_text(spark, scratch):
    path = os.path.join(scratch, "lookup.csv")
    with open(path, "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n"
                "264,Unknown,NA,N/A\n265,Unknown,N/A,\n")
    rows = load_seed(spark, path, {"LocationID": "bigint"}).collect()
    assert [r.LocationID for r in rows] == [1, 264, 265]
    assert rows[1].Zone == "NA" and rows[1].service_zone == "N/A" and rows[2].service_zone is None
