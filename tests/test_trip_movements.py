"""Trips under way, row accounts and file layouts on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripmetrics.operators.ordered import running_total
from tripmetrics.plans import accounting, landed_files, movements
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.schemas import YELLOW_RAW, ZONES, with_filename


def _t(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(f"2020-{text}")


def _peaks(spark, trips):
    rows = [("Green", _t(a), _t(b)) for a, b in trips]
    df = spark.createDataFrame(rows, "service_type string, pickup_datetime timestamp, dropoff_datetime timestamp")
    return {r.day.isoformat()[5:]: (r.peak_trips, r.peak_start.isoformat()[5:16])
            for r in movements.peak_trips_under_way(df).collect()}


def test_trip_that_ends_as_another_starts_does_not_overlap(spark):
    assert _peaks(spark, [("01-01 10:00", "01-01 11:00"), ("01-01 11:00", "01-01 12:00")]) == {"01-01": (1, "01-01T10:00")}


def test_long_trips_count_from_midnight_and_only_days_with_pickups_are_listed(spark):
    trips = [("01-01 10:00", "01-04 00:00"), ("01-01 22:00", "01-03 12:00"), ("01-03 12:00", "01-03 13:00"),
             ("01-04 05:00", "01-04 05:01"), ("01-05 09:00", "01-05 08:00"), ("01-06 09:00", None), (None, "01-07 09:00")]
    assert _peaks(spark, trips) == {"01-01": (2, "01-01T22:00"), "01-03": (2, "01-03T00:00"), "01-04": (1, "01-04T05:00")}


def test_running_total_carries_over_parts(spark):
    rows = spark.range(500).selectExpr("id % 3 AS g", "id AS at", "id DIV 40 AS part", "id % 7 - 3 AS v")
    got = {r["at"]: r.total for r in running_total(rows, ["g"], "part", "at", "v", "total").collect()}
    assert got == {i: sum(j % 7 - 3 for j in range(i % 3, i + 1, 3)) for i in range(500)}


def _yellow(vendor, pickup, total, pu=1, do=2, file="a", passengers=1):
    t = _t(pickup)
    return (vendor, t, t, passengers, 1.0, 1, "N", pu, do, 1, total, 0.0, 0.5, 0.0, 0.0, 0.3, total, None, None, file)


def test_every_row_has_one_fate(spark, scratch):
    rows = spark.createDataFrame([
        _yellow(1, "01-01 10:00", 5.0), _yellow(1, "01-01 10:00", 5.0), _yellow(1, "01-01 10:00", 5.0, file="b"),
        _yellow(1, "01-01 10:00", 6.5), _yellow(None, "01-01 10:00", 7.0), _yellow(2, "01-01 10:00", -1.0, pu=264),
        _yellow(2, "01-02 10:00", 2.0, do=None), _yellow(2, "01-03 10:00", 3.0)], with_filename(YELLOW_RAW))
    zones = spark.createDataFrame([(1, "A", "One", "x"), (2, "A", "Two", "x"), (264, "Unknown", "NA", "N/A")], ZONES)
    accounts = accounting.trip_row_accounting({"yellow": rows}, zones, f"{scratch}/accounts")
    assert {(r.filename, r.fate): (r.row_count, float(r.total_amount)) for r in accounts.collect()} == {
        ("a", "in_facts"): (2, 8.0), ("a", "copy"): (1, 5.0), ("b", "copy"): (1, 5.0), ("a", "same_key"): (1, 6.5),
        ("a", "no_key"): (1, 7.0), ("a", "unknown_zone"): (2, 1.0)}


def test_rows_that_differ_in_where_nulls_are_are_no_copies(spark, scratch):
    def trip(pickup, passengers, ratecode, tip=0.0):
        row = list(_yellow(1, pickup, 5.0, passengers=passengers))
        row[1], row[2], row[5], row[12] = _t(pickup), None, ratecode, tip
        return tuple(row)

    rows = spark.createDataFrame([trip("01-01 10:00", None, 1), trip("01-01 10:00", 1, None), trip("01-02 10:00", 1, 1, -0.0),
                                  trip("01-02 10:00", 1, 1), trip(None, 1, 1), trip(None, 1, 1), trip(None, 2, 1)], with_filename(YELLOW_RAW))
    zones = spark.createDataFrame([(1, "A", "One", "x"), (2, "A", "Two", "x")], ZONES)
    accounts = accounting.trip_row_accounting({"yellow": rows}, zones, f"{scratch}/accounts")
    assert {r.fate: r.row_count for r in accounts.collect()} == {"in_facts": 3, "copy": 2, "same_key": 2}


def test_rows_are_not_shuffled_whole_to_compare_them(spark, capsys):
    rows, zones = spark.createDataFrame([], with_filename(YELLOW_RAW)), spark.createDataFrame([], ZONES)
    accounting.row_fates(rows, zones, ["vendorid", "tpep_pickup_datetime"]).explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and "struct(" not in plan


def test_layouts_unite_without_losing_values(spark, scratch):
    layout = spark.createDataFrame([], "a int, b string, c double").schema
    parts = {"one": "SELECT 1 AS a, 'x' AS b", "two": "SELECT 2D AS A, NULL AS B, 0.5D AS c", "three": "SELECT 3L AS a, 'z' AS b"}
    for name, query in parts.items():
        spark.sql(query).selectExpr("*").withColumn("b" if name != "two" else "B", F.expr("cast(b AS string)")) \
            .coalesce(1).write.parquet(f"{scratch}/{name}")
    files = [f for name in parts for f in spark.read.parquet(f"{scratch}/{name}").inputFiles()]
    for order in (files, files[::-1]):
        table = landed_files.unify_files(spark, order, layout, f"{scratch}/table")
        assert table.schema == layout
        assert sorted(map(tuple, table.collect())) == [(1, "x", None), (2, None, 0.5), (3, "z", None)]
    spark.sql("SELECT 1.5D AS a").write.parquet(f"{scratch}/half")
    with pytest.raises(Exception, match="doesn't fit int"):
        landed_files.unify_files(spark, spark.read.parquet(f"{scratch}/half").inputFiles(), layout, f"{scratch}/bad")
    with pytest.raises(ValueError, match="extra"):
        landed_files.in_layout(spark.sql("SELECT 1 AS extra"), layout)


def test_profile_counts_nulls_and_about_the_distinct_values(spark):
    rows = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'a', 'b') AS filename", "id AS Many", "cast(NULL AS string) AS none",
        "if(id % 5 = 0, NULL, id % 4) AS few", "if(id % 2 = 0, 0D, -0D) AS zero", "if(id % 7 = 0, '', ' ') AS text")
    got = {(r.filename, r.column_name): r for r in landed_files.profile_files(rows).collect()}
    assert len(got) == 10 and {r.row_count for (f, _), r in got.items() if f == "a"} == {10_000}
    assert math.isclose(got["b", "many"].distinct_values, 20_000, rel_tol=0.1)
    assert (got["a", "none"].null_count, got["a", "none"].distinct_values) == (10_000, 0)
    assert [got["a", c].distinct_values for c in ("few", "zero", "text")] == [4, 1, 2]
    assert got["a", "few"].null_count == 2_000 and got["a", "text"].null_count == 0


def test_profile_is_close_on_the_landed_files(spark, sf_mid):
    raw = Lake(spark, sf_mid).yellow()
    exact = raw.groupBy("filename").agg(*[F.count_distinct(c).alias(c) for c in raw.columns if c != "filename"]).collect()
    exact = {(r.filename, c): v for r in exact for c, v in r.asDict().items() if c != "filename"}
    for r in landed_files.profile_files(raw).collect():
        assert abs(r.distinct_values - exact[r.filename, r.column_name]) <= max(2, 0.1 * exact[r.filename, r.column_name])
