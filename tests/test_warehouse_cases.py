"""Hand-built trips for the warehouse rules that the landed tables rarely hit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmetrics.plans import facts, marts, staging
from tripmetrics.plans.data_tests import missing_landed_files
from tripmetrics.sources.schemas import GREEN_RAW, YELLOW_RAW, ZONES, with_filename


def _green(spark, rows):
    """Green rows from (vendor, pickup text, pu, do, payment, total, ehail) tuples."""
    full = []
    for vendor, pickup, pu, do, pay, total, ehail in rows:
        full.append((vendor, pickup, pickup, "N", 1, pu, do, 1, 1.0, total, 0.0, 0.5, 0.0, 0.0,
                     ehail, 0.3, total, pay, 1, None, "green_tripdata_2019-01.csv.gz"))
    return spark.createDataFrame(full, with_filename(GREEN_RAW))


def _yellow(spark, rows):
    full = []
    for vendor, pickup, pu, do, pay, total in rows:
        t = dt.datetime.fromisoformat(pickup)
        full.append((vendor, t, t + dt.timedelta(minutes=5), 1, 1.0, 1, "N", pu, do, pay,
                     total, 0.0, 0.5, 0.0, 0.0, 0.3, total, None, None,
                     "yellow_tripdata_2019-01.parquet"))
    return spark.createDataFrame(full, with_filename(YELLOW_RAW))


def _zones(spark):
    return spark.createDataFrame(
        [(1, "Alpha", "One", "Boro Zone"), (2, "Alpha", "Two", "Yellow Zone"),
         (264, "Unknown", "NA", "N/A")], ZONES)


def test_payment_codes_and_their_violations(spark):
    g = staging.stage_green(_green(spark, [
        (1, "2019-01-01 00:00:00", 1, 2, None, 10.0, None),
        (1, "2019-01-01 00:01:00", 1, 2, 9, 10.0, None),
        (1, "2019-01-01 00:02:00", 1, 2, 1, 10.0, None)]))
    got = sorted((r.payment_type, r.payment_type_description) for r in g.collect())
    assert got == [(0, "EMPTY"), (1, "Credit card"), (9, "EMPTY")]
    assert g.filter(~F.col("payment_type").isin(1, 2, 3, 4, 5, 6)).count() == 2


def test_unknown_and_missing_zones_leave_the_facts(spark):
    g = staging.stage_green(_green(spark, [
        (1, "2019-01-01 00:00:00", None, 1, 1, 10.0, None),
        (1, "2019-01-01 00:01:00", 264, 1, 1, 10.0, None),
        (1, "2019-01-01 00:02:00", 999, 1, 1, 10.0, None),
        (1, "2019-01-01 00:03:00", 1, 2, 1, 10.0, None)]))
    y = staging.stage_yellow(_yellow(spark, []))
    f = facts.trip_facts(g, y, facts.zone_dimension(_zones(spark)))
    assert [r.pickup_locationid for r in f.collect()] == [1]


def test_same_key_in_two_services_gives_two_facts(spark):
    g = staging.stage_green(_green(spark, [(1, "2019-01-01 00:00:00", 1, 2, 1, 10.0, None)]))
    y = staging.stage_yellow(_yellow(spark, [(1, "2019-01-01 00:00:00", 1, 2, 1, 10.0)]))
    f = facts.trip_facts(g, y, facts.zone_dimension(_zones(spark))).collect()
    assert sorted(r.service_type for r in f) == ["Green", "Yellow"]
    assert len({r.tripid for r in f}) == 1


def test_ehail_sums_null_for_green_and_zero_for_yellow(spark):
    g = staging.stage_green(_green(spark, [(1, "2019-01-01 00:00:00", 1, 2, 1, 10.0, None)]))
    y = staging.stage_yellow(_yellow(spark, [(2, "2019-01-01 00:00:00", 1, 2, 1, 10.0)]))
    m = marts.monthly_zone_revenue(facts.trip_facts(g, y, facts.zone_dimension(_zones(spark))))
    got = {r.service_type: r.revenue_monthly_ehail_fee for r in m.collect()}
    assert got["Green"] is None and float(got["Yellow"]) == 0.0


def test_growth_sentence_and_missing_prior_quarter(spark):
    g = staging.stage_green(_green(spark, [
        (1, "2019-01-15 00:00:00", 1, 2, 1, 200.0, None),
        (1, "2020-01-15 00:00:00", 1, 2, 1, 225.0, None),
        (1, "2020-04-15 00:00:00", 1, 2, 1, 50.0, None),
        (1, "2019-07-15 00:00:00", 1, 2, 1, 0.0, None),
        (1, "2020-07-15 00:00:00", 1, 2, 1, 5.0, None)]))
    y = staging.stage_yellow(_yellow(spark, []))
    rows = {r.quarter: r for r in marts.quarterly_revenue_growth(
        facts.trip_facts(g, y, facts.zone_dimension(_zones(spark))), 2020).collect()}
    assert rows[1].growth_statement == "2020/Q1 Green Taxi had +12.5% revenue growth compared to 2019/Q1"
    assert rows[1].revenue_growth_pct == 12.5
    assert rows[2].prev_year_revenue is None and rows[2].growth_statement is None
    assert rows[3].revenue_growth_pct is None and rows[3].growth_statement is None


def test_dimension_renames_boro_and_keeps_unknown(spark):
    got = {r.locationid: r.service_zone for r in facts.zone_dimension(_zones(spark)).collect()}
    assert got == {1: "Green Zone", 2: "Yellow Zone", 264: "N/A"}


def test_missing_files_match_names_exactly(spark):
    manifest = spark.createDataFrame(
        [("yellow_tripdata_2019-01.parquet", "yellow", 2019, 1, "parquet"),
         ("yellow_tripdata_2019-02.parquet", "yellow", 2019, 2, "parquet")],
        "file_name string, service string, year int, month int, file_format string")
    landed = spark.createDataFrame([("yellow_tripdata_2019-01.parquet",),
                                    ("YELLOW_tripdata_2019-02.parquet",)], "filename string")
    got = [r.file_name for r in missing_landed_files(manifest, {"yellow": landed}).collect()]
    assert got == ["yellow_tripdata_2019-02.parquet"]


def test_test_run_is_a_sample_of_staging(spark, sf_small):
    from tripmetrics.plans import warehouse

    full = warehouse.stage_green_trips_job(spark, sf_small)
    run = warehouse.staging_test_run_job(spark, sf_small, n=100)
    rows = run.collect()
    assert len(rows) == min(100, full.count()) and len({r.tripid for r in rows}) == len(rows)
    assert run.exceptAll(full).count() == 0


def test_whole_build_reports_the_same_test_results(spark, sf_small):
    from tripmetrics.plans import data_tests

    built = sorted(map(tuple, data_tests.warehouse_build_and_test_job(spark, sf_small).collect()))
    direct = sorted(map(tuple, data_tests.staging_data_tests_job(spark, sf_small).collect()))
    assert built == direct and len(built) == 13
