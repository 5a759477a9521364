"""Physical plans: filters reach the scan, only needed columns are read, the
zone lookup is broadcast, and no Python runs on the warehouse path."""

from __future__ import annotations

from tripmetrics.plans import reports, warehouse
from tripmetrics.sources.landed import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(reports.trips_on_day(Lake(spark, sf_small).yellow()))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp>" in plan


def test_filters_on_green_time_texts_are_pushed_to_the_scan(spark, sf_small):
    lake = Lake(spark, sf_small)
    pushed = "GreaterThanOrEqual(lpep_pickup_datetime,2019-10-"
    for report in (reports.distance_bands(lake.green()), reports.top_pickup_zones(lake.green(), lake.zones()),
                   reports.largest_tip_zone(lake.green(), lake.zones())):
        # The formatted plan cuts no filters short.
        plan = report.sparkSession._jvm.PythonSQLUtils.explainString(report._jdf.queryExecution(), "formatted")
        assert pushed in plan


def test_single_column_report_reads_one_column(spark, sf_small):
    plan = _plan(reports.zero_fare_trips(Lake(spark, sf_small).yellow()))
    assert "ReadSchema: struct<fare_amount:double>" in plan


def test_fact_build_broadcasts_zones_and_stays_in_the_jvm(spark, sf_small):
    plan = _plan(warehouse.Warehouse(spark, sf_small).fact_trips())
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf_small):
    plan = _plan(warehouse.Warehouse(spark, sf_small).stg_yellow())
    assert "WindowGroupLimit" in plan
