"""Adding files to a stored warehouse gives the tables of a fresh build."""

from __future__ import annotations

import pytest

from tests.test_warehouse_cases import _green, _zones
from tripmetrics.plans import stored, warehouse
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.sinks import files_kept_apart, replace_partitions


def _same(left, right):
    rounded = [f"round({c}, 6)" if t == "double" else c for c, t in right.dtypes]
    left, right = left.selectExpr(rounded), right.selectExpr(rounded)
    assert left.exceptAll(right).count() == right.exceptAll(left).count() == 0


@pytest.fixture()
def store(spark, scratch):
    return stored.StoredWarehouse.create(spark, scratch, _zones(spark))


def _trips(store):
    return {r.pickup_datetime and str(r.pickup_datetime): float(r.total_amount) for r in store.table("fact_trips").collect()}


def test_later_rows_replace_and_remove_facts(spark, store):
    first = [(1, "2019-01-31 23:00:00", 1, 2, 1, 10.0, None), (1, "2019-02-01 01:00:00", 1, 2, 1, 20.0, None),
             (1, "not a time", 1, 2, 1, 30.0, None), (2, "2019-01-05 00:00:00", 2, 1, 1, 40.0, None)]
    assert store.add_files("green", _green(spark, first)) == ["2019-01", "2019-02", "none"]
    assert _trips(store) == {"2019-01-31 23:00:00": 10.0, "2019-02-01 01:00:00": 20.0, None: 30.0, "2019-01-05 00:00:00": 40.0}
    # Zones come before amounts in the order that decides which row of a key is kept.
    later = [(1, "2019-02-01 01:00:00", 0, 2, 1, 1.0, None), (2, "2019-01-05 00:00:00", 1, 1, 1, 44.0, None)]
    for _ in range(2):
        store.add_files("green", _green(spark, later))
        assert _trips(store) == {"2019-01-31 23:00:00": 10.0, None: 30.0, "2019-01-05 00:00:00": 44.0}
        months = {str(r.revenue_month)[:7]: (r.trips, float(r.revenue)) for r in store.monthly_totals().collect()}
        assert months == {"2019-01": (2, 54.0), "None": (1, 30.0)}


def test_sql_finds_tables_by_name(spark, store):
    store.add_files("green", _green(spark, [(1, "2019-01-31 23:00:00", 1, 2, 1, 10.0, None)]))
    _same(store.sql("SELECT * FROM fact_trips"), store.table("fact_trips"))
    assert store.sql("SELECT count(*) FROM dim_fhv_trips").first()[0] == 0
    joined = store.sql("SELECT z.zone, f.trip_distance FROM fact_trips f JOIN dim_zones z ON z.locationid = f.pickup_locationid")
    assert [r.zone for r in joined.collect()] == ["One"]


@pytest.mark.parametrize("month", ["2020-12", "2019-06"])
def test_refreshed_tables_equal_a_fresh_build(spark, sf_small, scratch, month):
    changes = stored.refresh_warehouse_month_job(spark, sf_small, month, scratch).collect()
    store = stored.StoredWarehouse(spark, scratch)
    _same(store.table("fact_trips"), warehouse.build_trip_facts_job(spark, sf_small))
    _same(store.table("dm_monthly_zone_revenue"), warehouse.monthly_zone_revenue_job(spark, sf_small))
    assert sum(r.trips_after for r in changes) == store.table("fact_trips").count()
    assert any(r.trips_before < r.trips_after for r in changes)
    before = stored.StoredWarehouse(spark, scratch).table("fact_trips").count()
    green = Lake(spark, sf_small).green()
    store.add_files("green", green.filter(green.filename.contains(month)))
    assert store.table("fact_trips").count() == before
    report = stored.warehouse_sql_report_job(spark, sf_small, "SELECT count(*) FROM fact_trips", scratch)
    assert report.first()[0] == before


def test_facts_are_stored_without_a_further_shuffle(spark, store, monkeypatch, capsys):
    plans, replace = {}, stored.replace_partitions

    def noted(rows, path, *rest):
        rows.explain()
        plans[path.rsplit("/", 1)[1]] = capsys.readouterr().out
        replace(rows, path, *rest)

    monkeypatch.setattr(stored, "replace_partitions", noted)
    store.add_files("green", _green(spark, [(1, "2019-01-31 23:00:00", 1, 2, 1, 10.0, None)]))
    assert "Exchange hashpartitioning" in plans["kept_green_rows"]
    assert "Exchange hashpartitioning" not in plans["fact_trips"]
    assert len(_trips(store)) == 1


def test_revenue_is_summed_from_stored_facts(spark, store, monkeypatch):
    read, replace = {}, stored.replace_partitions

    def noted(rows, path, *rest):
        read[path.rsplit("/", 1)[1]] = rows.inputFiles()
        replace(rows, path, *rest)

    monkeypatch.setattr(stored, "replace_partitions", noted)
    store.add_files("green", _green(spark, [(1, "2019-01-31 23:00:00", 1, 2, 1, 10.0, None)]))
    assert read["dm_monthly_zone_revenue"] and all("/fact_trips/" in f for f in read["dm_monthly_zone_revenue"])
    assert [float(r.revenue) for r in store.monthly_totals().collect()] == [10.0]


def test_facts_are_stored_without_sorting_by_month(spark, store, scratch, monkeypatch):
    plans = []

    def noted(rows, path, by, values):
        if path.endswith("/fact_trips"):
            rows.limit(0).write.partitionBy(*by).option("path", f"{scratch}/like/{len(plans)}").saveAsTable("like_facts")
            rows.createOrReplaceTempView("rows_to_store")
            plans.append(spark.sql("EXPLAIN INSERT INTO like_facts SELECT * FROM rows_to_store").first()[0])
            spark.sql("DROP TABLE like_facts")
        replace_partitions(rows, path, by, values)

    monkeypatch.setattr(stored, "replace_partitions", noted)
    store.add_files("green", _green(spark, [(1, "2019-01-31 23:00:00", 1, 2, 1, 10.0, None), (1, "not a time", 1, 2, 1, 30.0, None)]))
    # A further month that also brings a row of an earlier one.
    store.add_files("green", _green(spark, [(1, "2019-02-01 01:00:00", 1, 2, 1, 20.0, None), (2, "2019-01-31 23:00:00", 1, 2, 1, 15.0, None)]))
    assert len(plans) == 2 and all("WriteFiles" in p and "Sort" not in p for p in plans)
    assert sorted(float(r.total_amount) for r in store.table("fact_trips").collect()) == [10.0, 15.0, 20.0, 30.0]


def test_files_kept_apart_lose_no_rows(spark, scratch):
    settings = ["spark.sql.files.openCostInBytes", "spark.sql.maxConcurrentOutputFileWriters"]
    before = [spark.conf.get(s, None) for s in settings]
    spark.range(0, 1000, 1, 5).selectExpr("id", "id % 7 AS part").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    with files_kept_apart(spark):
        assert rows.rdd.getNumPartitions() == 5
        replace_partitions(rows, f"{scratch}/table", ["part"], [(i,) for i in range(8)])
    assert [spark.conf.get(s, None) for s in settings] == before
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/table").collect())) == [(i, i % 7) for i in range(1000)]
