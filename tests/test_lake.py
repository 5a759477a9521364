"""Lake jobs: round trips lose nothing, reruns replace, pruning shows in plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmetrics.plans import lake
from tripmetrics.sources import csv
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.schemas import GREEN_TYPED, with_filename
from tripmetrics.sources.sinks import external_table


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_replaces_only_loaded_months(spark, sf_mid, scratch):
    raw = Lake(spark, sf_mid).yellow()
    path = f"{scratch}/yellow"
    a, b = [(2019, 1)], [(2019, 2), (2020, 12)]
    lake.ingest_monthly_files(raw, a, path)
    first = _multiset(spark.read.parquet(path))
    lake.ingest_monthly_files(raw, a, path)
    assert _multiset(spark.read.parquet(path)) == first
    lake.ingest_monthly_files(raw, b, path)
    table = spark.read.parquet(path)
    assert _multiset(table.filter((F.col("year") == 2019) & (F.col("month") == 1))) == first
    expected = raw.filter(F.col("filename").isin(
        "yellow_tripdata_2019-01.parquet", "yellow_tripdata_2019-02.parquet",
        "yellow_tripdata_2020-12.parquet"))
    assert _multiset(table.drop("year", "month")) == _multiset(expected.select(*raw.columns))


def test_ingest_empties_a_month_that_lost_its_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "yellow_tripdata_2021-01.parquet"), (2, "yellow_tripdata_2021-02.parquet")],
                                 "vendorid int, filename string")
    path = f"{scratch}/yellow"
    assert lake.ingest_monthly_files(rows, None, path).count() == 2
    for left in (rows.filter("vendorid = 2"), rows.limit(0)):
        table = lake.ingest_monthly_files(left, [(2021, 1)], path)
        assert [tuple(r) for r in table.collect()] == [(2, "yellow_tripdata_2021-02.parquet", 2021, 2)]


def test_partitioned_copy_keeps_rows_and_prunes(spark, sf_mid, scratch):
    raw = Lake(spark, sf_mid).yellow()
    table = lake.write_partitioned_by_dropoff_date(raw, f"{scratch}/part")
    assert _multiset(table.drop("dropoff_date").select(*raw.columns)) == _multiset(raw)
    q = lake.vendors_in_period(table, "2020-03-01", "2020-03-15")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    import glob

    import pyarrow.parquet as pq

    files = glob.glob(f"{scratch}/part/dropoff_date=2020-03-*/*.parquet")
    assert files
    for f in files:
        vendors = [v for v in pq.read_table(f, columns=["vendorid"]).column(0).to_pylist()
                   if v is not None]
        assert vendors == sorted(vendors), f"{f} is not ordered by vendor"
    direct = (raw.filter(F.to_date("tpep_dropoff_datetime").between("2020-03-01", "2020-03-15"))
              .filter(F.col("vendorid").isNotNull()).groupBy("vendorid").count())
    assert sorted(q.collect()) == sorted(direct.collect())


def test_convert_writes_n_balanced_files(spark, sf_mid, scratch):
    raw = Lake(spark, sf_mid).yellow()
    stats = lake.convert_to_parquet_files(raw, "yellow_tripdata_2019-10.parquet", 4, f"{scratch}/c")
    assert stats["files"] == 4 and stats["mean_bytes"] > 0
    back = spark.read.parquet(f"{scratch}/c")
    assert _multiset(back) == _multiset(raw.filter(F.col("filename") == "yellow_tripdata_2019-10.parquet"))
    sizes = [r[1] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) - min(sizes) <= 1 * back.rdd.getNumPartitions() + 1


def test_external_copy_reconciles(spark, sf_mid, scratch):
    out = lake.copy_and_reconcile(spark, Lake(spark, sf_mid).path("yellow_trips"), f"{scratch}/s",
                                  "ext_test", "stored_test")
    rows = {r.metric: r for r in out.collect()}
    assert set(rows) == set(lake.RECONCILE_METRICS) and all(r.matches for r in rows.values())
    assert rows["rows"].external_value == Lake(spark, sf_mid).yellow().count()


def test_external_table_replaces_only_external_ones(spark, scratch):
    for n in (3, 5):
        spark.range(n).write.parquet(f"{scratch}/numbers{n}")
        assert external_table(spark, "numbers_in_place", f"{scratch}/numbers{n}").count() == n
    assert spark.read.parquet(f"{scratch}/numbers3").count() == 3
    spark.range(4).createOrReplaceTempView("numbers_view")
    with pytest.raises(ValueError, match="numbers_view"):
        external_table(spark, "numbers_view", f"{scratch}/numbers3")


def test_assemble_renames_back_and_replaces(spark, sf_small, scratch):
    raw = Lake(spark, sf_small).green()
    mapping = lake.foreign_names("lpep_pickup_datetime", "lpep_dropoff_datetime")
    foreign = raw.withColumnsRenamed({v: k.upper() for k, v in mapping.items()})
    halves = [foreign.filter(F.col("vendorid") == 1), foreign.filter(F.col("vendorid") != 1)]
    for _ in range(2):
        table = lake.assemble_raw_table(spark, halves, mapping, "green_assembled_test", f"{scratch}/g")
    assert table.count() == raw.filter(F.col("vendorid").isNotNull()).count()
    assert set(raw.columns) == set(table.columns)


def test_typed_csv_sets_rejects_aside(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    header = ",".join(f.name for f in with_filename(GREEN_TYPED).fields)
    # Made-up CSV rows for the test, one with a deliberately impossible time.
    good = "2,2019-10-01 10:00:00,2019-10-01 10:05:00,N,1,7,8,1,1.5,7.0,0,0.5,0,0,,0.3,7.8,1,1,,f.csv"
    empty = "2,,2019-10-01 10:05:00, N,1,7,8,,1.5,7.0,0,0.5,0,0,,0.3,7.8,,,,f.csv"
    junk = "2,2019-02-30 25:61:00,2019-10-01 10:05:00,N,1,7,8,1,1.5,7.0,0,0.5,0,0,,0.3,7.8,1,1,,f.csv"
    with open(f"{folder}/part.csv", "w") as f:
        f.write("\n".join([header, good, empty, junk]) + "\n")
    rows, rejects = csv.load_typed(spark, folder, with_filename(GREEN_TYPED), f"{scratch}/out")
    assert rows.count() == 2 and rejects.count() == 1
    assert rejects.first().raw_line == junk
    second = rows.filter(F.col("lpep_pickup_datetime").isNull()).first()
    assert second.store_and_fwd_flag == " N" and second.passenger_count is None
    inferred = csv.scan_inferred(spark, folder)
    types = dict(inferred.dtypes)
    assert types["lpep_pickup_datetime"] == "string" and types["lpep_dropoff_datetime"] == "timestamp"
    assert types["vendorid"] == "int" and types["fare_amount"] == "double"


def test_landed_files_carry_their_file_name(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    for month in (1, 2):
        table = pa.table({"vendorid": pa.array([1, 2, None], pa.int32()),
                          "fare_amount": pa.array([1.0, 2.0, 3.0])})
        pq.write_table(table, f"{scratch}/yellow_tripdata_2019-{month:02d}.parquet")
    paths = [f"{scratch}/yellow_tripdata_2019-{m:02d}.parquet" for m in (1, 2)]
    df = lake.read_landed_files(spark, paths)
    counts = {r.filename: r["count"] for r in df.groupBy("filename").count().collect()}
    assert counts == {"yellow_tripdata_2019-01.parquet": 3, "yellow_tripdata_2019-02.parquet": 3}
    landed = lake.ingest_monthly_files(df, [(2019, 2)], f"{scratch}/lake")
    assert landed.count() == 3 and {r.month for r in landed.select("month").collect()} == {2}


def test_convert_high_volume_month_into_24_files(spark, sf_mid, scratch):
    raw = Lake(spark, sf_mid).hvfhv()
    name = "fhvhv_tripdata_2020-01.csv.gz"
    stats = lake.convert_to_parquet_files(raw, name, 24, f"{scratch}/h")
    month = raw.filter(F.col("filename") == name)
    assert stats["files"] == min(24, month.count())
    assert _multiset(spark.read.parquet(f"{scratch}/h")) == _multiset(month)
