"""A warehouse of stored tables that monthly trip files are added to.

Tables lie side by side in one folder under their own names, for later jobs and
for SQL.  All are partitioned by service and pickup month.  Files of a month hold
trips of that month, a few of the one before and stray ones, so adding them rewrites
these months only.

Facts follow from the raw row kept for each trip key, and a later file may bring a
row that takes its place, or that has no known zones and so takes the trip out.  The
kept rows are therefore stored too: new ones compete with those of the same months.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.columns import MONEY, parse_trip_time
from tripmetrics.plans import facts, marts, staging
from tripmetrics.session import pin_utc
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.schemas import RAW_BY_SERVICE, with_filename
from tripmetrics.sources.sinks import files_kept_apart, replace_partitions, write_and_read
from tripmetrics.sources.workspace import run_dir

#: Partition columns.  Trips without a pickup time are in the month "none".
SERVICE, MONTH = "service", "pickup_month"

_STAGE = {"green": staging.stage_green, "yellow": staging.stage_yellow, "fhv": staging.stage_fhv}
_LABEL = {"green": "Green", "yellow": "Yellow"}


def _pickup(service: str) -> Column:
    """The pickup time of raw rows."""
    name = staging.TRIP_KEYS[service][1]
    return parse_trip_time(name) if service == "green" else F.col(name)


def _month(pickup: str | Column) -> Column:
    return F.coalesce(F.date_format(pickup, "yyyy-MM"), F.lit("none"))


class StoredWarehouse:
    """The stored tables under ``path``: ``dim_zones``, ``fact_trips`` (green and yellow),
    ``dim_fhv_trips`` (for-hire) and ``dm_monthly_zone_revenue``."""

    NAMES = ("dim_zones", "fact_trips", "dim_fhv_trips", "dm_monthly_zone_revenue")

    def __init__(self, spark: SparkSession, path: str):
        pin_utc(spark)
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, path: str, zones: DataFrame) -> StoredWarehouse:
        """A warehouse without trips, around the zone lookup ``zones``."""
        new = cls(spark, path)
        write_and_read(facts.zone_dimension(zones), f"{new.path}/dim_zones")
        for service in _STAGE:
            kept = spark.createDataFrame([], with_filename(RAW_BY_SERVICE[service]))
            name, derived = new._facts(service, kept)
            tables = {f"kept_{service}_rows": kept, name: derived}
            if service in _LABEL:
                tables["dm_monthly_zone_revenue"] = marts.monthly_zone_revenue(derived)
            for name, like in tables.items():
                empty = spark.createDataFrame([], like.schema)
                empty.write.mode("overwrite").parquet(f"{new.path}/{name}/{SERVICE}={service}/{MONTH}=none")
        return new

    def table(self, name: str) -> DataFrame:
        """A stored table, without the columns that only partition it."""
        return self.spark.read.parquet(f"{self.path}/{name}").drop(SERVICE, MONTH)

    def sql(self, query: str) -> DataFrame:
        """The result of a SQL text that may name the stored tables."""
        for name in self.NAMES:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def add_files(self, service: str, rows: DataFrame) -> list[str]:
        """Bring all tables up to date with the raw ``rows`` of further files of
        ``service``; return the pickup months rewritten.  Adding files again changes nothing."""
        keys = staging.TRIP_KEYS[service]
        rows = rows.select(with_filename(RAW_BY_SERVICE[service]).names).filter(F.col(keys[0]).isNotNull())
        months = [m for m, in rows.select(_month(_pickup(service))).distinct().collect()]
        before = self._months(f"kept_{service}_rows", service, months)
        kept = staging.first_rows(before.unionByName(rows), keys)
        self._replace(f"kept_{service}_rows", kept, service, _pickup(service), months)
        kept = self._months(f"kept_{service}_rows", service, months)
        name, derived = self._facts(service, kept)
        # Facts stand as the kept rows do, a file for each month or part of one.  In memory they are
        # several times as wide, so no task should have to sort them by month.
        self._replace(name, derived, service, "pickup_datetime", months, gathered=True)
        if service in _LABEL:
            revenue = marts.monthly_zone_revenue(self._months(name, service, months))
            self._replace("dm_monthly_zone_revenue", revenue, service, "revenue_month", months)
        return sorted(months)

    def _facts(self, service: str, kept: DataFrame) -> tuple[str, DataFrame]:
        """The name of the service's fact table, and its facts of kept rows."""
        staged, zones = _STAGE[service](kept, dedup=False), self.table("dim_zones")
        if service == "fhv":
            return "dim_fhv_trips", facts.fhv_trip_facts(staged, zones)
        return "fact_trips", facts.located_trips(staged.withColumn("service_type", F.lit(_LABEL[service])), zones)

    def _months(self, name: str, service: str, months: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.path}/{name}")
        return rows.filter((F.col(SERVICE) == service) & F.col(MONTH).isin(months)).drop(SERVICE, MONTH)

    def _replace(self, name: str, rows: DataFrame, service: str, pickup: str | Column, months: list[str],
                 gathered: bool = False) -> None:
        rows = rows.withColumns({SERVICE: F.lit(service), MONTH: _month(pickup)})
        if not gathered:  # Rebalancing gives a small month one file and spreads a large one over several tasks.
            rows = rows.hint("rebalance", MONTH)
        with files_kept_apart(self.spark) if gathered else nullcontext():
            replace_partitions(rows, f"{self.path}/{name}", (SERVICE, MONTH), [(service, m) for m in months])

    def monthly_totals(self) -> DataFrame:
        """Trips and revenue per service and pickup month, from the revenue mart."""
        return self.table("dm_monthly_zone_revenue").groupBy("service_type", "revenue_month").agg(
            F.sum("total_monthly_trips").alias("trips"),
            F.sum("revenue_monthly_total_amount").cast(MONEY).alias("revenue"))


def changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both states of ``monthly_totals`` side by side; trips are 0 where a state has none."""
    keys = ["service_type", "revenue_month"]
    sides = [df.select(*keys, *[F.col(c).alias(f"{c}_{when}") for c in ("trips", "revenue")])
             for df, when in ((before, "before"), (after, "after"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys)
    return both.agg(*[F.coalesce(F.max(f"trips_{w}"), F.lit(0)).cast("long").alias(f"trips_{w}") for w in ("before", "after")],
                    *[F.max(f"revenue_{w}").alias(f"revenue_{w}") for w in ("before", "after")])


#: The for-hire share of trips per borough and month.  Months in which only one side has
#: trips say nothing about shares.
FHV_SHARE = """
WITH taxi AS (
    SELECT pickup_borough, year(pickup_datetime) AS year, month(pickup_datetime) AS month, count(*) AS trips
    FROM fact_trips GROUP BY ALL
), fhv AS (
    SELECT pickup_borough, CAST(year AS INT) AS year, CAST(month AS INT) AS month, count(*) AS trips
    FROM dim_fhv_trips GROUP BY ALL
), counts AS (
    SELECT pickup_borough, year, month, trips AS taxi_trips, 0 AS fhv_trips FROM taxi
    UNION ALL SELECT pickup_borough, year, month, 0, trips FROM fhv
), totals AS (
    SELECT pickup_borough, year, month, sum(taxi_trips) AS taxi_trips, sum(fhv_trips) AS fhv_trips
    FROM counts GROUP BY ALL
)
SELECT *, CASE WHEN taxi_trips > 0 AND fhv_trips > 0
               THEN CAST(fhv_trips AS DOUBLE) / (taxi_trips + fhv_trips) END AS fhv_share
FROM totals
"""


# ---------------------------------------------------------------------------
# Runnable jobs over a lake folder.
# ---------------------------------------------------------------------------

def refresh_warehouse_month_job(spark: SparkSession, lake_dir: str, month: str = "2020-12",
                                warehouse_dir: str | None = None) -> DataFrame:
    """Store the taxi warehouse without the files of one month, add these, and return
    how trips and revenue changed per pickup month."""
    lake = Lake(spark, lake_dir)
    store = StoredWarehouse.create(spark, warehouse_dir or run_dir(spark, "warehouse"), lake.zones())
    late = F.col("filename").contains(f"_{month}.")
    for service in ("green", "yellow"):
        store.add_files(service, lake.trips(service).filter(~late))
    before = write_and_read(store.monthly_totals(), run_dir(spark, "monthly_totals"))
    for service in ("green", "yellow"):
        store.add_files(service, lake.trips(service).filter(late))
    return changed_totals(before, store.monthly_totals())


def warehouse_sql_report_job(spark: SparkSession, lake_dir: str, query: str = FHV_SHARE,
                             warehouse_dir: str | None = None) -> DataFrame:
    """The result of a SQL text over the warehouse stored in ``warehouse_dir``; without
    one, the trip files of ``lake_dir`` are stored first."""
    if warehouse_dir:
        return StoredWarehouse(spark, warehouse_dir).sql(query)
    lake = Lake(spark, lake_dir)
    store = StoredWarehouse.create(spark, run_dir(spark, "warehouse"), lake.zones())
    for service in _STAGE:
        store.add_files(service, lake.trips(service))
    return store.sql(query)
