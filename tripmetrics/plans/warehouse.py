"""The warehouse build: zone seed, staging, facts and marts in dependency order.

``Warehouse`` wires the pure functions of ``staging``, ``facts`` and ``marts``
to a lake folder.  Relations are lazy until a job writes them; ``materialize``
writes the fact tables once so several marts read files instead of re-running
the dedup shuffles.

The ``*_job(spark, lake_dir)`` functions are the runnable entry points: each
reads the landed tables under ``lake_dir`` and returns its result DataFrame.
Jobs that must write a table write it under the shared folder (see
``tripmetrics.sources.workspace``) and return the table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.plans import facts as F_
from tripmetrics.plans import marts, staging
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.sinks import write_and_read
from tripmetrics.sources.workspace import run_dir

log = logging.getLogger(__name__)


class Warehouse:
    """Staging, facts and marts over one lake folder."""

    def __init__(self, spark: SparkSession, lake_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.lake = Lake(spark, lake_dir)
        self._out_dir = out_dir
        self._cache: dict[str, DataFrame] = {}

    @property
    def out_dir(self) -> str:
        if self._out_dir is None:
            self._out_dir = run_dir(self.spark, "warehouse")
        return self._out_dir

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def zones(self) -> DataFrame:
        return self._memo("zones", lambda: F_.zone_dimension(self.lake.zones()))

    def stg_green(self) -> DataFrame:
        return self._memo("stg_green", lambda: staging.stage_green(self.lake.green()))

    def stg_yellow(self) -> DataFrame:
        return self._memo("stg_yellow", lambda: staging.stage_yellow(self.lake.yellow()))

    def stg_fhv(self) -> DataFrame:
        return self._memo("stg_fhv", lambda: staging.stage_fhv(self.lake.fhv()))

    def fact_trips(self) -> DataFrame:
        return self._memo("fact_trips", lambda: F_.trip_facts(
            self.stg_green(), self.stg_yellow(), self.zones()))

    def fact_fhv_trips(self) -> DataFrame:
        return self._memo("fact_fhv_trips", lambda: F_.fhv_trip_facts(self.stg_fhv(), self.zones()))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` under the output folder; later reads
        of ``name`` use the files."""
        table = write_and_read(df, f"{self.out_dir}/{name}")
        self._cache[name] = table
        return table

    def materialize(self, *names: str) -> None:
        """Write the named relations (e.g. ``fact_trips``) once."""
        for name in names:
            self.write(name, getattr(self, name)())


# ---------------------------------------------------------------------------
# Runnable jobs over a lake folder.
# ---------------------------------------------------------------------------

def load_zone_dimension_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the typed zone lookup and the zone dimension; return the dimension."""
    wh = Warehouse(spark, lake_dir)
    lookup = wh.lake.zones().selectExpr(
        "CAST(locationid AS BIGINT) AS locationid", "borough", "zone", "service_zone")
    wh.write("taxi_zone_lookup", lookup)
    return wh.write("dim_zones", F_.zone_dimension(wh._cache["taxi_zone_lookup"]))


def stage_green_trips_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Green staging relation (lazy view over the raw table)."""
    return Warehouse(spark, lake_dir).stg_green()


def stage_yellow_trips_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Yellow staging relation (lazy view over the raw table)."""
    return Warehouse(spark, lake_dir).stg_yellow()


def stage_fhv_trips_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For-hire staging relation (lazy view over the raw table)."""
    return Warehouse(spark, lake_dir).stg_fhv()


def staging_test_run_job(spark: SparkSession, lake_dir: str, n: int = 100) -> DataFrame:
    """Green staging capped at ``n`` rows, for quick development runs."""
    return staging.stage_green(Lake(spark, lake_dir).green(), limit=n)


def build_trip_facts_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the green and yellow trip fact table; return it read back."""
    wh = Warehouse(spark, lake_dir)
    return wh.write("fact_trips", wh.fact_trips())


def build_fhv_trip_facts_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the for-hire trip fact table; return it read back."""
    wh = Warehouse(spark, lake_dir)
    return wh.write("fact_fhv_trips", wh.fact_fhv_trips())


def monthly_zone_revenue_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build staging and facts, write the monthly revenue mart, and report its
    not-null test on ``revenue_month`` (error severity)."""
    from tripmetrics.operators.quality import count_nulls

    wh = Warehouse(spark, lake_dir)
    wh.materialize("fact_trips")
    mart = wh.write("dm_monthly_zone_revenue", marts.monthly_zone_revenue(wh.fact_trips()))
    nulls = count_nulls(mart, "revenue_month")
    if nulls:
        log.error("not_null(revenue_month) on dm_monthly_zone_revenue: %d violations", nulls)
    return mart


def quarterly_revenue_growth_job(spark: SparkSession, lake_dir: str, year: int = 2020) -> DataFrame:
    """Write and return quarterly revenue growth for ``year``."""
    wh = Warehouse(spark, lake_dir)
    return wh.write("fct_quarterly_revenue", marts.quarterly_revenue_growth(wh.fact_trips(), year))


def best_worst_growth_quarter_job(spark: SparkSession, lake_dir: str, year: int = 2020) -> DataFrame:
    """Best and worst growth quarter per service for ``year``."""
    wh = Warehouse(spark, lake_dir)
    return marts.best_worst_quarter(marts.quarterly_revenue_growth(wh.fact_trips(), year))


def monthly_fare_percentiles_job(spark: SparkSession, lake_dir: str, year: int = 2020,
                                 month: int = 4) -> DataFrame:
    """Write and return the fare percentile table of one month."""
    wh = Warehouse(spark, lake_dir)
    return wh.write("fct_monthly_fare_p95",
                    marts.monthly_fare_percentiles(wh.fact_trips(), year, month))


def fare_with_group_percentile_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every valid paid trip with its service-month fare p95."""
    return marts.fare_with_group_percentile(Warehouse(spark, lake_dir).fact_trips())


def route_travel_time_p90_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write and return the for-hire p90 travel-time table."""
    wh = Warehouse(spark, lake_dir)
    return wh.write("fct_fhv_monthly_zone_traveltime_p90",
                    marts.route_travel_time_p90(wh.fact_fhv_trips()))


def nth_longest_p90_route_job(spark: SparkSession, lake_dir: str, n: int = 2) -> DataFrame:
    """The n-th longest p90 route per year, month and pickup zone."""
    wh = Warehouse(spark, lake_dir)
    return marts.nth_longest_route(marts.route_travel_time_p90(wh.fact_fhv_trips()), n)


def monthly_trip_counts_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fact rows per service, year and month, over all three services."""
    wh = Warehouse(spark, lake_dir)
    return marts.monthly_trip_counts({"trips": wh.fact_trips(), "fhv": wh.fact_fhv_trips()})


def zone_pair_demand_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips, revenue, median duration and mean distance per route and month."""
    return marts.zone_pair_demand(Warehouse(spark, lake_dir).fact_trips())


def recent_trips_slice_job(spark: SparkSession, lake_dir: str, as_of: str = "2020-12-31",
                           days_back: int = 30) -> DataFrame:
    """Trip facts picked up within ``days_back`` days before ``as_of`` (and later)."""
    return marts.recent_trips(Warehouse(spark, lake_dir).fact_trips(), as_of, days_back)
