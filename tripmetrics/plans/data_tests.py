"""The declared data tests of the warehouse, and upload verification.

Thirteen tests guard staging and the revenue mart: unique and not-NULL trip
ids, zone relationships against the raw lookup (so Unknown zones pass) and
accepted payment types.  Most only warn; the mart test and the green dropoff
relationship are errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.operators.quality import CheckSpec, duplicated_values, orphan_rows, run_checks
from tripmetrics.plans import marts
from tripmetrics.plans.warehouse import Warehouse
from tripmetrics.sources.landed import Lake

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def declared_tests() -> list[CheckSpec]:
    """The thirteen declared tests, in declaration order."""
    specs = []
    for rel in ("stg_green", "stg_yellow"):
        specs += [
            CheckSpec(rel, "tripid", "unique"),
            CheckSpec(rel, "tripid", "not_null"),
            CheckSpec(rel, "pickup_locationid", "relationships"),
            CheckSpec(rel, "dropoff_locationid", "relationships",
                      "error" if rel == "stg_green" else "warn"),
            CheckSpec(rel, "payment_type", "accepted_values", values=ACCEPTED_PAYMENT_TYPES),
        ]
    specs += [CheckSpec("stg_fhv", "tripid", "unique"), CheckSpec("stg_fhv", "tripid", "not_null")]
    specs.append(CheckSpec("monthly_zone_revenue", "revenue_month", "not_null", "error"))
    return specs


def _staging(wh: Warehouse, with_fhv: bool = True) -> dict[str, DataFrame]:
    rels = {"stg_green": wh.stg_green(), "stg_yellow": wh.stg_yellow()}
    if with_fhv:
        rels["stg_fhv"] = wh.stg_fhv()
    return rels


def staging_data_tests(wh: Warehouse) -> DataFrame:
    """One row per declared test with its violation count and status."""
    rels = _staging(wh)
    rels["monthly_zone_revenue"] = marts.monthly_zone_revenue(wh.fact_trips())
    return run_checks(rels, declared_tests(), parent=wh.lake.zones())


def unique_tripid_violations(rels: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in rels.items():
        part = duplicated_values(df, "tripid").select(
            F.lit(name).alias("relation"), "tripid", "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def null_tripid_counts(rels: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in rels.items():
        part = df.agg(F.count_if(F.col("tripid").isNull()).cast("long").alias("null_tripids")) \
            .select(F.lit(name).alias("relation"), "null_tripids")
        out = part if out is None else out.unionByName(part)
    return out


def zone_relationship_violations(rels: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    out = None
    for name, df in rels.items():
        for col in ("pickup_locationid", "dropoff_locationid"):
            part = (orphan_rows(df.select(col), col, zones, "locationid")
                    .groupBy(F.col(col).cast("int").alias("locationid"))
                    .agg(F.count(F.lit(1)).alias("violations"))
                    .select(F.lit(name).alias("relation"), F.lit(col).alias("column_name"),
                            "locationid", "violations"))
            out = part if out is None else out.unionByName(part)
    return out


def payment_type_violations(rels: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in rels.items():
        part = (df.filter(F.col("payment_type").isNotNull()
                          & ~F.col("payment_type").isin(*ACCEPTED_PAYMENT_TYPES))
                .groupBy(F.col("payment_type").cast("int").alias("payment_type"))
                .agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(name).alias("relation"), "payment_type", "violations"))
        out = part if out is None else out.unionByName(part)
    return out


def missing_landed_files(manifest: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Expected monthly files with no rows in the lake (exact file names).

    Each trip table is reduced to its distinct file names first (one row per
    file, combined on the map side), so the anti join is tiny.
    """
    seen = None
    for service, df in landed.items():
        part = df.select(F.lit(service).alias("service"), F.col("filename")).distinct()
        seen = part if seen is None else seen.unionByName(part)
    cond = (manifest["service"] == seen["service"]) & (manifest["file_name"] == seen["filename"])
    return manifest.join(seen, cond, "left_anti").select("file_name", "service", "year", "month")


# ---------------------------------------------------------------------------
# Runnable jobs over a lake folder.
# ---------------------------------------------------------------------------

def check_unique_tripid_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return unique_tripid_violations(_staging(Warehouse(spark, lake_dir)))


def check_not_null_tripid_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return null_tripid_counts(_staging(Warehouse(spark, lake_dir)))


def check_zone_relationships_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    wh = Warehouse(spark, lake_dir)
    return zone_relationship_violations(_staging(wh, with_fhv=False), wh.lake.zones())


def check_payment_type_values_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return payment_type_violations(_staging(Warehouse(spark, lake_dir), with_fhv=False))


def staging_data_tests_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Results of the declared tests.  The mart needs the taxi staging too, so that is
    written once instead of deduplicated again."""
    wh = Warehouse(spark, lake_dir)
    wh.materialize("stg_green", "stg_yellow")
    return staging_data_tests(wh)


def check_landed_files_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    landed = {s: lake.trips(s) for s in ("yellow", "green", "fhv")}
    return missing_landed_files(lake.manifest(), landed)



def warehouse_build_and_test_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The whole warehouse run: seed, staging, facts and every mart in
    dependency order, each written once, then the declared data tests.

    Facts are written before the marts, so each mart reads the fact files
    instead of re-running the staging dedup shuffles.  Returns the test
    results (one row per declared test).
    """
    wh = Warehouse(spark, lake_dir)
    wh.write("taxi_zone_lookup", wh.lake.zones())
    wh.materialize("zones", "stg_green", "stg_yellow", "stg_fhv")
    wh.materialize("fact_trips", "fact_fhv_trips")
    facts, fhv = wh.fact_trips(), wh.fact_fhv_trips()
    wh.write("dm_monthly_zone_revenue", marts.monthly_zone_revenue(facts))
    wh.write("fct_quarterly_revenue", marts.quarterly_revenue_growth(facts))
    wh.write("fct_monthly_fare_p95", marts.monthly_fare_percentiles(facts))
    wh.write("fct_fhv_monthly_zone_traveltime_p90", marts.route_travel_time_p90(fhv))
    rels = _staging(wh)
    rels["monthly_zone_revenue"] = wh._cache["dm_monthly_zone_revenue"]
    results = run_checks(rels, declared_tests(), parent=wh._cache["taxi_zone_lookup"])
    return wh.write("data_test_results", results)
