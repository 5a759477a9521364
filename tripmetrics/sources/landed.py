"""Readers for the landed lake tables.

A lake folder holds one Parquet table per name (``yellow_trips.parquet``,
``zones.parquet`` ...).  Readers return lazy DataFrames, so Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.session import pin_utc
from tripmetrics.sources.schemas import RAW_BY_SERVICE, with_filename

TRIP_TABLES = {
    "yellow": "yellow_trips",
    "green": "green_trips",
    "fhv": "fhv_trips",
    "hvfhv": "hvfhv_trips",
}


class Lake:
    """The landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        pin_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def trips(self, service: str) -> DataFrame:
        return self.table(TRIP_TABLES[service])

    def trips_declared(self, service: str) -> DataFrame:
        """A trip table read against the service's declared raw schema (plus
        ``filename``), so a file whose types drifted fails the read instead
        of landing with new types."""
        schema = with_filename(RAW_BY_SERVICE[service])
        return self.spark.read.schema(schema).parquet(self.path(TRIP_TABLES[service]))

    def yellow(self) -> DataFrame:
        return self.table("yellow_trips")

    def green(self) -> DataFrame:
        return self.table("green_trips")

    def fhv(self) -> DataFrame:
        return self.table("fhv_trips")

    def hvfhv(self) -> DataFrame:
        return self.table("hvfhv_trips")

    def zones(self) -> DataFrame:
        return self.table("zones")

    def manifest(self) -> DataFrame:
        return self.table("file_manifest")

    def messages(self) -> DataFrame:
        return self.table("topic_messages")
