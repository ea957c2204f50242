"""Parquet tables in a tables folder: ``trips``, ``zones``, ``trip_lines`` and ``trip_reports``.

Each table is one Parquet file or folder named ``<table>.parquet`` inside the folder.
The stored schema is used as is; nothing is cast on read, so Catalyst can prune the
scan to the columns a query uses and push its filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "trips"
ZONES = "zones"
TRIP_LINES = "trip_lines"
TRIP_REPORTS = "trip_reports"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIPS)


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ZONES)


def read_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_LINES)


def read_trip_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_REPORTS)
