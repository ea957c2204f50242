"""Streaming readers for landing folders of trip and trip-line Parquet files.

File streams need their schema declared up front; the declared trip schema is the
stored one, so streamed rows equal the table's rows. ``glob`` selects which files in
the folder belong to the stream, and ``max_files_per_trigger`` bounds the size of
each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabstat.schema import TRIP_LINE_SCHEMA, TRIP_SCHEMA


def _file_stream(
    spark: SparkSession,
    schema: T.StructType,
    landing_dir: str,
    glob: str,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def trip_stream(
    spark: SparkSession,
    landing_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip rows from Parquet files arriving in ``landing_dir``."""
    return _file_stream(spark, TRIP_SCHEMA, landing_dir, glob, max_files_per_trigger)


def trip_line_stream(
    spark: SparkSession,
    landing_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw trip lines from Parquet files arriving in ``landing_dir``."""
    return _file_stream(spark, TRIP_LINE_SCHEMA, landing_dir, glob, max_files_per_trigger)
