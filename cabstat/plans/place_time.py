"""A trip table in which filters on dates and on pickup zones both skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstat.functions.time import epoch_micros
from cabstat.schema import PICKUP, PU_LOCATION
from cabstat.sources.files import list_parquet_files

# Each of the two columns is cut into 2 ** AXIS_BITS steps that hold equally many rows.
AXIS_BITS = 5
MIN_FILES = 64
ROWS_PER_FILE = 1_000_000


def _step(value: Column, limits: list | None) -> Column:
    """How many of the limits the value has reached; 0 for null."""
    return F.coalesce(sum([(value >= limit).cast("int") for limit in limits or []], F.lit(0)), F.lit(0))


def _interleaved(a: Column, b: Column) -> Column:
    """The bits of two steps in turn: numbers close to each other are close in both."""
    bits = [F.shiftleft(F.shiftright(c, i).bitwiseAND(1), 2 * i + k) for i in range(AXIS_BITS) for k, c in enumerate((b, a))]
    return sum(bits[1:], bits[0])


def rewrite_by_place_and_time(trips: DataFrame, folder: str) -> str:
    """Writes all rows in the order of a curve through time and zones, cut into equal files.

    Replaces what ``folder`` held. A zone with a large share of all trips is a step of its
    own, and cut by time. Rows without a zone lie with the lowest ids.
    """
    shares = [i / 2**AXIS_BITS for i in range(1, 2**AXIS_BITS)]
    limits = trips.agg(
        F.percentile_approx(epoch_micros(PICKUP), shares).alias("times"), F.percentile_approx(PU_LOCATION, shares).alias("zones"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    steps = trips.withColumns({"_time": _step(epoch_micros(PICKUP), limits.times), "_zone": _step(F.col(PU_LOCATION), limits.zones)})
    curve = steps.withColumn("_curve", _interleaved(F.col("_time"), F.col("_zone"))).drop("_time", "_zone").repartitionByRange(max(MIN_FILES, limits.n // ROWS_PER_FILE), "_curve", PICKUP)
    ordered = curve.sortWithinPartitions("_curve", PICKUP).drop("_curve")
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return folder


def file_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's rows, and the first and last pickup time and zone id in it."""
    name = lambda path: F.element_at(F.split(path, "/"), -1).alias("file_name")
    spans = spark.read.parquet(folder).groupBy(name(F.col("_metadata.file_path"))).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup"),
        F.min(PU_LOCATION).alias("min_location"), F.max(PU_LOCATION).alias("max_location"),
    )
    files = list_parquet_files(spark, folder).select(name("path"))
    return files.join(spans, "file_name", "left").fillna(0, ["n_rows"])
