"""Daily summaries that answer for any range of dates without reading the trips again.

A date's summary holds its number of trips and two sketches: one of its routes, one of its
trip durations. Sketches of several dates merge into that of the range, so nothing is counted
twice: a route in use on every date is still one route.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstat.functions.time import duration_hours, month_bounds, pickup_date
from cabstat.schema import DO_LOCATION, DROPOFF, PICKUP, PU_LOCATION

SUMMARY = "n_trips bigint, n_timed bigint, routes binary, hours binary, pickup_date date"
# A standard error of 1.1 % in the number of routes, and ranks within 0.3 %.
ROUTE_SKETCH_BITS = 13
DURATION_SKETCH_SIZE = 1_000


def write_daily_summaries(trips: DataFrame, folder: str) -> str:
    """Writes a summary for each pickup date in ``trips`` and replaces those dates' earlier ones.

    Other dates' summaries are neither read nor touched. Tasks sketch their own rows first,
    so a busy date is no hot spot.
    """
    hours = duration_hours(PICKUP, DROPOFF)
    route = F.shiftleft(F.col(PU_LOCATION).cast("bigint"), 32) + F.col(DO_LOCATION)
    daily = trips.groupBy(pickup_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count(hours).alias("n_timed"),
        F.theta_sketch_agg(route, ROUTE_SKETCH_BITS).alias("routes"), F.kll_sketch_agg_double(hours, DURATION_SKETCH_SIZE).alias("hours"),
    )
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(folder)
    return folder


def read_daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(folder)


def ranges_within(spark: SparkSession, month: str) -> DataFrame:
    """(first_date, last_date) of every range of whole dates within a ``yyyy-MM`` month."""
    first, after = month_bounds(month)
    days = F.sequence(F.lit(first), F.lit(after - dt.timedelta(days=1)))
    starts = spark.range(1).select(F.explode(days).alias("first_date"))
    return starts.select("first_date", F.explode(F.sequence("first_date", F.lit(after - dt.timedelta(days=1)))).alias("last_date"))


def summarize_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Trips, distinct routes, median and 90th percentile of hours for each of ``ranges``.

    Ranges are (first_date, last_date), both included. Ranges without trips have 0 and null.
    """
    dates = ranges.withColumn("pickup_date", F.explode(F.sequence("first_date", "last_date")))
    merged = dates.join(summaries, "pickup_date", "left").groupBy("first_date", "last_date").agg(
        F.coalesce(F.sum("n_trips"), F.lit(0)).alias("n_trips"), F.sum("n_timed").alias("_timed"),
        F.theta_union_agg("routes", ROUTE_SKETCH_BITS).alias("_routes"),
        F.kll_merge_agg_double(F.when(F.col("n_timed") > 0, F.col("hours"))).alias("_hours"),
    )
    quantile = lambda q: F.when(F.col("_timed") > 0, F.kll_sketch_get_quantile_double("_hours", F.lit(q)))
    return merged.select(
        "first_date", "last_date", "n_trips", F.coalesce(F.theta_sketch_estimate("_routes"), F.lit(0)).cast("double").alias("n_routes_est"),
        quantile(0.5).alias("median_hours"), quantile(0.9).alias("p90_hours"),
    )
