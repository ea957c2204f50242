"""Trips whose distance or fare per mile lies far outside the usual range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstat.operators.quantiles import exact_quantiles
from cabstat.schema import DO_LOCATION, DROPOFF, FARE, PICKUP, PU_LOCATION, VENDOR

DISTANCE = "trip_distance"
# A value this close to a fence, relative to it, still lies inside.
FENCE_TOLERANCE = 1e-9


def _positive(value: Column) -> Column:
    """The value if it is a positive finite number, else null."""
    return F.when((value > 0) & (value < F.lit(float("inf"))), value)


def fare_per_mile_outliers(trips: DataFrame) -> DataFrame:
    """Trips with an outlying distance or fare per mile, repeated rows repeated.

    The fences stand (Q3/Q1) cubed below the first and above the third quartile, so they
    follow the ratio of usual values and absurd distances don't move them.
    """
    distance = _positive(F.col(DISTANCE))
    measures = {"distance": distance, "fare_per_mile": _positive(_positive(F.col(FARE)) / distance)}
    quartiles = exact_quantiles(trips, measures, [25, 75])

    def outlying(measure: str) -> Column:
        if (measure, 25) not in quartiles:
            return F.lit(False)
        low, high = quartiles[measure, 25], quartiles[measure, 75]
        spread = (high / low) * (high / low) * (high / low)
        value = measures[measure]
        outside = (value < low / spread * (1 - FENCE_TOLERANCE)) | (value > high * spread * (1 + FENCE_TOLERANCE))
        return F.coalesce(outside, F.lit(False))

    return trips.select(
        VENDOR, PICKUP, DROPOFF, PU_LOCATION, DO_LOCATION, DISTANCE, FARE,
        measures["fare_per_mile"].alias("fare_per_mile"),
        outlying("distance").alias("distance_outlier"),
        outlying("fare_per_mile").alias("fare_per_mile_outlier"),
    ).where("distance_outlier OR fare_per_mile_outlier")


FARE_PER_MILE_OUTLIERS_SQL = """
WITH measured AS (
  SELECT *, CASE WHEN trip_distance > 0 AND isfinite(trip_distance) THEN trip_distance END AS d,
         CASE WHEN trip_distance > 0 AND fare_amount > 0 AND isfinite(trip_distance) AND isfinite(fare_amount)
              THEN fare_amount / trip_distance END AS f
  FROM trips),
quartiles AS (
  SELECT quantile_disc(d, 0.25) AS d1, quantile_disc(d, 0.75) AS d3,
         quantile_disc(f, 0.25) AS f1, quantile_disc(f, 0.75) AS f3 FROM measured),
judged AS (
  SELECT m.*,
    coalesce(d < d1 / pow(d3 / d1, 3) * (1 - 1e-9) OR d > d3 * pow(d3 / d1, 3) * (1 + 1e-9), false) AS distance_outlier,
    coalesce(f < f1 / pow(f3 / f1, 3) * (1 - 1e-9) OR f > f3 * pow(f3 / f1, 3) * (1 + 1e-9), false) AS fare_per_mile_outlier
  FROM measured m, quartiles)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount,
       f AS fare_per_mile, distance_outlier, fare_per_mile_outlier
FROM judged WHERE distance_outlier OR fare_per_mile_outlier
"""
