"""Trip counts by pickup date, day of month and month.

Dates are calendar dates of the wall-clock pickup time; a null pickup forms its own
group. Shares are 100 * group count / all trips rows, computed from the aggregated
table, so the trips are scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstat.functions.time import day_of_month, duration_hours, pickup_date
from cabstat.operators.frequency import count_by, with_share
from cabstat.operators.lookup import ZoneLookup
from cabstat.schema import DROPOFF, PICKUP, PU_LOCATION


def _share_of_all(matching: F.Column) -> list[F.Column]:
    n = F.count_if(matching)
    return [n.alias("n_trips"), F.try_divide(n * F.lit(100.0), F.count(F.lit(1))).alias("pct")]


def trips_on_day(trips: DataFrame, day: int = 15) -> DataFrame:
    """Trips whose pickup fell on day ``day`` of any month, and their share of all trips."""
    return trips.agg(*_share_of_all(day_of_month(PICKUP) == F.lit(day)))


TRIPS_ON_DAY_SQL = """
SELECT count(*) FILTER (WHERE day(tpep_pickup_datetime) = 15) AS n_trips,
       count(*) FILTER (WHERE day(tpep_pickup_datetime) = 15) * 100.0::DOUBLE / nullif(count(*), 0) AS pct
FROM trips
"""


def trips_on_date(trips: DataFrame, date: dt.date | str = "2025-11-15") -> DataFrame:
    """Trips whose pickup fell on one calendar date, and their share of all trips."""
    return trips.agg(*_share_of_all(pickup_date(PICKUP) == F.lit(str(date)).cast("date")))


TRIPS_ON_DATE_SQL = """
SELECT count(*) FILTER (WHERE tpep_pickup_datetime::DATE = DATE '2025-11-15') AS n_trips,
       count(*) FILTER (WHERE tpep_pickup_datetime::DATE = DATE '2025-11-15') * 100.0::DOUBLE
         / nullif(count(*), 0) AS pct
FROM trips
"""


def trips_per_date(trips: DataFrame) -> DataFrame:
    """Trips per calendar pickup date, stray dates included, with each date's share."""
    return with_share(count_by(trips, pickup_date(PICKUP).alias("pickup_date")))


TRIPS_PER_DATE_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n_trips,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct
FROM trips GROUP BY 1
"""


def trips_per_day_of_month(trips: DataFrame) -> DataFrame:
    """Trips per day-of-month number, pooling all months, with shares."""
    return with_share(count_by(trips, day_of_month(PICKUP).alias("day_of_month")))


TRIPS_PER_DAY_OF_MONTH_SQL = """
SELECT day(tpep_pickup_datetime)::INTEGER AS day_of_month, count(*) AS n_trips,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct
FROM trips GROUP BY 1
"""


def trips_per_month(trips: DataFrame) -> DataFrame:
    """Trips per calendar (year, month) of pickup, exposing rows outside the file's month."""
    return count_by(
        trips,
        F.year(PICKUP).alias("pickup_year"),
        F.month(PICKUP).alias("pickup_month"),
    )


TRIPS_PER_MONTH_SQL = """
SELECT year(tpep_pickup_datetime)::INTEGER AS pickup_year,
       month(tpep_pickup_datetime)::INTEGER AS pickup_month, count(*) AS n_trips
FROM trips GROUP BY 1, 2
"""


def distinct_locations_per_date(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips and the exact number of distinct pickup locations in use."""
    return trips.groupBy(pickup_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct(F.col(PU_LOCATION)).alias("n_locations"),
    )


DISTINCT_LOCATIONS_PER_DATE_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n_trips,
       count(DISTINCT PULocationID) AS n_locations
FROM trips GROUP BY 1
"""


def longest_trip_per_date(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips and the longest exact duration in hours."""
    return trips.groupBy(pickup_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.max(duration_hours(PICKUP, DROPOFF)).alias("max_duration_hours"),
    )


LONGEST_TRIP_PER_DATE_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n_trips,
       max(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE)
         AS max_duration_hours
FROM trips GROUP BY 1
"""


def daily_location_counts(trips: DataFrame) -> DataFrame:
    """Trips per (pickup date, pickup location); nulls are values of their own."""
    return count_by(
        trips,
        pickup_date(PICKUP).alias("pickup_date"),
        F.col(PU_LOCATION).alias("pu_location_id"),
    )


DAILY_LOCATION_COUNTS_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, PULocationID AS pu_location_id,
       count(*) AS n_trips
FROM trips GROUP BY 1, 2
"""


def busiest_zone_per_date(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Per pickup date, the pickup location with the most trips (ties: smallest id).

    Counts per (date, id) are aggregated first; the per-date pick then ranks a table of
    at most one row per location and date.
    """
    counts = count_by(
        trips.where(F.col(PU_LOCATION).isNotNull() & F.col(PICKUP).isNotNull()),
        pickup_date(PICKUP).alias("pickup_date"),
        F.col(PU_LOCATION).alias("pu_location_id"),
    )
    w = Window.partitionBy("pickup_date").orderBy(F.col("n_trips").desc(), F.col("pu_location_id"))
    best = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    labelled = lookup.attach(best, "pu_location_id", zone_as="zone", missing_zone="Unknown")
    return labelled.select("pickup_date", "pu_location_id", "zone", "n_trips")


BUSIEST_ZONE_PER_DATE_SQL = """
WITH c AS (
  SELECT tpep_pickup_datetime::DATE AS pickup_date, PULocationID AS pu_location_id, count(*) AS n_trips
  FROM trips WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY n_trips DESC, pu_location_id) AS r
  FROM c
)
SELECT pickup_date, pu_location_id, if(z.LocationID IS NULL, 'Unknown', z.Zone) AS zone, n_trips
FROM b LEFT JOIN zones z ON b.pu_location_id = z.LocationID WHERE r = 1
"""


def trips_on_day_by_borough(trips: DataFrame, lookup: ZoneLookup, day: int = 15) -> DataFrame:
    """Day-``day`` trips split by pickup borough; null or unknown ids form a null borough.

    Trips are counted per location id before the lookup join, so the join sees at most
    one row per id instead of one per trip.
    """
    per_id = count_by(
        trips.where(day_of_month(PICKUP) == F.lit(day)), F.col(PU_LOCATION).alias("_id")
    )
    labelled = lookup.attach(per_id, "_id", borough_as="borough")
    return labelled.groupBy("borough").agg(F.sum("n_trips").alias("n_trips"))


TRIPS_ON_DAY_BY_BOROUGH_SQL = """
SELECT z.Borough AS borough, count(*) AS n_trips
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
WHERE day(t.tpep_pickup_datetime) = 15
GROUP BY 1
"""


def trips_per_hour_of_day(trips: DataFrame) -> DataFrame:
    """Trips per hour of day (0-23) of the wall-clock pickup, pooling all days, with shares.

    The intraday profile behind the daily counts; a null pickup forms a null hour.
    """
    return with_share(count_by(trips, F.hour(PICKUP).alias("pickup_hour")))


TRIPS_PER_HOUR_OF_DAY_SQL = """
SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS n_trips,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct
FROM trips GROUP BY 1
"""
