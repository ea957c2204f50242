"""Trip durations: per-row derivations, maxima, rankings and outlier views.

Two duration definitions are kept side by side, because the monthly report and the
detailed trip view have always differed here:

* exact: microseconds from pickup to dropoff / 3.6e9, fractions of a second kept;
* whole: whole seconds between the two times, each first cut to the second, / 3600.

Both read the times as wall-clock values; nothing is cleaned, so zero, negative and
multi-day durations are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.functions.time import (
    duration_hours,
    duration_hours_whole,
    epoch_seconds,
    hour_bucket,
    duration_hours_rounded,
)
from cabstat.operators.extremes import first_per_group, first_rows
from cabstat.operators.frequency import count_by, ranked_top_k, with_share
from cabstat.schema import DO_LOCATION, DROPOFF, FARE, PICKUP, PU_LOCATION, VENDOR


def _exact_hours() -> F.Column:
    return duration_hours(PICKUP, DROPOFF)


def _whole_hours() -> F.Column:
    return duration_hours_whole(PICKUP, DROPOFF)


def trip_durations(trips: DataFrame) -> DataFrame:
    """Every trip with its exact, whole-second and day durations."""
    return trips.select(
        F.col(PICKUP).alias("pickup_ts"),
        F.col(DROPOFF).alias("dropoff_ts"),
        F.col(PU_LOCATION),
        F.col(DO_LOCATION),
        _exact_hours().alias("duration_hours"),
        _whole_hours().alias("duration_hours_whole"),
        (_exact_hours() / F.lit(24.0)).alias("duration_days"),
    )


TRIP_DURATIONS_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       PULocationID, DOLocationID,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE
         AS duration_hours,
       date_diff('second', date_trunc('second', tpep_pickup_datetime),
                 date_trunc('second', tpep_dropoff_datetime)) / 3600.0::DOUBLE AS duration_hours_whole,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE / 24.0::DOUBLE
         AS duration_days
FROM trips
"""


def trip_hours_rounded(trips: DataFrame) -> DataFrame:
    """Every trip with its exact duration rounded to one decimal hour, halves away from zero."""
    return trips.select(
        F.col(PICKUP).alias("pickup_ts"),
        F.col(DROPOFF).alias("dropoff_ts"),
        duration_hours_rounded(PICKUP, DROPOFF, 1).alias("duration_hours_1dp"),
    )


TRIP_HOURS_ROUNDED_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       round((date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE)
             ::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS duration_hours_1dp
FROM trips
"""


def epoch_pickup_seconds(trips: DataFrame) -> DataFrame:
    """Every pickup time with its whole seconds since the epoch (wall clock read as UTC)."""
    return trips.select(F.col(PICKUP).alias("pickup_ts"), epoch_seconds(PICKUP).alias("epoch_s"))


EPOCH_PICKUP_SECONDS_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts,
       epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT AS epoch_s
FROM trips
"""


def longest_trip_hours(trips: DataFrame) -> DataFrame:
    """The largest whole-second duration in hours; null when no trip has both times."""
    return trips.agg(F.max(_whole_hours()).alias("duration_hours"))


LONGEST_TRIP_HOURS_SQL = """
SELECT max(date_diff('second', date_trunc('second', tpep_pickup_datetime),
                     date_trunc('second', tpep_dropoff_datetime)) / 3600.0::DOUBLE) AS duration_hours
FROM trips
"""


def _timed(trips: DataFrame) -> DataFrame:
    return trips.withColumn("duration_hours", _exact_hours()).where(F.col("duration_hours").isNotNull())



def _longest_first() -> list[F.Column]:
    return [F.col("duration_hours").desc(), F.col(PICKUP).asc(), F.col(DROPOFF).asc()]


def longest_trip_detail(trips: DataFrame) -> DataFrame:
    """The single longest trip by exact duration (ties: earliest pickup, then dropoff)."""
    return first_rows(_timed(trips), _longest_first()).select(
        F.col(PICKUP).alias("pickup_ts"),
        F.col(DROPOFF).alias("dropoff_ts"),
        F.col("duration_hours"),
        (F.col("duration_hours") / F.lit(24.0)).alias("duration_days"),
    )


LONGEST_TRIP_DETAIL_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, d AS duration_hours,
       d / 24.0::DOUBLE AS duration_days
FROM (SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE AS d
      FROM trips)
WHERE d IS NOT NULL
ORDER BY d DESC, tpep_pickup_datetime, tpep_dropoff_datetime
LIMIT 1
"""


def longest_trips_top_k(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest trips by exact duration, ranked 1..k; copies may fill several ranks."""
    # Location ids break the remaining ties only to make the ranking repeatable.
    order = [*_longest_first(), F.col(PU_LOCATION).asc(), F.col(DO_LOCATION).asc()]
    ranked = ranked_top_k(_timed(trips), order, k)
    return ranked.select(
        "rank",
        F.col(PICKUP).alias("pickup_ts"),
        F.col(DROPOFF).alias("dropoff_ts"),
        PU_LOCATION,
        DO_LOCATION,
        "duration_hours",
        (F.col("duration_hours") / F.lit(24.0)).alias("duration_days"),
    )


LONGEST_TRIPS_TOP_K_SQL = """
SELECT (row_number() OVER (ORDER BY d DESC, tpep_pickup_datetime, tpep_dropoff_datetime,
                           PULocationID NULLS FIRST, DOLocationID NULLS FIRST))::INTEGER AS rank,
       tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, PULocationID, DOLocationID,
       d AS duration_hours, d / 24.0::DOUBLE AS duration_days
FROM (SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE AS d
      FROM trips)
WHERE d IS NOT NULL
ORDER BY d DESC, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID NULLS FIRST, DOLocationID NULLS FIRST
LIMIT 5
"""


def longest_trip_per_pickup_location(trips: DataFrame) -> DataFrame:
    """Per pickup location, its longest trip by exact duration (ties: earliest pickup, dropoff).

    A per-group minimum of ``(-duration, pickup, dropoff)`` with a partial step in every
    task, so a pickup zone holding a large share of all trips never lands in one task.
    """
    timed = _timed(trips).where(F.col(PU_LOCATION).isNotNull())
    best = first_per_group(
        timed.select(
            F.col(PU_LOCATION).alias("pu_location_id"),
            F.col(PICKUP).alias("pickup_ts"),
            F.col(DROPOFF).alias("dropoff_ts"),
            "duration_hours",
        ),
        ["pu_location_id"],
        [-F.col("duration_hours"), F.col("pickup_ts"), F.col("dropoff_ts")],
        ["pickup_ts", "dropoff_ts", "duration_hours"],
    )
    return best


LONGEST_TRIP_PER_PICKUP_LOCATION_SQL = """
WITH t AS (
  SELECT PULocationID AS pu_location_id, tpep_pickup_datetime AS pickup_ts,
         tpep_dropoff_datetime AS dropoff_ts,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE AS duration_hours
  FROM trips
), r AS (
  SELECT *, row_number() OVER (PARTITION BY pu_location_id
                               ORDER BY duration_hours DESC, pickup_ts, dropoff_ts) AS rn
  FROM t WHERE pu_location_id IS NOT NULL AND duration_hours IS NOT NULL
)
SELECT pu_location_id, pickup_ts, dropoff_ts, duration_hours FROM r WHERE rn = 1
"""


def negative_duration_trips(trips: DataFrame) -> DataFrame:
    """Trips whose dropoff is strictly earlier than their pickup, with the negative duration."""
    return trips.where(F.col(DROPOFF) < F.col(PICKUP)).select(
        F.col(VENDOR),
        F.col(PICKUP).alias("pickup_ts"),
        F.col(DROPOFF).alias("dropoff_ts"),
        F.col(PU_LOCATION),
        F.col(DO_LOCATION),
        _exact_hours().alias("duration_hours"),
    )


NEGATIVE_DURATION_TRIPS_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       PULocationID, DOLocationID,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE AS duration_hours
FROM trips WHERE tpep_dropoff_datetime < tpep_pickup_datetime
"""


def duration_hour_histogram(trips: DataFrame) -> DataFrame:
    """Trips per whole-hour duration bucket (rounded down); null durations form one bucket."""
    return count_by(trips, hour_bucket(_exact_hours()).alias("bucket"))


DURATION_HOUR_HISTOGRAM_SQL = """
SELECT floor(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE)::BIGINT
         AS bucket,
       count(*) AS n_trips
FROM trips GROUP BY 1
"""


def highest_fare_trip(trips: DataFrame) -> DataFrame:
    """The whole trip row with the highest fare; null and NaN fares are left out.

    Ties go to the earliest pickup, then the earliest dropoff (nulls last), then the
    smallest pickup location.
    """
    fares = trips.where(F.col(FARE).isNotNull() & ~F.isnan(F.col(FARE)))
    order = [
        F.col(FARE).desc(),
        F.col(PICKUP).asc(),
        F.col(DROPOFF).asc_nulls_last(),
        F.col(PU_LOCATION).asc_nulls_last(),
    ]
    return first_rows(fares, order)


HIGHEST_FARE_TRIP_SQL = """
SELECT * FROM trips
WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount)
ORDER BY fare_amount DESC, tpep_pickup_datetime, tpep_dropoff_datetime NULLS LAST, PULocationID NULLS LAST
LIMIT 1
"""


def vendor_trip_counts(trips: DataFrame) -> DataFrame:
    """Per meter vendor: trips, share of all trips, and longest exact duration."""
    per_vendor = trips.groupBy(F.col(VENDOR).alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.max(_exact_hours()).alias("max_duration_hours")
    )
    return with_share(per_vendor, of=trips).select("vendor_id", "n_trips", "pct", "max_duration_hours")


VENDOR_TRIP_COUNTS_SQL = """
SELECT VendorID AS vendor_id, count(*) AS n_trips,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct,
       max(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE)
         AS max_duration_hours
FROM trips GROUP BY 1
"""
