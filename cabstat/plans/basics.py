"""Single-step operations on the trip and zone tables.

Each function shows one building block of the larger analyses on the real tables: a
scan, a projection, a filter, a join, an aggregate, a ranking or a scalar conversion.
They are what the monthly report is assembled from, usable on their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstat.functions.time import (
    day_of_month,
    duration_hours,
    duration_hours_whole,
)
from cabstat.operators.extremes import first_rows
from cabstat.operators.frequency import ranked_top_k, value_counts
from cabstat.operators.lookup import ZoneLookup
from cabstat.plans.layout import MIB, evenly_stored, rewrite_trips
from cabstat.schema import DROPOFF, LOCATION_ID, PICKUP, PU_LOCATION, ZONE
from cabstat.sources.files import list_parquet_files


def _counts(trips: DataFrame) -> DataFrame:
    return value_counts(trips, PU_LOCATION, "pu_location_id")


# --- scans, views and sinks ----------------------------------------------------------


def partition_spread(trips: DataFrame, n: int = 4) -> DataFrame:
    """Round-robin ``repartition(n)``: how many partitions hold rows, and all rows kept."""
    spread = trips.repartition(n).select(F.spark_partition_id().alias("_p"))
    return spread.agg(
        F.count_distinct("_p").cast("bigint").alias("n_partitions"), F.count(F.lit(1)).alias("n_rows")
    )


PARTITION_SPREAD_SQL = "SELECT 4::BIGINT AS n_partitions, count(*) AS n_rows FROM trips"


def overwrite_round_trip(spark: SparkSession, trips: DataFrame, folder: str) -> DataFrame:
    """Write ``trips`` to ``folder`` twice with overwrite and read it back: rows appear once."""
    trips, _ = evenly_stored(trips)  # once for both writes
    rewrite_trips(trips, folder)
    rewrite_trips(trips, folder)
    return spark.read.parquet(folder)


ALL_TRIPS_SQL = "SELECT * FROM trips"


def view_round_trip(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """Name ``zones`` as the session view ``zones`` and read the view."""
    zones.createOrReplaceTempView("zones")
    return spark.table("zones")


ALL_ZONES_SQL = "SELECT * FROM zones"


ZONE_PICKUP_COUNTS_SPARK_SQL = """
SELECT z.Zone AS zone, sum(t.n) AS n_trips
FROM (SELECT PULocationID, count(*) AS n FROM yellow_trips GROUP BY PULocationID) t
JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY z.Zone
"""


def zone_counts_sql(spark: SparkSession, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone name written as SQL text over the session views."""
    trips.createOrReplaceTempView("yellow_trips")
    zones.createOrReplaceTempView("zones")
    return spark.sql(ZONE_PICKUP_COUNTS_SPARK_SQL)


# --- projections and filters -------------------------------------------------------


def pickup_projection(trips: DataFrame) -> DataFrame:
    """Two trip columns under new names."""
    return trips.select(F.col(PICKUP).alias("started_at"), F.col(PU_LOCATION).alias("pu_location_id"))


PICKUP_PROJECTION_SQL = "SELECT tpep_pickup_datetime AS started_at, PULocationID AS pu_location_id FROM trips"


def with_duration(trips: DataFrame) -> DataFrame:
    """Every trip column plus the exact duration in hours."""
    return trips.withColumn("duration_hours", duration_hours(PICKUP, DROPOFF))


WITH_DURATION_SQL = """
SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE
  AS duration_hours
FROM trips
"""


def pickups_on_day(trips: DataFrame, day: int = 15) -> DataFrame:
    """Trips that started on day ``day`` of any month."""
    return trips.where(day_of_month(PICKUP) == F.lit(day)).select(
        F.col(PICKUP).alias("pickup_ts"), F.col(PU_LOCATION).alias("pu_location_id")
    )


PICKUPS_ON_DAY_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, PULocationID AS pu_location_id
FROM trips WHERE day(tpep_pickup_datetime) = 15
"""


def pickups_on_date(trips: DataFrame, date: dt.date | str = "2025-11-15") -> DataFrame:
    """Trips that started on one calendar date, as a half-open time range.

    The range form (not a function of the column) is what Parquet row-group
    statistics and a date-partitioned layout can prune on.
    """
    start = F.lit(str(date)).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(str(date)).cast("date"), 1).cast("timestamp_ntz")
    return trips.where((F.col(PICKUP) >= start) & (F.col(PICKUP) < end)).select(
        F.col(PICKUP).alias("pickup_ts"), F.col(PU_LOCATION).alias("pu_location_id")
    )


PICKUPS_ON_DATE_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, PULocationID AS pu_location_id
FROM trips WHERE tpep_pickup_datetime::DATE = DATE '2025-11-15'
"""


def zone_by_id(zones: DataFrame, location_id: int = 1) -> DataFrame:
    """The lookup row of one location id."""
    return zones.where(F.col(LOCATION_ID) == F.lit(location_id))


ZONE_BY_ID_SQL = "SELECT * FROM zones WHERE LocationID = 1"


# --- joins -------------------------------------------------------------------------


def pickup_zone_names(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Trips with their pickup zone name; trips with null or unknown ids drop out."""
    return lookup.inner(trips, PU_LOCATION, (ZONE, "zone")).select(
        F.col(PICKUP).alias("pickup_ts"), F.col(PU_LOCATION).alias("pu_location_id"), "zone"
    )


PICKUP_ZONE_NAMES_SQL = """
SELECT t.tpep_pickup_datetime AS pickup_ts, t.PULocationID AS pu_location_id, z.Zone AS zone
FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
"""


def pickup_zone_names_or_default(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Every trip with its pickup zone name, ``'Unknown'`` when the id has no zone row."""
    named = lookup.attach(trips, PU_LOCATION, zone_as="zone", missing_zone="Unknown")
    return named.select(F.col(PICKUP).alias("pickup_ts"), F.col(PU_LOCATION).alias("pu_location_id"), "zone")


PICKUP_ZONE_NAMES_OR_DEFAULT_SQL = """
SELECT t.tpep_pickup_datetime AS pickup_ts, t.PULocationID AS pu_location_id,
       if(z.LocationID IS NULL, 'Unknown', z.Zone) AS zone
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
"""


# --- aggregates --------------------------------------------------------------------


def row_count(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count(F.lit(1)).alias("n_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM trips"


def table_shape(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(trips.columns)).alias("n_columns"))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 20 AS n_columns FROM trips"


def longest_exact_duration(trips: DataFrame) -> DataFrame:
    return trips.agg(F.max(duration_hours(PICKUP, DROPOFF)).alias("duration_hours"))


LONGEST_EXACT_DURATION_SQL = """
SELECT max(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE)
  AS duration_hours
FROM trips
"""


def pickup_id_counts(trips: DataFrame) -> DataFrame:
    """Trips per non-null pickup id."""
    return _counts(trips)


PICKUP_ID_COUNTS_SQL = """
SELECT PULocationID AS pu_location_id, count(*) AS n_trips FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1
"""


def distinct_pickup_ids(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count_distinct(F.col(PU_LOCATION)).alias("n_locations"))


DISTINCT_PICKUP_IDS_SQL = "SELECT count(DISTINCT PULocationID) AS n_locations FROM trips"


def smallest_pickup_count(trips: DataFrame) -> DataFrame:
    return _counts(trips).agg(F.min("n_trips").alias("n_trips"))


SMALLEST_PICKUP_COUNT_SQL = """
SELECT min(n) AS n_trips FROM (SELECT count(*) AS n FROM trips WHERE PULocationID IS NOT NULL GROUP BY PULocationID)
"""


def day_share(trips: DataFrame, day: int = 15) -> DataFrame:
    n = F.count_if(day_of_month(PICKUP) == F.lit(day))
    return trips.agg(F.try_divide(n * F.lit(100.0), F.count(F.lit(1))).alias("pct"))


DAY_SHARE_SQL = """
SELECT count(*) FILTER (WHERE day(tpep_pickup_datetime) = 15) * 100.0::DOUBLE / nullif(count(*), 0) AS pct
FROM trips
"""


def mean_file_size(spark: SparkSession, trips: DataFrame, folder: str, n_files: int = 4) -> DataFrame:
    """Rewrite the trips as ``n_files`` files and average their exact sizes in MiB."""
    rewrite_trips(trips, folder, n_files)
    return list_parquet_files(spark, folder).agg((F.avg("bytes") / F.lit(float(MIB))).alias("avg_mib"))


def rows_per_partition(trips: DataFrame, n: int = 4) -> DataFrame:
    return trips.agg(F.floor(F.count(F.lit(1)) / F.lit(n)).cast("bigint").alias("rows_per_partition"))


ROWS_PER_PARTITION_SQL = "SELECT count(*) // 4 AS rows_per_partition FROM trips"


# --- rankings ----------------------------------------------------------------------


def busiest_ids_ranked(trips: DataFrame, k: int = 5) -> DataFrame:
    ranked = ranked_top_k(_counts(trips), [F.col("n_trips").desc(), F.col("pu_location_id").asc()], k)
    return ranked.select("rank", "pu_location_id", "n_trips")


BUSIEST_IDS_RANKED_SQL = """
SELECT (row_number() OVER (ORDER BY n_trips DESC, pu_location_id))::INTEGER AS rank, pu_location_id, n_trips
FROM (SELECT PULocationID AS pu_location_id, count(*) AS n_trips FROM trips
      WHERE PULocationID IS NOT NULL GROUP BY 1)
ORDER BY 1 LIMIT 5
"""


def rarest_ids(trips: DataFrame, k: int = 3) -> DataFrame:
    return first_rows(_counts(trips), [F.col("n_trips").asc(), F.col("pu_location_id").asc()], k)


RAREST_IDS_SQL = """
SELECT PULocationID AS pu_location_id, count(*) AS n_trips FROM trips WHERE PULocationID IS NOT NULL
GROUP BY 1 ORDER BY n_trips, pu_location_id LIMIT 3
"""


def busiest_ids(trips: DataFrame, k: int = 5) -> DataFrame:
    return first_rows(_counts(trips), [F.col("n_trips").desc(), F.col("pu_location_id").asc()], k)


BUSIEST_IDS_SQL = """
SELECT PULocationID AS pu_location_id, count(*) AS n_trips FROM trips WHERE PULocationID IS NOT NULL
GROUP BY 1 ORDER BY n_trips DESC, pu_location_id LIMIT 5
"""


def rarest_id(trips: DataFrame) -> DataFrame:
    """The pickup id with the smallest count (ties: smallest id), by one aggregate."""
    counts = _counts(trips)
    return counts.agg(
        F.min_by("pu_location_id", F.struct("n_trips", "pu_location_id")).alias("pu_location_id")
    ).where(F.col("pu_location_id").isNotNull())


RAREST_ID_SQL = """
SELECT PULocationID AS pu_location_id FROM trips WHERE PULocationID IS NOT NULL
GROUP BY 1 ORDER BY count(*), PULocationID LIMIT 1
"""


def longest_trip_row(trips: DataFrame) -> DataFrame:
    """The whole trip row with the largest exact duration, plus that duration."""
    timed = with_duration(trips).where(F.col("duration_hours").isNotNull())
    return first_rows(timed, [F.col("duration_hours").desc(), F.col(PICKUP).asc(), F.col(DROPOFF).asc()])


LONGEST_TRIP_ROW_SQL = f"""
SELECT * FROM ({WITH_DURATION_SQL}) WHERE duration_hours IS NOT NULL
ORDER BY duration_hours DESC, tpep_pickup_datetime, tpep_dropoff_datetime LIMIT 1
"""


# --- scalar conversions ------------------------------------------------------------


def pickup_days(trips: DataFrame) -> DataFrame:
    return trips.select(F.col(PICKUP).alias("pickup_ts"), day_of_month(PICKUP).alias("pickup_day"))


PICKUP_DAYS_SQL = "SELECT tpep_pickup_datetime AS pickup_ts, day(tpep_pickup_datetime)::INTEGER AS pickup_day FROM trips"


def _per_trip(trips: DataFrame, value) -> DataFrame:
    return trips.select(F.col(PICKUP).alias("pickup_ts"), F.col(DROPOFF).alias("dropoff_ts"), value)


def whole_second_hours(trips: DataFrame) -> DataFrame:
    return _per_trip(trips, duration_hours_whole(PICKUP, DROPOFF).alias("duration_hours"))


WHOLE_SECOND_HOURS_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       date_diff('second', date_trunc('second', tpep_pickup_datetime),
                 date_trunc('second', tpep_dropoff_datetime)) / 3600.0::DOUBLE AS duration_hours
FROM trips
"""


def exact_hours(trips: DataFrame) -> DataFrame:
    return _per_trip(trips, duration_hours(PICKUP, DROPOFF).alias("duration_hours"))


EXACT_HOURS_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE AS duration_hours
FROM trips
"""


def duration_days(trips: DataFrame) -> DataFrame:
    return _per_trip(trips, (duration_hours(PICKUP, DROPOFF) / F.lit(24.0)).alias("duration_days"))


DURATION_DAYS_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE / 24.0::DOUBLE
         AS duration_days
FROM trips
"""
