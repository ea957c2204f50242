"""Trip counts that can be published without showing rides that few others share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.functions.time import MICROS_PER_HOUR, start_of
from cabstat.operators.lookup import ZoneLookup
from cabstat.schema import DO_LOCATION, PICKUP, PU_LOCATION


def publishable_trip_counts(trips: DataFrame, lookup: ZoneLookup, min_trips: int = 10) -> DataFrame:
    """Trips per time and route, each trip at the finest of three levels with ``min_trips`` in its group.

    1: hour and zone ids; 2: hour and boroughs; 3: date and boroughs. What is too rare even
    there is withheld. Exact copies of a record are one trip. Trips without an id begin at
    level 2; a null or unlisted id lies in the borough Unknown. Trips are shuffled once, to
    their hour and route; from there on only counts move, each to the next level or nowhere.
    """
    borough = lambda name: F.coalesce(name, F.lit("Unknown"))
    group = ["level", "period_start", "pickup_place", "dropoff_place"]
    enough = F.col("n_trips") >= min_trips

    by_route = ["period_start", PU_LOCATION, DO_LOCATION]
    timed = trips.withColumn("period_start", start_of(PICKUP, MICROS_PER_HOUR)).repartition(*by_route)
    hourly = timed.distinct().groupBy(*by_route).agg(F.count(F.lit(1)).alias("n_trips"))
    fine = enough & F.col(PU_LOCATION).isNotNull() & F.col(DO_LOCATION).isNotNull()
    # Only ids of groups that need a borough are looked up.
    ids = hourly.select(
        F.when(fine, 1).otherwise(2).alias("level"), "period_start", "n_trips",
        *[F.when(fine, F.col(end).cast("string")).alias(f"_{end}") for end in (PU_LOCATION, DO_LOCATION)],
        *[F.when(~fine, F.col(end)).alias(end) for end in (PU_LOCATION, DO_LOCATION)],
    )
    named = lookup.attach(lookup.attach(ids, PU_LOCATION, borough_as="_from"), DO_LOCATION, borough_as="_to")
    placed = named.select(
        "level", "period_start", F.coalesce(f"_{PU_LOCATION}", borough("_from")).alias("pickup_place"),
        F.coalesce(f"_{DO_LOCATION}", borough("_to")).alias("dropoff_place"), "n_trips",
    )
    by_hour = placed.groupBy(*group).agg(F.sum("n_trips").alias("n_trips"))
    by_date = by_hour.select(
        F.when(enough, F.col("level")).otherwise(3).alias("level"),
        F.when(enough, F.col("period_start")).otherwise(F.to_date("period_start").cast("timestamp_ntz")).alias("period_start"),
        "pickup_place", "dropoff_place", "n_trips",
    )
    return by_date.groupBy(*group).agg(F.sum("n_trips").alias("n_trips")).where(enough)


PUBLISHABLE_TRIP_COUNTS_SQL = """
WITH t AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS h, PULocationID AS p, DOLocationID AS q, coalesce(a.Borough, 'Unknown') AS pb, coalesce(b.Borough, 'Unknown') AS qb
  FROM (SELECT DISTINCT * FROM trips) LEFT JOIN zones a ON PULocationID = a.LocationID LEFT JOIN zones b ON DOLocationID = b.LocationID),
one AS (SELECT *, p IS NOT NULL AND q IS NOT NULL AND count(*) OVER (PARTITION BY h, p, q) >= 10 AS done FROM t),
two AS (SELECT *, count(*) OVER (PARTITION BY h, pb, qb) >= 10 AS done2 FROM one WHERE NOT done)
SELECT 1 AS level, h AS period_start, p::VARCHAR AS pickup_place, q::VARCHAR AS dropoff_place, count(*) AS n_trips FROM one WHERE done GROUP BY ALL
UNION ALL SELECT 2, h, pb, qb, count(*) FROM two WHERE done2 GROUP BY ALL
UNION ALL SELECT 3, date_trunc('day', h)::TIMESTAMP, pb, qb, count(*) FROM two WHERE NOT done2 GROUP BY ALL HAVING count(*) >= 10
"""
