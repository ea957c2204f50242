"""Pickup-to-dropoff routes and trip labelling with zone names and boroughs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.operators.frequency import count_by, ranked_top_k
from cabstat.operators.lookup import ZoneLookup
from cabstat.schema import DO_LOCATION, PU_LOCATION


def od_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips per ordered (pickup id, dropoff id) pair; nulls are values of their own."""
    return count_by(
        trips,
        F.col(PU_LOCATION).alias("pu_location_id"),
        F.col(DO_LOCATION).alias("do_location_id"),
    )


OD_PAIR_COUNTS_SQL = """
SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS n_trips
FROM trips GROUP BY 1, 2
"""


def top_od_pairs(trips: DataFrame, lookup: ZoneLookup, k: int = 5) -> DataFrame:
    """The ``k`` busiest ordered routes with both ends named (ties: pickup id, dropoff id)."""
    pairs = od_pair_counts(
        trips.where(F.col(PU_LOCATION).isNotNull() & F.col(DO_LOCATION).isNotNull())
    )
    top = ranked_top_k(
        pairs,
        [F.col("n_trips").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()],
        k,
    )
    named = lookup.attach(top, "pu_location_id", zone_as="pu_zone", missing_zone="Unknown")
    named = lookup.attach(named, "do_location_id", zone_as="do_zone", missing_zone="Unknown")
    return named.select("rank", "pu_location_id", "pu_zone", "do_location_id", "do_zone", "n_trips")


TOP_OD_PAIRS_SQL = """
WITH c AS (
  SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS n_trips
  FROM trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT (row_number() OVER (ORDER BY n_trips DESC, pu_location_id, do_location_id))::INTEGER AS rank, *
  FROM c ORDER BY n_trips DESC, pu_location_id, do_location_id LIMIT 5
)
SELECT rank, pu_location_id, if(zp.LocationID IS NULL, 'Unknown', zp.Zone) AS pu_zone,
       do_location_id, if(zd.LocationID IS NULL, 'Unknown', zd.Zone) AS do_zone, n_trips
FROM r LEFT JOIN zones zp ON r.pu_location_id = zp.LocationID
       LEFT JOIN zones zd ON r.do_location_id = zd.LocationID
"""


def borough_flow_matrix(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Trips per ordered (pickup borough, dropoff borough); null or unknown ids give null.

    Trips are first counted per (pickup id, dropoff id) pair, at most the square of the
    number of zones, and only those pairs meet the lookup.
    """
    pairs = od_pair_counts(trips)
    named = lookup.attach(pairs, "pu_location_id", borough_as="pu_borough")
    named = lookup.attach(named, "do_location_id", borough_as="do_borough")
    return named.groupBy("pu_borough", "do_borough").agg(F.sum("n_trips").alias("n_trips"))


BOROUGH_FLOW_MATRIX_SQL = """
SELECT zp.Borough AS pu_borough, zd.Borough AS do_borough, count(*) AS n_trips
FROM trips t LEFT JOIN zones zp ON t.PULocationID = zp.LocationID
             LEFT JOIN zones zd ON t.DOLocationID = zd.LocationID
GROUP BY 1, 2
"""


def trip_zone_labels(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Every trip with pickup and dropoff zone names and boroughs added.

    Unknown or null ids get the name ``'Unknown'`` and a null borough. The lookup is a
    checked-small broadcast, so each task labels its own rows with no shuffle.
    """
    columns = list(trips.columns)
    named = lookup.attach(
        trips, PU_LOCATION, zone_as="pu_zone", borough_as="pu_borough", missing_zone="Unknown"
    )
    named = lookup.attach(
        named, DO_LOCATION, zone_as="do_zone", borough_as="do_borough", missing_zone="Unknown"
    )
    return named.select(*columns, "pu_zone", "pu_borough", "do_zone", "do_borough")


TRIP_ZONE_LABELS_SQL = """
SELECT t.*, if(zp.LocationID IS NULL, 'Unknown', zp.Zone) AS pu_zone, zp.Borough AS pu_borough,
       if(zd.LocationID IS NULL, 'Unknown', zd.Zone) AS do_zone, zd.Borough AS do_borough
FROM trips t LEFT JOIN zones zp ON t.PULocationID = zp.LocationID
             LEFT JOIN zones zd ON t.DOLocationID = zd.LocationID
"""
