"""Pickup and dropoff frequencies by location id and by zone name.

Trips are always counted per location id first (a partial hash aggregation, so a hot
zone is pre-counted in every task), and only the counted table, at most one row per
id, is joined to the zone lookup. Counting by name therefore pools ids that share a
name; counting by id does not, and the two answers differ where names repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstat.operators.frequency import (
    competition_ranks,
    count_by,
    ranked_top_k,
    ties_at_minimum,
    top_k_per_group,
    value_counts,
    with_share,
)
from cabstat.operators.lookup import ZoneLookup
from cabstat.schema import BOROUGH, DO_LOCATION, LOCATION_ID, PICKUP, PU_LOCATION, ZONE


def pickup_counts_by_location(trips: DataFrame) -> DataFrame:
    """Trips per pickup location id; trips without an id form one null row."""
    return count_by(trips, F.col(PU_LOCATION).alias("pu_location_id"))


PICKUP_COUNTS_BY_LOCATION_SQL = """
SELECT PULocationID AS pu_location_id, count(*) AS n_trips FROM trips GROUP BY 1
"""


def dropoff_counts_by_location(trips: DataFrame) -> DataFrame:
    """Trips per non-null dropoff location id."""
    return value_counts(trips, DO_LOCATION, "do_location_id")


DROPOFF_COUNTS_BY_LOCATION_SQL = """
SELECT DOLocationID AS do_location_id, count(*) AS n_trips
FROM trips WHERE DOLocationID IS NOT NULL GROUP BY 1
"""


def pickups_per_id(trips: DataFrame) -> DataFrame:
    """Trips per non-null pickup location id: ``pu_location_id``, ``n_trips``."""
    return value_counts(trips, PU_LOCATION, "pu_location_id")


def zone_pickup_counts(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Pickups per zone name among trips whose id is in the lookup; a null name is a group."""
    named = lookup.inner(pickups_per_id(trips), "pu_location_id", (ZONE, "zone"))
    return named.groupBy("zone").agg(F.sum("n_trips").alias("n_trips"))


ZONE_PICKUP_COUNTS_SQL = """
SELECT z.Zone AS zone, count(*) AS n_trips
FROM trips t JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1
"""


# The rarest-zone answer is written in SQL over two named session views, the form the
# monthly report has always used; counting per id before the join is done by hand
# because Catalyst does not push an aggregate below a join.
LEAST_FREQUENT_ZONE_SPARK_SQL = """
WITH pickups AS (
  SELECT PULocationID AS location_id, count(*) AS n_trips
  FROM yellow_trips
  WHERE PULocationID IS NOT NULL
  GROUP BY PULocationID
)
SELECT z.Zone AS zone, sum(p.n_trips) AS n_trips
FROM pickups p
JOIN zones z ON p.location_id = z.LocationID
GROUP BY z.Zone
ORDER BY n_trips ASC, zone ASC NULLS FIRST
LIMIT 1
"""


def least_frequent_zone(spark: SparkSession, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The zone name with the fewest pickups (ties: first name in binary order, null first).

    Registers ``trips`` and ``zones`` as the session views ``yellow_trips`` and
    ``zones`` and answers with one SQL statement over them.
    """
    trips.createOrReplaceTempView("yellow_trips")
    zones.createOrReplaceTempView("zones")
    return spark.sql(LEAST_FREQUENT_ZONE_SPARK_SQL)


LEAST_FREQUENT_ZONE_SQL = """
SELECT z.Zone AS zone, count(*) AS n_trips
FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY 1 ORDER BY n_trips, zone NULLS FIRST LIMIT 1
"""


def rarest_zones_with_ties(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Every zone name tied for the fewest pickups: the full set of rarest-zone answers."""
    return ties_at_minimum(zone_pickup_counts(trips, lookup))


RAREST_ZONES_WITH_TIES_SQL = """
WITH c AS (
  SELECT z.Zone AS zone, count(*) AS n_trips
  FROM trips t JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1
)
SELECT * FROM c WHERE n_trips = (SELECT min(n_trips) FROM c)
"""


def least_frequent_location(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """The pickup location id with the fewest trips (ties: smallest id), then its name.

    The name is ``'Not found'`` when the lookup has no row for the id.
    """
    rarest = pickups_per_id(trips).orderBy(F.col("n_trips").asc(), F.col("pu_location_id").asc()).limit(1)
    labelled = lookup.attach(rarest, "pu_location_id", zone_as="zone", missing_zone="Not found")
    return labelled.select("pu_location_id", "zone", "n_trips")


LEAST_FREQUENT_LOCATION_SQL = """
WITH c AS (
  SELECT PULocationID AS pu_location_id, count(*) AS n_trips
  FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1
), r AS (SELECT * FROM c ORDER BY n_trips, pu_location_id LIMIT 1)
SELECT pu_location_id, if(z.LocationID IS NULL, 'Not found', z.Zone) AS zone, n_trips
FROM r LEFT JOIN zones z ON r.pu_location_id = z.LocationID
"""


def _top_locations(counts: DataFrame, id_col: str, lookup: ZoneLookup, k: int) -> DataFrame:
    top = ranked_top_k(counts, [F.col("n_trips").desc(), F.col(id_col).asc()], k)
    labelled = lookup.attach(top, id_col, zone_as="zone", missing_zone="Unknown")
    return labelled.select("rank", id_col, "zone", "n_trips")


def top_pickup_zones(trips: DataFrame, lookup: ZoneLookup, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup location ids, ranked 1..k, with zone names."""
    return _top_locations(pickups_per_id(trips), "pu_location_id", lookup, k)


TOP_PICKUP_ZONES_SQL = """
WITH c AS (
  SELECT PULocationID AS pu_location_id, count(*) AS n_trips
  FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1
), r AS (
  SELECT (row_number() OVER (ORDER BY n_trips DESC, pu_location_id))::INTEGER AS rank, *
  FROM c ORDER BY n_trips DESC, pu_location_id LIMIT 5
)
SELECT rank, pu_location_id, if(z.LocationID IS NULL, 'Unknown', z.Zone) AS zone, n_trips
FROM r LEFT JOIN zones z ON r.pu_location_id = z.LocationID
"""


def top_dropoff_zones(trips: DataFrame, lookup: ZoneLookup, k: int = 5) -> DataFrame:
    """The ``k`` busiest dropoff location ids, ranked 1..k, with zone names."""
    return _top_locations(
        value_counts(trips, DO_LOCATION, "do_location_id"), "do_location_id", lookup, k
    )


TOP_DROPOFF_ZONES_SQL = """
WITH c AS (
  SELECT DOLocationID AS do_location_id, count(*) AS n_trips
  FROM trips WHERE DOLocationID IS NOT NULL GROUP BY 1
), r AS (
  SELECT (row_number() OVER (ORDER BY n_trips DESC, do_location_id))::INTEGER AS rank, *
  FROM c ORDER BY n_trips DESC, do_location_id LIMIT 5
)
SELECT rank, do_location_id, if(z.LocationID IS NULL, 'Unknown', z.Zone) AS zone, n_trips
FROM r LEFT JOIN zones z ON r.do_location_id = z.LocationID
"""


def location_rank_with_ties(trips: DataFrame) -> DataFrame:
    """Every pickup id with its count and competition ranks from the busiest and the rarest."""
    return competition_ranks(pickups_per_id(trips)).select(
        "pu_location_id", "n_trips", "rank", "rank_from_rarest"
    )


LOCATION_RANK_WITH_TIES_SQL = """
WITH c AS (
  SELECT PULocationID AS pu_location_id, count(*) AS n_trips
  FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1
)
SELECT pu_location_id, n_trips,
       (rank() OVER (ORDER BY n_trips DESC))::INTEGER AS rank,
       (rank() OVER (ORDER BY n_trips ASC))::INTEGER AS rank_from_rarest
FROM c
"""


def zone_pickup_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every lookup row with its pickup count, 0 for zones that had no pickups."""
    counts = pickups_per_id(trips)
    joined = zones.join(counts, zones[LOCATION_ID] == counts["pu_location_id"], "left")
    return joined.select(
        F.col(LOCATION_ID).cast("bigint").alias("location_id"),
        F.col(BOROUGH).alias("borough"),
        F.col(ZONE).alias("zone"),
        F.col("service_zone"),
        F.coalesce(F.col("n_trips"), F.lit(0)).cast("bigint").alias("n_trips"),
    )


ZONE_PICKUP_COVERAGE_SQL = """
SELECT z.LocationID::BIGINT AS location_id, z.Borough AS borough, z.Zone AS zone, z.service_zone,
       count(t.PULocationID) AS n_trips
FROM zones z LEFT JOIN trips t ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3, 4
"""


def borough_pickup_counts(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Pickups per borough with shares; null or unknown ids form a null borough."""
    per_id = count_by(trips, F.col(PU_LOCATION).alias("_id"))
    labelled = lookup.attach(per_id, "_id", borough_as="borough")
    return with_share(labelled.groupBy("borough").agg(F.sum("n_trips").alias("n_trips")))


BOROUGH_PICKUP_COUNTS_SQL = """
SELECT z.Borough AS borough, count(*) AS n_trips,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1
"""


def _per_borough(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    return lookup.inner(pickups_per_id(trips), "pu_location_id", (BOROUGH, "borough"), (ZONE, "zone"))


def top_zones_per_borough(trips: DataFrame, lookup: ZoneLookup, k: int = 5) -> DataFrame:
    """Within each borough, the ``k`` busiest pickup ids (ties: smallest id), ranked."""
    ranked = top_k_per_group(
        _per_borough(trips, lookup),
        ["borough"],
        [F.col("n_trips").desc(), F.col("pu_location_id").asc()],
        k,
    )
    return ranked.select("borough", "rank", "pu_location_id", "zone", "n_trips")


TOP_ZONES_PER_BOROUGH_SQL = """
WITH c AS (
  SELECT z.Borough AS borough, t.PULocationID AS pu_location_id, z.Zone AS zone, count(*) AS n_trips
  FROM trips t JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1, 2, 3
), r AS (
  SELECT *, (row_number() OVER (PARTITION BY borough ORDER BY n_trips DESC, pu_location_id))::INTEGER AS rank
  FROM c
)
SELECT borough, rank, pu_location_id, zone, n_trips FROM r WHERE rank <= 5
"""


def rarest_location_per_borough(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Within each borough, the pickup id with the fewest trips among ids with any."""
    ranked = top_k_per_group(
        _per_borough(trips, lookup),
        ["borough"],
        [F.col("n_trips").asc(), F.col("pu_location_id").asc()],
        1,
    )
    return ranked.select("borough", "pu_location_id", "zone", "n_trips")


RAREST_LOCATION_PER_BOROUGH_SQL = """
WITH c AS (
  SELECT z.Borough AS borough, t.PULocationID AS pu_location_id, z.Zone AS zone, count(*) AS n_trips
  FROM trips t JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY borough ORDER BY n_trips, pu_location_id) AS rn FROM c
)
SELECT borough, pu_location_id, zone, n_trips FROM r WHERE rn = 1
"""


def rarest_zone_per_month(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Per calendar (year, month) of pickup, the zone name with the fewest pickups.

    Ties go to the first name in binary order, null first. Counted per (month, id)
    first, then named and pooled by name, then ranked within each month.
    """
    per_id = count_by(
        trips.where(F.col(PICKUP).isNotNull() & F.col(PU_LOCATION).isNotNull()),
        F.year(PICKUP).alias("pickup_year"),
        F.month(PICKUP).alias("pickup_month"),
        F.col(PU_LOCATION).alias("_id"),
    )
    named = lookup.inner(per_id, "_id", (ZONE, "zone"))
    per_name = named.groupBy("pickup_year", "pickup_month", "zone").agg(F.sum("n_trips").alias("n_trips"))
    w = Window.partitionBy("pickup_year", "pickup_month").orderBy(
        F.col("n_trips").asc(), F.col("zone").asc_nulls_first()
    )
    return (
        per_name.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("pickup_year", "pickup_month", "zone", "n_trips")
    )


RAREST_ZONE_PER_MONTH_SQL = """
WITH c AS (
  SELECT year(t.tpep_pickup_datetime)::INTEGER AS pickup_year,
         month(t.tpep_pickup_datetime)::INTEGER AS pickup_month, z.Zone AS zone, count(*) AS n_trips
  FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
  WHERE t.tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_year, pickup_month
                               ORDER BY n_trips, zone NULLS FIRST) AS rn FROM c
)
SELECT pickup_year, pickup_month, zone, n_trips FROM r WHERE rn = 1
"""
