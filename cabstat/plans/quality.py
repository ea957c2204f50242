"""Profiles and checks of the trip and zone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.operators.copies import beside_copies
from cabstat.operators.frequency import count_by, with_share
from cabstat.operators.lookup import ZoneLookup
from cabstat.schema import DO_LOCATION, DROPOFF, LOCATION_ID, PICKUP, PU_LOCATION, TOTAL, TRIP_SCHEMA, ZONE


def dataset_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip rows and columns, exact distinct pickup ids, and zone lookup rows, in one row."""
    n_zones = zones.select(F.count(F.lit(1))).scalar()
    return trips.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(trips.columns)).cast("int").alias("n_columns"),
        F.count_distinct(F.col(PU_LOCATION)).alias("n_locations"),
        n_zones.alias("n_zones"),
    )


DATASET_SUMMARY_SQL = """
SELECT count(*) AS n_rows, 20 AS n_columns, count(DISTINCT PULocationID) AS n_locations,
       (SELECT count(*) FROM zones) AS n_zones
FROM trips
"""


def trip_column_nulls(trips: DataFrame) -> DataFrame:
    """One row per trip column: its type, the row count and its null count.

    All columns are profiled in one aggregation over a single scan, then the one wide
    row is turned into one row per column. NaN is a value, not a null.
    """
    fields = trips.schema.fields
    wide = trips.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null_{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("n_rows"),
                F.col(f"_null_{i}").alias("n_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(entries))


TRIP_COLUMN_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS n_rows, count(*) - count({f.name}) AS n_null FROM trips"
    for f in TRIP_SCHEMA.fields
)


def shared_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names held by two or more lookup rows, with their ids in ascending order."""
    return (
        zones.where(F.col(ZONE).isNotNull())
        .groupBy(F.col(ZONE).alias("zone"))
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.array_sort(F.collect_set(F.col(LOCATION_ID).cast("bigint"))).alias("location_ids"),
            F.min(F.col(LOCATION_ID).cast("bigint")).alias("min_location_id"),
        )
        .where(F.col("n_ids") >= 2)
    )


SHARED_ZONE_NAMES_SQL = """
SELECT Zone AS zone, count(*) AS n_ids, list_sort(list_distinct(list(LocationID::BIGINT))) AS location_ids,
       min(LocationID)::BIGINT AS min_location_id
FROM zones WHERE Zone IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def unmatched_pickup_locations(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Pickup ids that are null or missing from the lookup, with trips and share of all trips.

    Counts per id come first; the share is taken over the counted table, which covers
    every trip, and only then are matched ids dropped.
    """
    per_id = with_share(count_by(trips, F.col(PU_LOCATION).alias("pu_location_id")))
    key = lookup.side(F.col(LOCATION_ID).alias("_known"))
    return per_id.join(key, per_id["pu_location_id"] == key["_known"], "left_anti").select(
        "pu_location_id", "n_trips", "pct"
    )


UNMATCHED_PICKUP_LOCATIONS_SQL = """
WITH c AS (
  SELECT PULocationID AS pu_location_id, count(*) AS n_trips,
         count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct
  FROM trips GROUP BY 1
)
SELECT * FROM c WHERE pu_location_id IS NULL OR pu_location_id NOT IN (SELECT LocationID FROM zones)
"""


def exact_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Trip records occurring more than once, equal in every column, with their copy count.

    Grouping by every column treats nulls as equal and NaN as equal to NaN.
    """
    copies = beside_copies(trips).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return copies.where("n_copies >= 2").select(PICKUP, DROPOFF, PU_LOCATION, DO_LOCATION, TOTAL, "n_copies")


EXACT_DUPLICATE_TRIPS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount, n_copies
FROM (SELECT *, count(*) AS n_copies FROM trips GROUP BY ALL)
WHERE n_copies >= 2
"""
