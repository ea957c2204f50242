"""The month's clean trip table, and a quarantine for records that can't be placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.functions.time import in_month
from cabstat.operators.copies import beside_copies
from cabstat.operators.lookup import ZoneLookup
from cabstat.schema import DO_LOCATION, DROPOFF, LOCATION_ID, PICKUP, PU_LOCATION

REPORT_MONTH = "2025-11"


def judged_trips(trips: DataFrame, lookup: ZoneLookup, month: str = REPORT_MONTH) -> DataFrame:
    """Every trip row with ``reject_reason``: why it has no place in the month, or null.

    The first reason that applies counts: ``outside_month`` (pickup not in ``month``),
    ``bad_duration`` (no dropoff, or none after the pickup) or ``unknown_zone`` (an end
    that is null or missing from the lookup). Amounts, distances and long trips are not judged.
    """
    columns = trips.columns
    for end in (PU_LOCATION, DO_LOCATION):
        known = lookup.side(F.col(LOCATION_ID).alias(f"_{end}"))
        trips = trips.join(known, F.col(end) == F.col(f"_{end}"), "left")
    reason = (
        F.when(~F.coalesce(in_month(PICKUP, month), F.lit(False)), "outside_month")
        .when(F.col(DROPOFF).isNull() | (F.col(DROPOFF) <= F.col(PICKUP)), "bad_duration")
        .when(F.col(f"_{PU_LOCATION}").isNull() | F.col(f"_{DO_LOCATION}").isNull(), "unknown_zone")
    )
    return trips.select(*columns, reason.alias("reject_reason"))


def write_clean_month(trips: DataFrame, lookup: ZoneLookup, folder: str, month: str = REPORT_MONTH) -> DataFrame:
    """Write the tables ``clean`` and ``quarantine`` in ``folder``, replacing both; return both as one.

    Rows equal in every column are one trip. Each table is written in a pass of its own, so
    only its own rows are shuffled to find the repeats.
    """
    judged = judged_trips(trips, lookup, month)
    beside_copies(judged.where("reject_reason IS NULL").drop("reject_reason")).distinct().write.mode("overwrite").parquet(f"{folder}/clean")
    beside_copies(judged.where("reject_reason IS NOT NULL")).distinct().write.mode("overwrite").parquet(f"{folder}/quarantine")
    read = trips.sparkSession.read
    return read.parquet(f"{folder}/clean").unionByName(read.parquet(f"{folder}/quarantine"), allowMissingColumns=True)


CLEAN_MONTH_TRIPS_SQL = """
SELECT DISTINCT t.*,
       CASE WHEN date_trunc('month', tpep_pickup_datetime) IS DISTINCT FROM DATE '2025-11-01' THEN 'outside_month'
            WHEN tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'bad_duration'
            WHEN PULocationID IS NULL OR DOLocationID IS NULL
              OR PULocationID NOT IN (SELECT LocationID FROM zones)
              OR DOLocationID NOT IN (SELECT LocationID FROM zones) THEN 'unknown_zone' END AS reject_reason
FROM trips t
"""
