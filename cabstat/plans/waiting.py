"""How long taxis had been free in a zone when one was taken there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstat.functions.time import MICROS_PER_SECOND, epoch_micros, micros_between
from cabstat.schema import DO_LOCATION, DROPOFF, PICKUP, PU_LOCATION, VENDOR

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def idle_before_pickup(trips: DataFrame, minutes_per_block: int = 10) -> DataFrame:
    """Every trip's pickup with the last dropoff in its zone until then, and the minutes between.

    Dropoffs at the very moment of the pickup count; those of trips without a positive
    duration don't. Both are null where no taxi became free before, or the zone is unknown.

    Pickups and dropoffs of a zone are put in one order within blocks of time. What was last
    seen in earlier blocks comes from a table with one row per zone and block, so a busy
    zone is spread over many tasks.
    """
    rides = F.struct(F.col(PU_LOCATION).alias("zone"), F.col(PICKUP).alias("at"), F.col(VENDOR).alias("vendor"), F.lit(True).alias("asks"))
    freed = F.struct(F.col(DO_LOCATION).alias("zone"), F.col(DROPOFF).alias("at"), F.col(VENDOR).alias("vendor"), F.lit(False).alias("asks"))
    frees = F.col(DO_LOCATION).isNotNull() & (F.col(DROPOFF) > F.col(PICKUP))
    events = (
        trips.select(F.explode(F.when(frees, F.array(rides, freed)).otherwise(F.array(rides))).alias("e")).select("e.*")
        .withColumn("block", F.floor(epoch_micros("at") / (minutes_per_block * MICROS_PER_MINUTE)))
        .withColumn("freed", F.when(~F.col("asks"), F.col("at")))
    )
    # A range frame takes in all events of the same moment.
    so_far = Window.partitionBy("zone", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("zone").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.where("zone is not null").groupBy("zone", "block").agg(F.max("freed").alias("freed"))
    earlier = earlier.select("zone", "block", F.max("freed").over(before).alias("carried"))
    last = F.when(F.col("zone").isNotNull(), F.coalesce("within", "carried"))
    return (
        events.withColumn("within", F.max("freed").over(so_far)).where("asks").join(earlier, ["zone", "block"], "left")
        .select(F.col("vendor").alias(VENDOR), F.col("at").alias(PICKUP), F.col("zone").alias(PU_LOCATION), last.alias("last_dropoff"))
        .withColumn("minutes_since_dropoff", micros_between("last_dropoff", PICKUP) / F.lit(float(MICROS_PER_MINUTE)))
    )


IDLE_BEFORE_PICKUP_SQL = """
SELECT t.VendorID, t.tpep_pickup_datetime, t.PULocationID, f.at AS last_dropoff,
       date_diff('microsecond', f.at, t.tpep_pickup_datetime) / 60000000.0::DOUBLE AS minutes_since_dropoff
FROM trips t ASOF LEFT JOIN (
  SELECT DISTINCT DOLocationID AS zone, tpep_dropoff_datetime AS at FROM trips
  WHERE DOLocationID IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime) f
ON t.PULocationID = f.zone AND t.tpep_pickup_datetime >= f.at
"""
