"""Rides that the trip table holds twice, with slightly different times or amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.functions.time import MICROS_PER_SECOND, epoch_micros, micros_between
from cabstat.schema import DO_LOCATION, DROPOFF, PICKUP, PU_LOCATION, TOTAL, VENDOR

SAME_ROUTE = [VENDOR, PU_LOCATION, DO_LOCATION]
MOMENT = [*SAME_ROUTE, PICKUP, DROPOFF]


def _with_company(moments: DataFrame, seconds: int) -> DataFrame:
    """Of ``moments`` (MOMENT, n), those near which others lie, with ``n_near``, how many.

    Pickups fall into bins three times as wide as the limit. Each moment is compared in its own
    bin; as another's company it also stands in the next bin if that is within the limit, as two
    in three are. Records of one moment are a single row here: many of them make no pairs.
    Both sides need the same columns and filters of ``moments``, so that it is shuffled once.
    """
    limit = seconds * MICROS_PER_SECOND
    bin_of = lambda micros: F.coalesce(F.floor(micros / (3 * limit)), F.lit(0))  # never null: no filter on one side only
    binned = moments.withColumn("_bin", bin_of(epoch_micros(PICKUP)))
    others = moments.select(
        *SAME_ROUTE, F.explode(F.sequence(bin_of(epoch_micros(PICKUP) - limit), bin_of(epoch_micros(PICKUP) + limit))).alias("_bin"),
        F.col(PICKUP).alias("_pickup"), F.col(DROPOFF).alias("_dropoff"), F.col("n").alias("_n"),
    )
    near = (F.abs(micros_between(PICKUP, "_pickup")) <= limit) & (F.abs(micros_between(DROPOFF, "_dropoff")) <= limit)
    met = binned.join(others, [*SAME_ROUTE, "_bin"]).where(near)
    itself = (F.col(PICKUP) == F.col("_pickup")) & (F.col(DROPOFF) == F.col("_dropoff"))
    company = met.withColumn("_n", F.when(itself, F.col("n") - 1).otherwise(F.col("_n"))).where("_n > 0")
    return company.groupBy(*MOMENT).agg(F.sum("_n").alias("n_near"))


def near_equal_trips(trips: DataFrame, seconds: int = 60) -> DataFrame:
    """Distinct records with another one of the same vendor and route at almost the same times.

    Both pickup and dropoff may differ by ``seconds`` at most, all other columns freely.
    ``n_near`` says how many such others a record has. Exact copies count as one record, and
    one with a null among vendor, route and times is near to none. Only records that may have
    company are compared in all their columns, which are few.
    """
    whole = trips.dropna(subset=MOMENT)
    count = F.count(F.lit(1)).alias("n")
    candidates = _with_company(whole.groupBy(*MOMENT).agg(count), seconds)
    records = whole.join(candidates, MOMENT, "left_semi").distinct()
    near = _with_company(records.groupBy(*MOMENT).agg(count), seconds)
    return records.join(near, MOMENT).select(
        VENDOR, PICKUP, DROPOFF, PU_LOCATION, DO_LOCATION, "trip_distance", TOTAL, "n_near"
    )


NEAR_EQUAL_TRIPS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM trips))
SELECT a.VendorID, a.tpep_pickup_datetime, a.tpep_dropoff_datetime, a.PULocationID, a.DOLocationID,
       any_value(a.trip_distance), any_value(a.total_amount), count(*) AS n_near
FROM r a JOIN r b ON a.VendorID = b.VendorID AND a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID AND a.id <> b.id
  AND abs(date_diff('microsecond', a.tpep_pickup_datetime, b.tpep_pickup_datetime)) <= 60000000
  AND abs(date_diff('microsecond', a.tpep_dropoff_datetime, b.tpep_dropoff_datetime)) <= 60000000
GROUP BY a.id, 1, 2, 3, 4, 5
"""
