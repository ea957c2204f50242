"""Live trip reports: daily totals that stay right while trips are corrected or withdrawn.

A folder keeps three tables. ``received`` holds every report, on shelves of neighbouring trip
ids. ``parts`` holds what each shelf adds to each date. ``totals`` holds the result, a
partition per date. New reports concern few shelves: only those are read again, and their
parts replaced. Each step can be repeated, so a run that broke off is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cabstat.functions.money import MONEY
from cabstat.functions.time import pickup_date
from cabstat.schema import PICKUP, TOTAL

TRIP, REVISION, RECEIVED, WITHDRAWN = "trip_id", "revision", "received_at", "withdrawn"
TRIPS_PER_SHELF = 1_000_000
_TOTALS = f"n_trips bigint, revenue {MONEY}, pickup_date date"


def _latest(*columns: str) -> Column:
    """The columns of the report with the highest revision, of several the one received last."""
    return F.max_by(F.struct(*columns), F.struct(REVISION, RECEIVED))


def standing_trips(reports: DataFrame, *columns: str) -> DataFrame:
    """Each reported trip as it stands, with ``columns`` of its latest report; withdrawn ones are left out."""
    return reports.groupBy(TRIP).agg(_latest(WITHDRAWN, *columns).alias("_now")).where("not _now.withdrawn").select(TRIP, *[f"_now.{c}" for c in columns])


def _overwrite(table: DataFrame, path: str, *keys: str) -> None:
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def read_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(pickup_date, n_trips, revenue) for each date that any report named."""
    try:
        totals = spark.read.schema(_TOTALS).parquet(f"{folder}/totals")
    except AnalysisException:  # nothing received yet
        totals = spark.createDataFrame([], _TOTALS)
    return totals.select("pickup_date", "n_trips", "revenue")


def apply_reports(reports: DataFrame, folder: str, trips_per_shelf: int = TRIPS_PER_SHELF) -> None:
    """Brings the totals in ``folder`` up to date with a delivery, or several, of reports.

    Only dates whose totals change are written. Repeated deliveries change nothing, and
    neither does an old revision that arrives after a newer one.
    """
    spark = reports.sparkSession
    shelf = F.floor(F.col(TRIP) / trips_per_shelf).alias("shelf")
    new = reports.select(TRIP, REVISION, RECEIVED, WITHDRAWN, pickup_date(PICKUP).alias("pickup_date"), F.col(TOTAL).try_cast(MONEY).alias("amount"), shelf)
    shelves = [r.shelf for r in new.select("shelf").distinct().collect()]
    if not shelves:
        return
    new.write.mode("append").partitionBy("shelf").parquet(f"{folder}/received")

    received = spark.read.schema(new.schema).parquet(f"{folder}/received").where(F.col("shelf").isin(shelves))
    trips = received.groupBy("shelf", TRIP).agg(
        _latest(WITHDRAWN, "pickup_date", "amount").alias("now"), F.collect_set("pickup_date").alias("dates")
    )
    # Dates that a trip has left stay in the table, if only with nothing on them.
    stands = ~F.col("now.withdrawn") & (F.col("date") == F.col("now.pickup_date"))
    parts = trips.select("shelf", "now", F.explode("dates").alias("date")).groupBy(F.col("date").alias("pickup_date"), "shelf").agg(
        F.count_if(stands).alias("n_trips"), F.coalesce(F.sum(F.when(stands, F.col("now.amount"))), F.lit(0)).cast(MONEY).alias("revenue")
    )
    _overwrite(parts.select("n_trips", "revenue", "pickup_date", "shelf"), f"{folder}/parts", "pickup_date", "shelf")

    parts = spark.read.schema(f"{_TOTALS}, shelf bigint").parquet(f"{folder}/parts")
    touched = [r.pickup_date for r in parts.where(F.col("shelf").isin(shelves)).select("pickup_date").distinct().collect()]
    counted = parts.where(F.col("pickup_date").isin(touched)).groupBy("pickup_date").agg(
        F.sum("n_trips").alias("n_trips"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    changed = counted.join(read_daily_totals(spark, folder), ["pickup_date", "n_trips", "revenue"], "left_anti")
    _overwrite(changed.select("n_trips", "revenue", "pickup_date"), f"{folder}/totals", "pickup_date")


CORRECTED_DAILY_TOTALS_SQL = """
WITH latest AS (
  SELECT * FROM trip_reports QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC, received_at DESC) = 1),
standing AS (
  SELECT tpep_pickup_datetime::DATE AS d, count(*) AS n, sum(TRY_CAST(total_amount AS DECIMAL(28,2))) AS s
  FROM latest WHERE NOT withdrawn GROUP BY 1)
SELECT d AS pickup_date, coalesce(n, 0) AS n_trips, coalesce(s, 0)::DECIMAL(28,2) AS revenue
FROM (SELECT DISTINCT tpep_pickup_datetime::DATE AS d FROM trip_reports) LEFT JOIN standing USING (d)
"""


def reconcile_trip_reports(reports: DataFrame, trips: DataFrame, vendor: int = 1) -> DataFrame:
    """Pickup times and routes where reported and recorded trips differ in number or amount.

    Reported trips are taken as they stand, recorded ones are ``vendor``'s distinct rows. Both
    sides are added up per pickup time and route, null equal to null, before they meet.
    """
    keys = [PICKUP, "PULocationID", "DOLocationID"]
    recorded = trips.where(F.col("VendorID") == vendor).distinct()
    sides = standing_trips(reports, *keys, TOTAL).select(*keys, TOTAL, F.lit(1).alias("_reported")).unionByName(
        recorded.select(*keys, TOTAL, F.lit(0).alias("_reported"))
    )
    amount = lambda side: F.coalesce(F.sum(F.when(F.col("_reported") == side, F.col(TOTAL).try_cast(MONEY))), F.lit(0)).cast(MONEY)
    counted = sides.groupBy(PICKUP, *[F.col(k).cast("bigint").alias(k) for k in keys[1:]]).agg(
        F.count_if(F.col("_reported") == 1).alias("n_reported"), F.count_if(F.col("_reported") == 0).alias("n_recorded"),
        amount(1).alias("reported_amount"), amount(0).alias("recorded_amount"),
    )
    difference = (
        F.when(F.col("n_reported") > F.col("n_recorded"), "missing_record").when(F.col("n_reported") < F.col("n_recorded"), "missing_report")
        .when(F.col("reported_amount") != F.col("recorded_amount"), "amount")
    )
    return counted.withColumn("difference", difference).where("difference is not null")


RECONCILED_TRIP_REPORTS_SQL = """
WITH latest AS (
  SELECT * FROM trip_reports QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC, received_at DESC) = 1),
sides AS (
  SELECT tpep_pickup_datetime AS p, PULocationID AS a, DOLocationID AS b, total_amount AS t, 1 AS r FROM latest WHERE NOT withdrawn
  UNION ALL
  SELECT tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, 0 FROM (SELECT DISTINCT * FROM trips WHERE VendorID = 1)),
counted AS (
  SELECT p, a::BIGINT AS a, b::BIGINT AS b, count(*) FILTER (r = 1) AS n1, count(*) FILTER (r = 0) AS n0,
         coalesce(sum(TRY_CAST(t AS DECIMAL(28,2))) FILTER (r = 1), 0)::DECIMAL(28,2) AS s1,
         coalesce(sum(TRY_CAST(t AS DECIMAL(28,2))) FILTER (r = 0), 0)::DECIMAL(28,2) AS s0
  FROM sides GROUP BY ALL)
SELECT *, CASE WHEN n1 > n0 THEN 'missing_record' WHEN n1 < n0 THEN 'missing_report' ELSE 'amount' END
FROM counted WHERE n1 <> n0 OR s1 <> s0
"""
