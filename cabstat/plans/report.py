"""The monthly trip report: the four headline answers in one job.

1. rewrite the trips as four Parquet files and measure them;
2. count day-15 trips and their share;
3. find the longest trip in whole-second hours;
4. find the rarest pickup zone by name.

Parts 2-4 are computed from the rewritten copy. Parts 2 and 3 share one aggregation
over a single scan; the file size and the rarest zone enter that same query as scalar
subqueries, so the whole row either computes or the job fails - it never reports a
partial answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstat.functions.time import day_of_month, duration_hours_whole
from cabstat.plans.ingest import PARSED_TRIP_LINES_SQL, good_trips, with_strict_times
from cabstat.plans.layout import MIB, rewrite_trips
from cabstat.plans.zones import least_frequent_zone
from cabstat.schema import DROPOFF, LOCATION_ID, PICKUP, PU_LOCATION, ZONE, ZONE_SCHEMA
from cabstat.sources.files import list_parquet_files
from cabstat.sources.zone_csv import read_zone_csv

REPORT_DAY = 15


def monthly_trip_report(
    spark: SparkSession, trips: DataFrame, zones: DataFrame, folder: str, n_files: int = 4
) -> DataFrame:
    rewrite_trips(trips, folder, n_files)
    # The answers are computed from the rewritten copy, so they describe exactly the
    # rows that were written, and its files split the scan evenly.
    written = spark.read.parquet(folder)
    avg_mib = list_parquet_files(spark, folder).select(F.avg("bytes") / F.lit(float(MIB))).scalar()
    rarest = least_frequent_zone(spark, written, zones).select(F.struct("zone", "n_trips")).scalar()
    day_trips = F.count_if(day_of_month(PICKUP) == F.lit(REPORT_DAY))
    summary = written.agg(
        F.count(F.lit(1)).alias("n_rows"),
        avg_mib.alias("avg_mib"),
        day_trips.alias("n_trips_day_15"),
        F.try_divide(day_trips * F.lit(100.0), F.count(F.lit(1))).alias("pct_day_15"),
        F.max(duration_hours_whole(PICKUP, DROPOFF)).alias("longest_trip_hours"),
        rarest.alias("_rarest"),
    )
    return summary.select(
        "n_rows",
        "avg_mib",
        "n_trips_day_15",
        "pct_day_15",
        "longest_trip_hours",
        F.col("_rarest.zone").alias("least_frequent_zone"),
        F.col("_rarest.n_trips").alias("least_frequent_zone_trips"),
    )


def run_monthly_report(
    spark: SparkSession, trips_path: str, zones_path: str, out_dir: str, n_files: int = 4
) -> DataFrame:
    """The monthly report from the trip table and the zone lookup, rewriting into ``out_dir``.

    ``zones_path`` names Parquet, or a CSV file if it ends in ``.csv``.
    """
    if zones_path.endswith(".csv"):
        zones = read_zone_csv(spark, zones_path, schema=ZONE_SCHEMA)
    else:
        zones = spark.read.parquet(zones_path)
    return monthly_trip_report(spark, spark.read.parquet(trips_path), zones, out_dir, n_files)


def raw_files_report(lines: DataFrame, zones: DataFrame, strict: bool = False) -> DataFrame:
    """The monthly answers from the text feed and a zone lookup read from CSV, in one row.

    The feed is read once: trips are counted per pickup id, and that small table is joined
    to the names. Trips without a known zone count in the totals but in no zone. Ties
    between zones go to the first name, a null name before all others. With ``strict``,
    time text that can't be read fails the job; otherwise its line is left out.
    """
    trips = good_trips(with_strict_times(lines) if strict else lines)
    per_id = trips.groupBy(PU_LOCATION).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(day_of_month(PICKUP) == F.lit(REPORT_DAY)).alias("n_day"),
        F.max(duration_hours_whole(PICKUP, DROPOFF)).alias("longest"),
    )
    names = zones.select(F.col(LOCATION_ID).alias("_id"), ZONE)
    per_name = (
        per_id.join(names, F.col(PU_LOCATION) == F.col("_id"), "left")
        .groupBy(F.col("_id").isNotNull().alias("known"), ZONE)
        .agg(F.sum("n").alias("n"), F.sum("n_day").alias("n_day"), F.max("longest").alias("longest"))
    )
    total, day_trips = F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_day"), F.lit(0))
    return per_name.agg(
        total.alias("n_trips"),
        day_trips.alias("n_trips_day_15"),
        F.try_divide(day_trips * F.lit(100.0), total).alias("pct_day_15"),
        F.max("longest").alias("longest_trip_hours"),
        F.min(F.when(F.col("known"), F.struct((-F.col("n")).alias("fewer"), ZONE))).alias("_busiest"),
        F.min(F.when(F.col("known"), F.struct("n", ZONE))).alias("_rarest"),
    ).select(
        "n_trips",
        "n_trips_day_15",
        "pct_day_15",
        "longest_trip_hours",
        F.col(f"_busiest.{ZONE}").alias("busiest_zone"),
        (-F.col("_busiest.fewer")).alias("busiest_zone_trips"),
        F.col(f"_rarest.{ZONE}").alias("least_frequent_zone"),
        F.col("_rarest.n").alias("least_frequent_zone_trips"),
    )


RAW_FILES_REPORT_SQL = f"""
WITH t AS ({PARSED_TRIP_LINES_SQL}),
named AS (SELECT Zone, count(*) AS n FROM t JOIN zones ON PULocationID = LocationID GROUP BY Zone),
busiest AS (SELECT * FROM named ORDER BY n DESC, Zone NULLS FIRST LIMIT 1),
rarest AS (SELECT * FROM named ORDER BY n, Zone NULLS FIRST LIMIT 1)
SELECT count(*) AS n_trips, count(*) FILTER (WHERE day(tpep_pickup_datetime) = 15) AS n_trips_day_15,
       100.0::DOUBLE * count(*) FILTER (WHERE day(tpep_pickup_datetime) = 15) / nullif(count(*), 0) AS pct_day_15,
       max(date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))
           / 3600.0::DOUBLE) AS longest_trip_hours,
       (SELECT Zone FROM busiest) AS busiest_zone, (SELECT n FROM busiest) AS busiest_zone_trips,
       (SELECT Zone FROM rarest) AS least_frequent_zone, (SELECT n FROM rarest) AS least_frequent_zone_trips
FROM t
"""
