"""How busy the taxis are: trips under way together, and demand per zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstat.functions.time import MICROS_PER_HOUR, in_month, micros_between, month_bounds, start_of, wall_clock
from cabstat.plans.cleaning import REPORT_MONTH
from cabstat.schema import DO_LOCATION, DROPOFF, LOCATION_ID, PICKUP, PU_LOCATION

HOURS_PER_WEEK = 168


def trips_under_way_per_date(trips: DataFrame) -> DataFrame:
    """Per date: most trips under way at one moment, when that is first reached, and hours driven.

    A trip is under way from its pickup up to, not including, its dropoff, and is cut at
    midnight. Starts and ends are added up per moment before they are put in order, and
    running counts are taken within minutes first, then over a date's minutes, so a busy
    date isn't one task's work.
    """
    midnight = F.col("service_date").cast("timestamp_ntz")
    next_midnight = F.date_add("service_date", 1).cast("timestamp_ntz")
    last_moment = F.col(DROPOFF) - F.expr("INTERVAL '0.000001' SECOND")
    pieces = (
        trips.where(F.col(DROPOFF) > F.col(PICKUP))
        .select(PICKUP, DROPOFF, F.explode(F.sequence(F.to_date(PICKUP), F.to_date(last_moment))).alias("service_date"))
        .select("service_date", F.greatest(PICKUP, midnight).alias("_start"), F.least(DROPOFF, next_midnight).alias("_end"))
    )
    moments = (
        pieces.select(
            "service_date",
            F.explode(
                F.array(
                    F.struct(F.col("_start").alias("at"), F.lit(1).alias("change"), micros_between("_start", "_end").alias("micros")),
                    F.struct(F.col("_end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("micros")),
                )
            ).alias("m"),
        )
        .groupBy("service_date", F.col("m.at").alias("at"))
        .agg(F.sum("m.change").alias("change"), F.sum(F.col("m.micros").cast("decimal(20,0)")).alias("micros"))
        .withColumn("_minute", start_of("at", MICROS_PER_HOUR // 60))
    )
    in_minute = Window.partitionBy("service_date", "_minute").orderBy("at")
    minutes = (
        moments.withColumn("_running", F.sum("change").over(in_minute))
        .groupBy("service_date", "_minute")
        .agg(
            F.sum("change").alias("_change"),
            F.sum("micros").alias("_micros"),
            F.min(F.struct((-F.col("_running")).alias("fewer"), "at")).alias("_peak"),
        )
    )
    earlier = Window.partitionBy("service_date").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_change").over(earlier), F.lit(0))
    return (
        minutes.withColumn("_peak", F.struct((F.col("_peak.fewer") - carried).alias("fewer"), F.col("_peak.at").alias("at")))
        .groupBy("service_date")
        .agg(F.min("_peak").alias("_peak"), F.sum("_micros").alias("_micros"))
        .select(
            "service_date",
            (-F.col("_peak.fewer")).alias("peak_trips"),
            F.col("_peak.at").alias("peak_from"),
            (F.col("_micros").cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("trip_hours"),
        )
    )


TRIPS_UNDER_WAY_PER_DATE_SQL = """
WITH days AS (
  SELECT unnest(generate_series(tpep_pickup_datetime::DATE::TIMESTAMP,
                                (tpep_dropoff_datetime - INTERVAL 1 MICROSECOND)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS d,
         tpep_pickup_datetime AS p, tpep_dropoff_datetime AS q
  FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
pieces AS (SELECT d, greatest(p, d) AS s, least(q, d + INTERVAL 1 DAY) AS e FROM days),
moments AS (
  SELECT d, t, sum(c) AS c FROM (SELECT d, s AS t, 1 AS c FROM pieces UNION ALL SELECT d, e, -1 FROM pieces) GROUP BY d, t),
running AS (SELECT d, t, sum(c) OVER (PARTITION BY d ORDER BY t) AS n FROM moments),
peaks AS (SELECT * FROM running QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, t) = 1),
driven AS (SELECT d, sum(date_diff('microsecond', s, e))::DOUBLE / 3600000000 AS h FROM pieces GROUP BY d)
SELECT d::DATE AS service_date, n::BIGINT AS peak_trips, t AS peak_from, h AS trip_hours FROM peaks JOIN driven USING (d)
"""


def zone_hour_demand(trips: DataFrame, zones: DataFrame, month: str = REPORT_MONTH) -> DataFrame:
    """Pickups and dropoffs for every zone and hour of ``month``, with past pickups beside them.

    One scan of the trips counts both ends. Hours in which nothing happened are there with
    0; the week-before count and the mean of the last 24 hours are null where they would
    reach back before the month.
    """
    first, after = month_bounds(month)
    ends = F.array(
        F.struct(F.col(PU_LOCATION).alias("id"), F.col(PICKUP).alias("at"), F.lit(1).alias("up"), F.lit(0).alias("off")),
        F.struct(F.col(DO_LOCATION).alias("id"), F.col(DROPOFF).alias("at"), F.lit(0).alias("up"), F.lit(1).alias("off")),
    )
    counts = (
        trips.select(F.explode(ends).alias("e"))
        .where(in_month("e.at", month) & F.col("e.id").isNotNull())
        .groupBy(F.col("e.id").cast("bigint").alias("location_id"), start_of("e.at", MICROS_PER_HOUR).alias("hour_start"))
        .agg(F.sum("e.up").alias("_up"), F.sum("e.off").alias("_off"))
    )
    hours = F.sequence(wall_clock(first), wall_clock(after) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    every_hour = zones.select(F.col(LOCATION_ID).alias("location_id"), F.explode(hours).alias("hour_start"))
    by_hour = Window.partitionBy("location_id").orderBy("hour_start")
    a_day_in = F.col("hour_start") >= wall_clock(first) + F.expr("INTERVAL 24 HOURS")
    return (
        every_hour.join(counts, ["location_id", "hour_start"], "left")
        .select(
            "location_id",
            "hour_start",
            F.coalesce("_up", F.lit(0)).cast("bigint").alias("n_pickups"),
            F.coalesce("_off", F.lit(0)).cast("bigint").alias("n_dropoffs"),
        )
        .withColumns(
            {
                "n_pickups_week_before": F.lag("n_pickups", HOURS_PER_WEEK).over(by_hour),
                "mean_pickups_24h": F.when(a_day_in, F.avg("n_pickups").over(by_hour.rowsBetween(-24, -1))),
            }
        )
    )


ZONE_HOUR_DEMAND_SQL = """
WITH grid AS (
  SELECT LocationID AS location_id, h AS hour_start
  FROM zones, generate_series(TIMESTAMP '2025-11-01', TIMESTAMP '2025-11-30 23:00:00', INTERVAL 1 HOUR) s(h)),
p AS (SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS n FROM trips GROUP BY 1, 2),
q AS (SELECT DOLocationID AS location_id, date_trunc('hour', tpep_dropoff_datetime) AS hour_start, count(*) AS n FROM trips GROUP BY 1, 2),
counted AS (
  SELECT g.*, coalesce(p.n, 0) AS n_pickups, coalesce(q.n, 0) AS n_dropoffs
  FROM grid g LEFT JOIN p USING (location_id, hour_start) LEFT JOIN q USING (location_id, hour_start))
SELECT *, lag(n_pickups, 168) OVER w AS n_pickups_week_before,
       CASE WHEN hour_start >= TIMESTAMP '2025-11-02' THEN
         avg(n_pickups) OVER (PARTITION BY location_id ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END
         AS mean_pickups_24h
FROM counted WINDOW w AS (PARTITION BY location_id ORDER BY hour_start)
"""
