"""Forecasts each zone's pickups for every hour of a coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.functions.time import MICROS_PER_HOUR, epoch_micros, start_of, wall_clock
from cabstat.schema import LOCATION_ID, PICKUP, PU_LOCATION

HOURS_PER_WEEK = 168


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, first: dt.date = dt.date(2025, 11, 17), weeks: int = 8, trust: float = 4.0) -> DataFrame:
    """Actual and predicted pickups for each zone and hour of the week that starts on ``first``.

    Learns from the ``weeks`` before it, or as many as there are. A zone's expected demand is
    its usual number of trips a week, spread as all zones' trips are over the hours of a week.
    What the zone itself did at an hour moves this the more, the more trips that hour had: the
    expectation counts as much as ``trust`` trips. Zones without earlier trips get 0.
    """
    start, end = wall_clock(first), wall_clock(first + dt.timedelta(days=7))
    from_here = wall_clock(first - dt.timedelta(weeks=weeks))
    hour = F.pmod(F.floor((epoch_micros("hour_start") - epoch_micros(start)) / MICROS_PER_HOUR), F.lit(HOURS_PER_WEEK)).alias("hour")
    counted = trips.where((F.col(PICKUP) >= from_here) & (F.col(PICKUP) < end)).groupBy(
        F.col(PU_LOCATION).cast("bigint").alias("location_id"), start_of(PICKUP, MICROS_PER_HOUR).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("n"))
    past = counted.where((F.col("hour_start") < start) & F.col("location_id").isNotNull())
    seen = past.groupBy("hour_start").agg(F.sum("n").alias("n"))
    profile = seen.groupBy(hour).agg(F.sum("n").alias("all_zones"))
    # How often each weekday was recorded. The few trips of wrongly set clocks make no day.
    dates = seen.groupBy(F.to_date("hour_start").alias("date")).agg(F.sum("n").alias("n"))
    recorded = dates.where(F.col("n") * 10 >= dates.agg(F.max("n")).scalar())
    weekdays = recorded.groupBy(F.pmod(F.date_diff("date", F.lit(first)), F.lit(7)).alias("day")).agg(F.count(F.lit(1)).alias("times"))
    own = past.groupBy("location_id", hour).agg(F.sum("n").alias("own"))
    size = past.groupBy("location_id").agg(F.sum("n").alias("size"))

    hours = F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = zones.select(F.col(LOCATION_ID).alias("location_id"), F.explode(hours).alias("hour_start")).withColumn("hour", hour).withColumn("day", F.floor(F.col("hour") / 24))
    expected = F.coalesce(F.col("size") * F.col("all_zones") / seen.agg(F.sum("n")).scalar(), F.lit(0.0))
    learned = expected * (F.coalesce("own", F.lit(0)) + trust) / (expected + trust)
    return (
        grid.join(profile, "hour", "left").join(own, ["location_id", "hour"], "left").join(size, "location_id", "left").join(weekdays, "day", "left")
        .join(counted.where(F.col("hour_start") >= start), ["location_id", "hour_start"], "left")
        .select("location_id", "hour_start", F.coalesce("n", F.lit(0)).alias("actual_pickups"),
                F.coalesce(learned / F.coalesce("times", F.lit(1)), F.lit(0.0)).alias("predicted_pickups"))
    )
