"""Days on which a zone's demand changed its level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstat.functions.time import in_month, month_bounds, pickup_date
from cabstat.plans.cleaning import REPORT_MONTH
from cabstat.schema import PICKUP, PU_LOCATION


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _mean(values: Column) -> Column:
    return _sum(values) / F.size(values)


def _scatter(values: Column) -> Column:
    """Sum of squared deviations from the mean."""
    return _sum(F.transform(values, lambda x: F.pow(x - _mean(values), F.lit(2.0))))


def demand_breaks(trips: DataFrame, month: str = REPORT_MONTH, min_days: int = 7, min_explained: float = 0.5) -> DataFrame:
    """The date that best splits each pickup zone's daily trips into two levels.

    ``explained`` is the share of the month's variation that the two levels account for; from
    ``min_explained`` on it counts as a break. Each side has ``min_days`` dates at least, and
    the earliest of equally good dates wins. A zone with the same demand every day has no
    date. Trips are counted first, so a zone is a single row of as many numbers as the month
    has days when its dates are compared.
    """
    first, after = month_bounds(month)
    days = (after - first).days
    daily = trips.where(in_month(PICKUP, month) & F.col(PU_LOCATION).isNotNull()).groupBy(
        F.col(PU_LOCATION).alias("pu_location_id"), F.date_diff(pickup_date(PICKUP), F.lit(first)).alias("day")
    ).agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = daily.groupBy("pu_location_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("counts"))
    series = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: F.coalesce(F.try_element_at("counts", day), F.lit(0.0)))
    split = lambda at: (F.slice("series", 1, at), F.slice("series", at + 1, days))
    left = lambda at: sum(map(_scatter, split(at)), F.lit(0.0))
    scored = (
        counts.select("pu_location_id", series.alias("series")).withColumn("all", _scatter(F.col("series")))
        .withColumn("splits", F.transform(F.sequence(F.lit(min_days), F.lit(days - min_days)), lambda at: F.struct(left(at).alias("left"), at.alias("at"))))
    )
    least = F.array_min("splits.left")
    best = F.filter("splits", lambda s: s.left <= least + F.col("all") * 1e-9)[0]
    steady = F.col("all") == 0
    before, since = split(F.col("best.at"))
    # 1 - left / all, written over whole numbers so that only the last division rounds.
    gap = F.size(since) * _sum(before) - F.size(before) * _sum(since)
    total = _sum(F.col("series"))
    variation = days * _sum(F.transform("series", lambda x: x * x)) - total * total
    explained = F.when(steady, 0.0).otherwise(gap * gap / (F.size(before) * F.size(since) * variation))
    return scored.withColumn("best", best).select(
        "pu_location_id", F.when(~steady, F.date_add(F.lit(first), F.col("best.at"))).alias("break_date"),
        F.when(~steady, _mean(before)).alias("mean_before"), F.when(~steady, _mean(since)).alias("mean_after"),
        explained.alias("explained"), (~steady & (explained >= min_explained - 1e-9)).alias("is_break"),
    )


DEMAND_BREAKS_SQL = """
WITH zones AS (SELECT DISTINCT PULocationID AS z FROM trips WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime >= '2025-11-01' AND tpep_pickup_datetime < '2025-12-01'),
days AS (SELECT d::DATE AS d FROM generate_series(TIMESTAMP '2025-11-01', TIMESTAMP '2025-11-30', INTERVAL 1 DAY) s(d)),
x AS (SELECT z, d, count(t.VendorID) AS n FROM zones CROSS JOIN days LEFT JOIN trips t ON t.PULocationID = z AND t.tpep_pickup_datetime::DATE = d GROUP BY 1, 2),
whole AS (SELECT z, var_pop(n) * 30 AS s FROM x GROUP BY z),
cuts AS (
  SELECT x.z, c.d AS cut, avg(n) FILTER (x.d < c.d) AS before, avg(n) FILTER (x.d >= c.d) AS since,
         var_pop(n) FILTER (x.d < c.d) * count(*) FILTER (x.d < c.d) + var_pop(n) FILTER (x.d >= c.d) * count(*) FILTER (x.d >= c.d) AS r
  FROM x CROSS JOIN days c WHERE c.d BETWEEN '2025-11-08' AND '2025-11-24' GROUP BY 1, 2),
best AS (SELECT * FROM cuts JOIN whole USING (z) QUALIFY r <= min(r) OVER (PARTITION BY z) + 1e-9 * s)
SELECT z AS pu_location_id, if(s > 0, cut, NULL) AS break_date, if(s > 0, before, NULL) AS mean_before, if(s > 0, since, NULL) AS mean_after,
       if(s > 0, 1 - r / s, 0) AS explained, s > 0 AND 1 - r / s >= 0.5 - 1e-9 AS is_break
FROM best QUALIFY row_number() OVER (PARTITION BY z ORDER BY cut) = 1
"""
