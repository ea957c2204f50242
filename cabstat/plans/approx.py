"""Bounded-memory estimates over the trips: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.functions.time import duration_hours
from cabstat.operators.frequency import ranked_top_k
from cabstat.operators.sketches import approx_distinct, approx_frequent_items, approx_quantiles
from cabstat.schema import DO_LOCATION, DROPOFF, PICKUP, PU_LOCATION

DURATION_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """Estimated distinct non-null pickup ids (HyperLogLog++, about 1% error)."""
    return trips.agg(approx_distinct(F.col(PU_LOCATION)).cast("double").alias("n_locations_est"))


def approx_distinct_od_pairs(trips: DataFrame) -> DataFrame:
    """Estimated distinct ordered (pickup id, dropoff id) pairs with both ids present."""
    pu, do = F.col(PU_LOCATION), F.col(DO_LOCATION)
    pair = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))
    return trips.agg(approx_distinct(pair).cast("double").alias("n_pairs_est"))


def approx_duration_quantiles(trips: DataFrame, qs: tuple[float, ...] = DURATION_QUANTILES) -> DataFrame:
    """One row per quantile ``q``: the exact count of durations and an approximate value."""
    d = duration_hours(PICKUP, DROPOFF)
    summary = trips.agg(
        F.count(d).alias("n_durations"), approx_quantiles(d, list(qs)).alias("values")
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(q).alias("q"),
                F.col("n_durations").alias("n_durations"),
                F.element_at("values", i + 1).alias("duration_hours"),
            )
            for i, q in enumerate(qs)
        ]
    )
    return summary.select(F.inline(rows))


def approx_median_duration_per_zone(trips: DataFrame) -> DataFrame:
    """Per pickup id: exact trip count and approximate median exact duration.

    ``percentile_approx`` keeps a fixed-size summary per group and task and merges
    them after the shuffle, so a hot pickup zone never gathers its rows in one place.
    """
    d = duration_hours(PICKUP, DROPOFF)
    return (
        trips.where(F.col(PU_LOCATION).isNotNull() & d.isNotNull())
        .groupBy(F.col(PU_LOCATION).alias("pu_location_id"))
        .agg(F.count(F.lit(1)).alias("n_trips"), approx_quantiles(d, [0.5]).getItem(0).alias("median_hours"))
    )


def approx_top_pickup_locations(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent pickup ids by a one-pass frequent-items sketch."""
    items = approx_frequent_items(trips, PU_LOCATION, k)
    top = ranked_top_k(items, [F.col("n_est").desc(), F.col("item").asc()], k)
    return top.select("rank", F.col("item").alias("pu_location_id"), F.col("n_est").alias("n_trips_est"))
