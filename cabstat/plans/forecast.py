"""How long a ride will take, learned from earlier trips.

The model is additive in the logarithm of the minutes: an overall level plus one effect
for each of distance, hour of the week, pickup place, dropoff place and rate code. Effects
are fitted one after the other to what the earlier ones leave over, and each is drawn
towards 0 when few trips support it, so rare places and absurd distances fall back on the
level. All effects together are a few thousand rows, saved as small Parquet tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstat.functions.time import micros_between, wall_clock
from cabstat.schema import DO_LOCATION, DROPOFF, PICKUP, PU_LOCATION, VENDOR

DISTANCE = "trip_distance"
LAST_WEEK = dt.date(2025, 11, 24)
# An effect counts in full only when far more trips than this support it.
PRIOR_TRIPS = 20
# Distance classes per factor of e; distances above the limit are meter faults.
CLASSES_PER_E_FOLD = 8
MAX_MILES = 200


def _factors() -> dict[str, Column]:
    """What a prediction depends on; null is a level of its own in each."""
    miles = F.col(DISTANCE)
    return {
        "distance": F.when((miles > 0) & (miles <= MAX_MILES), F.floor(F.log(miles) * CLASSES_PER_E_FOLD)),
        "hour_of_week": (F.dayofweek(PICKUP) * 24 + F.hour(PICKUP)).cast("bigint"),
        "pickup_place": F.col(PU_LOCATION).cast("bigint"),
        "dropoff_place": F.col(DO_LOCATION).cast("bigint"),
        "rate_code": F.col("RatecodeID").cast("bigint"),
    }


def with_minutes(trips: DataFrame) -> DataFrame:
    """Trips that end after they start, with their exact ``actual_minutes``."""
    minutes = micros_between(PICKUP, DROPOFF) / F.lit(60e6)
    return trips.where(F.col(DROPOFF) > F.col(PICKUP)).withColumn("actual_minutes", minutes)


def _with_effects(spark: SparkSession, trips: DataFrame, model_dir: str, factors: list[str]) -> DataFrame:
    """Trips with ``_log_minutes``, the sum of the saved effects of ``factors``."""
    total = F.lit(0.0)
    for name in factors:
        effect = spark.read.parquet(f"{model_dir}/{name}").select(
            F.col("level").alias(f"_level_{name}"), F.col("effect").alias(f"_effect_{name}")
        )
        trips = trips.join(effect, _factors()[name].eqNullSafe(F.col(f"_level_{name}")), "left")
        total = total + F.coalesce(f"_effect_{name}", F.lit(0.0))
    return trips.withColumn("_log_minutes", total)


def fit_duration_model(timed: DataFrame, model_dir: str) -> str:
    """Fit the effects to trips with ``actual_minutes`` and save them under ``model_dir``.

    One scan and one small aggregation for each factor. Without trips the level is one minute.
    """
    spark = timed.sparkSession
    level = timed.agg(F.lit(0).cast("bigint").alias("level"), F.coalesce(F.avg(F.log("actual_minutes")), F.lit(0.0)).alias("effect"))
    level.write.mode("overwrite").parquet(f"{model_dir}/overall")
    overall = spark.read.parquet(f"{model_dir}/overall").first().effect
    fitted: list[str] = []
    for name, factor in _factors().items():
        left_over = F.log("actual_minutes") - F.lit(overall) - F.col("_log_minutes")
        effects = _with_effects(spark, timed, model_dir, fitted).groupBy(factor.alias("level")).agg(
            (F.sum(left_over) / (F.count(F.lit(1)) + F.lit(PRIOR_TRIPS))).alias("effect")
        )
        effects.write.mode("overwrite").parquet(f"{model_dir}/{name}")
        fitted.append(name)
    return model_dir


def predict_minutes(trips: DataFrame, model_dir: str) -> DataFrame:
    """Trips with ``predicted_minutes``, finite and above 0 for any input row."""
    spark = trips.sparkSession
    overall = spark.read.parquet(f"{model_dir}/overall").first().effect
    scored = _with_effects(spark, trips, model_dir, list(_factors()))
    return scored.select(*trips.columns, F.exp(F.col("_log_minutes") + F.lit(overall)).alias("predicted_minutes"))


def last_week_forecast(trips: DataFrame, model_dir: str, start: dt.date = LAST_WEEK) -> DataFrame:
    """Learn from trips picked up before ``start`` and predict all others."""
    timed = with_minutes(trips)
    fit_duration_model(timed.where(F.col(PICKUP) < wall_clock(start)), model_dir)
    return predict_minutes(timed.where(F.col(PICKUP) >= wall_clock(start)), model_dir).select(
        VENDOR, PICKUP, PU_LOCATION, DO_LOCATION, DISTANCE, "actual_minutes", "predicted_minutes"
    )
