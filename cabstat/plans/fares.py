"""Money per payment type and per zone, including voided trips that carry negative amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.functions.money import MONEY, sum_of_dollars
from cabstat.operators.frequency import with_share
from cabstat.operators.lookup import ZoneLookup
from cabstat.schema import FARE, PICKUP, PU_LOCATION, TOTAL


def payment_type_summary(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, share, fare and tip totals, and voided (negative total) trips.

    One aggregation over a single scan; a null payment type is a group of its own.
    Money is summed in whole cents, so sums are exact and do not depend on the
    order of the rows; NaN amounts are left out.
    """
    dollars = lambda name: F.when(F.count(F.col(name).try_cast(MONEY)) > 0, sum_of_dollars(name)).cast("double")
    per_type = trips.groupBy(F.col("payment_type")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        dollars(FARE).alias("fare_total"),
        dollars("tip_amount").alias("tip_total"),
        F.count_if(F.col(TOTAL) < F.lit(0)).alias("n_voided"),
    )
    return with_share(per_type, of=trips).select("payment_type", "n_trips", "pct", "fare_total", "tip_total", "n_voided")


PAYMENT_TYPE_SUMMARY_SQL = """
SELECT payment_type, count(*) AS n_trips, count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct,
       sum(TRY_CAST(fare_amount AS DECIMAL(18,2)))::DOUBLE AS fare_total, sum(TRY_CAST(tip_amount AS DECIMAL(18,2)))::DOUBLE AS tip_total,
       count(*) FILTER (WHERE total_amount < 0) AS n_voided
FROM trips GROUP BY 1
"""


MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "Airport_fee", "cbd_congestion_fee", "total_amount",
]


def monthly_zone_revenue(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Trips and exact totals of all money columns per pickup month and zone id.

    Amounts are rounded to the cent and added without error; null, NaN and infinite ones add
    nothing. Trips without a pickup id are a group of their own in each month. Trips are
    added up before the zone names are joined.
    """
    per_zone = trips.groupBy(
        F.trunc(F.to_date(PICKUP), "month").alias("revenue_month"), F.col(PU_LOCATION).alias("pu_location_id")
    ).agg(F.count(F.lit(1)).alias("n_trips"), *[sum_of_dollars(c).alias(c) for c in MONEY_COLUMNS])
    named = lookup.attach(per_zone, "pu_location_id", zone_as="zone", missing_zone="Unknown")
    return named.select("revenue_month", "pu_location_id", "zone", "n_trips", *MONEY_COLUMNS)


_SQL_TOTALS = ", ".join(
    f"coalesce(sum(TRY_CAST({c} AS DECIMAL(28,2))), 0)::DECIMAL(28,2) AS {c}" for c in MONEY_COLUMNS
)
MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT revenue_month, pu_location_id, if(z.LocationID IS NULL, 'Unknown', z.Zone) AS zone, t.* EXCLUDE (revenue_month, pu_location_id)
FROM (SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS revenue_month, PULocationID AS pu_location_id,
             count(*) AS n_trips, {_SQL_TOTALS}
      FROM trips GROUP BY 1, 2) t
LEFT JOIN zones z ON pu_location_id = z.LocationID
"""
