"""The week's forecast against repeating the week before."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabstat import jobs
from cabstat.plans.zone_forecast import zone_demand_forecast
from cabstat.sources.tables import read_trips, read_zones
from tests.conftest import duck, tables_dir
from tests.trips import trips, zones

ERRORS = """
WITH n AS (SELECT PULocationID::BIGINT AS z, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM trips GROUP BY 1, 2)
SELECT sum((p - coalesce(a.n, 0)) ** 2) / sum((coalesce(b.n, 0) - coalesce(a.n, 0)) ** 2), count(*), bool_and(actual = coalesce(a.n, 0)), min(p)
FROM found f LEFT JOIN n a ON a.z = f.z AND a.h = f.h LEFT JOIN n b ON b.z = f.z AND b.h = f.h - INTERVAL 7 DAY
"""


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_beats_repeating_the_week_before(spark, tables):
    found = jobs.zone_demand_forecast(spark, tables_dir(tables)).toDF("z", "h", "actual", "p").toPandas()
    con = duck(tables_dir(tables))
    con.register("found", found)
    share, n, right, least = con.sql(ERRORS).fetchall()[0]
    assert share <= 0.7 and n == 265 * 168 and right and least >= 0, share


def test_later_trips_do_not_change_a_forecast(spark):
    folder = tables_dir("sf0.001")
    held, places = read_trips(spark, folder), read_zones(spark, folder)
    known = held.where(F.col("tpep_pickup_datetime") < F.lit(dt.datetime(2025, 11, 17)).cast("timestamp_ntz"))
    rows = lambda t: {tuple(r) for r in zone_demand_forecast(t, places).select("location_id", "hour_start", F.round("predicted_pickups", 9)).collect()}
    assert rows(held) == rows(known)


def test_without_trips(spark):
    found = zone_demand_forecast(trips(spark, []), zones(spark, [(1, "B", "Z", "s")]))
    assert found.agg(F.count("predicted_pickups"), F.sum("predicted_pickups"), F.sum("actual_pickups")).first() == (168, 0.0, 0)
