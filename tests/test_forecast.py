"""The ride-time model against its allowed error, and on odd rows."""

import math
from statistics import median

from cabstat import jobs
from cabstat.plans import forecast
from cabstat.sources.tables import read_trips
from tests.conftest import tables_dir
from tests.trips import trips


def test_beats_the_median_on_the_last_week(spark):
    folder = tables_dir("sf0.01")
    earlier = forecast.with_minutes(read_trips(spark, folder)).where("tpep_pickup_datetime < DATE '2025-11-24'")
    usual = median(r[0] for r in earlier.select("actual_minutes").collect())
    rows = jobs.trip_duration_forecast(spark, folder).collect()
    error = median(abs(r.predicted_minutes - r.actual_minutes) for r in rows)
    assert error <= 0.5 * median(abs(usual - r.actual_minutes) for r in rows)


def test_every_trip_gets_a_finite_prediction(spark, scratch):
    day = {"tpep_pickup_datetime": "2025-11-03 10:00:00", "tpep_dropoff_datetime": "2025-11-03 10:10:00"}
    later = {"tpep_pickup_datetime": "2025-11-25 10:00:00", "tpep_dropoff_datetime": "2025-11-25 10:10:00"}
    odd = [{**later, "trip_distance": d} for d in (None, 0.0, -1.0, 1e300, float("nan"), float("inf"), 2.0, 2.0)]
    for name, known in {"some": [{**day, "trip_distance": 2.0, "PULocationID": 1}], "none": []}.items():
        rows = forecast.last_week_forecast(trips(spark, known + odd), f"{scratch}/{name}").collect()
        assert len(rows) == len(odd)
        assert all(r.predicted_minutes > 0 and math.isfinite(r.predicted_minutes) for r in rows)
