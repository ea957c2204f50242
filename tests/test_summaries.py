"""Ranges answered from daily summaries against exact answers."""

import datetime as dt
import os

import pytest

from cabstat import jobs
from cabstat.plans.summaries import read_daily_summaries, summarize_ranges, write_daily_summaries
from tests.conftest import duck, tables_dir
from tests.trips import trips

EXACT = """
SELECT n, routes, (SELECT list(h ORDER BY h) FROM t WHERE h IS NOT NULL) FROM (
  SELECT count(*) AS n, count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL THEN (PULocationID, DOLocationID) END) AS routes FROM t)
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_errors_are_bounded(spark, tables):
    folder = tables_dir(tables)
    found = jobs.range_summaries(spark, folder).collect()
    assert len({(r.first_date, r.last_date) for r in found}) == len(found) == 465
    con = duck(folder)
    for r in found:
        if (r.first_date.day * 7 + r.last_date.day) % 5:
            continue
        con.sql(f"""CREATE OR REPLACE TEMP VIEW t AS SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3.6e9 AS h
                    FROM trips WHERE tpep_pickup_datetime::DATE BETWEEN '{r.first_date}' AND '{r.last_date}'""")
        n, routes, hours = con.sql(EXACT).fetchall()[0]
        assert r.n_trips == n and abs(r.n_routes_est - routes) <= 0.05 * routes
        for q, value in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            if not hours:
                assert value is None
                continue
            up_to, below = sum(h <= value + 1e-12 for h in hours), sum(h < value - 1e-12 for h in hours)
            assert up_to >= (q - 0.01) * len(hours) and below <= (q + 0.01) * len(hours)


def trip(day, minutes, place):
    at = dt.datetime(2025, 11, day, 9)
    return {"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at and at + dt.timedelta(minutes=minutes), "PULocationID": place, "DOLocationID": 1}


def test_one_date_is_replaced_without_the_others(spark, scratch):
    folder = f"{scratch}/daily"
    write_daily_summaries(trips(spark, [trip(1, 60, 5), trip(1, 60, 6), trip(2, 60, 5)]), folder)
    second = f"{folder}/pickup_date=2025-11-02"
    files = {d: os.listdir(f"{folder}/pickup_date=2025-11-0{d}") for d in (1, 2)}
    write_daily_summaries(trips(spark, [trip(2, 120, 7), trip(2, 120, 8), trip(2, 120, 5)]), folder)
    assert os.listdir(f"{folder}/pickup_date=2025-11-01") == files[1] and os.listdir(second) != files[2]
    day = lambda d: dt.date(2025, 11, d)
    ranges = spark.createDataFrame([(day(1), day(2)), (day(2), day(2)), (day(3), day(9))], "first_date date, last_date date")
    found = {(r.first_date.day, r.last_date.day): tuple(r)[2:] for r in summarize_ranges(read_daily_summaries(spark, folder), ranges).collect()}
    assert found == {(1, 2): (5, 4.0, 2.0, 2.0), (2, 2): (3, 3.0, 2.0, 2.0), (3, 9): (0, 0.0, None, None)}
