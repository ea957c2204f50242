"""The layout by place and time keeps all rows and lets both filters skip files."""

import datetime as dt

import pytest

from cabstat import jobs
from cabstat.plans.place_time import file_spans, rewrite_by_place_and_time
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir
from tests.trips import trips

DATES = [dt.date(2025, 11, d) for d in range(1, 31)]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_filters_on_dates_and_zones_skip_most_rows(spark, scratch, tables):
    files = jobs.trips_by_place_and_time(spark, tables_dir(tables), scratch).collect()
    con = duck(tables_dir(tables))
    total = con.sql("SELECT count(*) FROM trips").fetchall()[0][0]
    places = [p for p, in con.sql("SELECT DISTINCT PULocationID FROM trips WHERE PULocationID IS NOT NULL").fetchall()]
    assert sum(f.n_rows for f in files) == total and len(files) <= 100
    by_date = [sum(f.n_rows for f in files if f.first_pickup.date() <= d <= f.last_pickup.date()) for d in DATES]
    by_place = [sum(f.n_rows for f in files if f.min_location is not None and f.min_location <= p <= f.max_location) for p in places]
    assert sum(by_date) / len(DATES) <= 0.35 * total
    assert sum(by_place) / len(places) <= 0.35 * total
    if tables == "odd":
        assert_same_rows(spark.read.parquet(scratch).collect(), con.sql("SELECT * FROM trips").fetchall())


def test_empty_table_replaces_earlier_output(spark, scratch):
    at = dt.datetime(2025, 11, 1)
    rewrite_by_place_and_time(trips(spark, [{"tpep_pickup_datetime": at}] * 3), scratch)
    assert [tuple(r)[1:] for r in file_spans(spark, scratch).collect()] == [(3, at, at, None, None)]
    rewrite_by_place_and_time(trips(spark, []), scratch)
    assert spark.read.parquet(scratch).count() == 0 and sum(r.n_rows for r in file_spans(spark, scratch).collect()) == 0
