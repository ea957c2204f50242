"""Bounded-memory estimates stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from cabstat.functions.time import duration_hours
from cabstat.plans import approx
from tests.conftest import tables_dir
from tests.trips import trips as make_trips


@pytest.fixture(params=["sf0.01", "odd"])
def trips(spark, request):
    return spark.read.parquet(f"{tables_dir(request.param)}/trips.parquet")


def test_distinct_counts_within_five_percent(trips):
    exact = trips.select(F.count_distinct("PULocationID")).first()[0]
    est = approx.approx_distinct_pickup_locations(trips).first().n_locations_est
    assert abs(est - exact) <= 0.05 * exact
    pairs = trips.where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    exact_pairs = pairs.select("PULocationID", "DOLocationID").distinct().count()
    est_pairs = approx.approx_distinct_od_pairs(trips).first().n_pairs_est
    assert abs(est_pairs - exact_pairs) <= 0.05 * exact_pairs


def test_distinct_counts_are_zero_without_ids(spark):
    none = make_trips(spark, [{"tpep_pickup_datetime": "2025-11-01 00:00:00"}])
    assert approx.approx_distinct_pickup_locations(none).first().n_locations_est == 0.0
    assert approx.approx_distinct_od_pairs(none).first().n_pairs_est == 0.0


def _within_rank_error(sorted_values, v, q, eps=0.01):
    n = len(sorted_values)
    at_most = sum(1 for x in sorted_values if x <= v)
    below = sum(1 for x in sorted_values if x < v)
    return v in set(sorted_values) and at_most >= (q - eps) * n and below <= (q + eps) * n


def test_duration_quantiles_have_one_percent_rank_error(trips):
    values = sorted(
        r.d for r in trips.select(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("d"))
        .where("d IS NOT NULL").collect()
    )
    rows = approx.approx_duration_quantiles(trips).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.n_durations == len(values)
        assert _within_rank_error(values, r.duration_hours, r.q)


def test_quantiles_of_nothing_are_null(spark):
    rows = approx.approx_duration_quantiles(make_trips(spark, [])).collect()
    assert [(r.n_durations, r.duration_hours) for r in rows] == [(0, None)] * 3


def test_median_per_zone(trips):
    d = duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")
    exact = {}
    for r in trips.select("PULocationID", d.alias("d")).where("PULocationID IS NOT NULL AND d IS NOT NULL").collect():
        exact.setdefault(r.PULocationID, []).append(r.d)
    got = approx.approx_median_duration_per_zone(trips).collect()
    assert {r.pu_location_id for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r.pu_location_id])
        assert r.n_trips == len(values)
        assert _within_rank_error(values, r.median_hours, 0.5)


def test_heavy_hitters(trips):
    counts = {r[0]: r[1] for r in trips.where("PULocationID IS NOT NULL").groupBy("PULocationID").count().collect()}
    n = sum(counts.values())
    fifth = sorted(counts.values(), reverse=True)[4]
    got = approx.approx_top_pickup_locations(trips).collect()
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    assert len({r.pu_location_id for r in got}) == 5
    for r in got:
        assert abs(r.n_trips_est - counts[r.pu_location_id]) <= 0.005 * n
        assert counts[r.pu_location_id] >= fifth - 0.01 * n
