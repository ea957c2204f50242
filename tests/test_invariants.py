"""Invariants: answers do not depend on how the input is partitioned, and counts add up."""

import pytest
from pyspark.sql import functions as F

from cabstat.operators.lookup import ZoneLookup
from cabstat.plans import calendar, durations, quality, routes, zones as zone_plans
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

PLANS = {
    "trips_per_date": lambda t, z: calendar.trips_per_date(t),
    "busiest_zone_per_date": lambda t, z: calendar.busiest_zone_per_date(t, z),
    "longest_trip_per_pickup_location": lambda t, z: durations.longest_trip_per_pickup_location(t),
    "longest_trips_top_k": lambda t, z: durations.longest_trips_top_k(t),
    "highest_fare_trip": lambda t, z: durations.highest_fare_trip(t),
    "top_pickup_zones": lambda t, z: zone_plans.top_pickup_zones(t, z),
    "location_rank_with_ties": lambda t, z: zone_plans.location_rank_with_ties(t),
    "rarest_zone_per_month": lambda t, z: zone_plans.rarest_zone_per_month(t, z),
    "top_od_pairs": lambda t, z: routes.top_od_pairs(t, z),
    "exact_duplicate_trips": lambda t, z: quality.exact_duplicate_trips(t),
}


@pytest.fixture(scope="module")
def odd(spark):
    folder = tables_dir("odd")
    trips = spark.read.parquet(f"{folder}/trips.parquet")
    return trips, ZoneLookup.of(spark.read.parquet(f"{folder}/zones.parquet"))


@pytest.mark.parametrize("name", sorted(PLANS))
def test_partitioning_does_not_change_answers(odd, name):
    trips, lookup = odd
    plan = PLANS[name]
    base = plan(trips, lookup).collect()
    assert_same_rows(plan(trips.repartition(7), lookup).collect(), base)
    shuffled = trips.orderBy(F.rand(seed=3)).repartition(3)
    assert_same_rows(plan(shuffled, lookup).collect(), base)


def test_counts_and_shares_add_up(odd):
    trips, lookup = odd
    n = trips.count()
    for table in (
        calendar.trips_per_date(trips),
        calendar.trips_per_day_of_month(trips),
        zone_plans.borough_pickup_counts(trips, lookup),
        durations.vendor_trip_counts(trips),
    ):
        total = table.agg(F.sum("n_trips"), F.sum("pct")).first()
        assert total[0] == n and abs(total[1] - 100.0) < 1e-9
    non_null = trips.where("PULocationID IS NOT NULL").count()
    assert zone_plans.pickups_per_id(trips).agg(F.sum("n_trips")).first()[0] == non_null
    assert routes.od_pair_counts(trips).agg(F.sum("n_trips")).first()[0] == n
    assert routes.borough_flow_matrix(trips, lookup).agg(F.sum("n_trips")).first()[0] == n
    assert durations.duration_hour_histogram(trips).agg(F.sum("n_trips")).first()[0] == n
    assert routes.trip_zone_labels(trips, lookup).count() == n
    copies = quality.exact_duplicate_trips(trips).agg(F.sum(F.col("n_copies") - 1)).first()[0] or 0
    assert copies == n - trips.distinct().count()
