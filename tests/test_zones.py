"""Frequency, lookup and tie rules on hand-made trips and zones."""

from cabstat.operators.lookup import ZoneLookup
from cabstat.plans import quality, zones as zone_plans
from tests.trips import trips, zones


def _pickups(spark, counts):
    rows = []
    for location, n in counts.items():
        rows += [{"tpep_pickup_datetime": "2025-11-05 10:00:00", "PULocationID": location}] * n
    return trips(spark, rows)


def test_counting_by_name_and_by_id_give_different_answers(spark):
    z = zones(spark, [(1, "B1", "A", "s"), (2, "B1", "A", "s"), (3, "B2", "B", "s"), (4, "B2", "C", "s")])
    t = _pickups(spark, {1: 1, 2: 3, 3: 2})
    by_name = zone_plans.least_frequent_zone(spark, t, z).first()
    assert (by_name.zone, by_name.n_trips) == ("B", 2)
    by_id = zone_plans.least_frequent_location(t, ZoneLookup.of(z)).first()
    assert (by_id.pu_location_id, by_id.zone, by_id.n_trips) == (1, "A", 1)


def test_ties_and_null_keys(spark):
    z = zones(spark, [(1, "B", "x", "s"), (2, "B", "y", "s"), (3, "B", "z", "s")])
    t = _pickups(spark, {1: 1, 2: 1, 3: 4, None: 3})
    lookup = ZoneLookup.of(z)
    ties = sorted(r.zone for r in zone_plans.rarest_zones_with_ties(t, lookup).collect())
    assert ties == ["x", "y"]
    assert zone_plans.least_frequent_location(t, lookup).first().pu_location_id == 1
    assert zone_plans.pickup_counts_by_location(t).count() == 4
    top = zone_plans.top_pickup_zones(t, lookup).collect()
    assert [(r.rank, r.pu_location_id) for r in top] == [(1, 3), (2, 1), (3, 2)]


def test_lookup_defaults_and_null_names(spark):
    z = zones(spark, [(1, "B", None, "s"), (2, "B", "two", "s")])
    t = _pickups(spark, {1: 5, 2: 4, 7: 3})
    top = {r.pu_location_id: r.zone for r in zone_plans.top_pickup_zones(t, ZoneLookup.of(z)).collect()}
    assert top == {1: None, 2: "two", 7: "Unknown"}
    rare = zone_plans.least_frequent_location(t, ZoneLookup.of(z)).first()
    assert (rare.pu_location_id, rare.zone) == (7, "Not found")


def test_null_zone_name_is_its_own_group_and_sorts_first(spark):
    z = zones(spark, [(1, "B", None, "s"), (2, "B", "a", "s")])
    t = _pickups(spark, {1: 2, 2: 2})
    best = zone_plans.least_frequent_zone(spark, t, z).first()
    assert (best.zone, best.n_trips) == (None, 2)


def test_competition_ranks_share_and_skip(spark):
    t = _pickups(spark, {1: 5, 2: 3, 3: 3, 4: 1})
    ranks = {r.pu_location_id: (r.rank, r.rank_from_rarest) for r in zone_plans.location_rank_with_ties(t).collect()}
    assert ranks == {1: (1, 4), 2: (2, 2), 3: (2, 2), 4: (4, 1)}


def test_coverage_lists_zones_without_pickups(spark):
    z = zones(spark, [(1, "B", "one", "s"), (2, "B", "two", "s")])
    t = _pickups(spark, {1: 2, 9: 1, None: 1})
    cover = {r.location_id: r.n_trips for r in zone_plans.zone_pickup_coverage(t, z).collect()}
    assert cover == {1: 2, 2: 0}
    unmatched = {r.pu_location_id: (r.n_trips, r.pct) for r in quality.unmatched_pickup_locations(t, ZoneLookup.of(z)).collect()}
    assert unmatched == {9: (1, 25.0), None: (1, 25.0)}


def test_lookup_too_large_to_broadcast_falls_back_to_a_shuffle_join(spark):
    z = zones(spark, [(1, "B", "one", "s"), (2, "B", "two", "s"), (3, "B", "three", "s")])
    lookup = ZoneLookup.of(z, max_broadcast_rows=2)
    assert not lookup.broadcast
    t = _pickups(spark, {1: 2, 3: 1})
    top = {r.pu_location_id: r.zone for r in zone_plans.top_pickup_zones(t, lookup).collect()}
    assert top == {1: "one", 3: "three"}
    assert ZoneLookup.of(z).broadcast


def test_lookup_with_oversized_names_is_not_broadcast(spark):
    z = zones(spark, [(1, "B", "x" * 5000, "s"), (2, "B", "y", "s")])
    assert not ZoneLookup.of(z, max_broadcast_bytes=4096).broadcast
    assert ZoneLookup.of(z).broadcast
