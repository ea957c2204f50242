"""Looking for copies of whole records: rows are dealt out before any task keeps them."""

from pyspark.sql import DataFrameWriter

from cabstat.operators.lookup import ZoneLookup
from cabstat.plans import cleaning, publish, quality
from tests.compare import plan_text
from tests.trips import trips, zones

TRIP = {"PULocationID": 1, "DOLocationID": 1, "tpep_pickup_datetime": "2025-11-03 08:00", "tpep_dropoff_datetime": "2025-11-03 09:00"}


def assert_dealt_out_once(plan):
    tree = plan.split("\n\n")[0]
    assert tree.count(" Exchange ") == 1 and "Aggregate" in tree
    assert "Aggregate" not in tree[tree.index(" Exchange "):]


def test_duplicates_are_counted_after_the_only_shuffle(spark):
    found = quality.exact_duplicate_trips(trips(spark, [TRIP] * 3 + [{**TRIP, "fare_amount": 1.0}]))
    assert_dealt_out_once(plan_text(found))
    assert [r.n_copies for r in found.collect()] == [3]


def test_clean_trips_are_made_distinct_after_the_only_shuffle(spark, scratch, monkeypatch):
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: plans.append(plan_text(self._df)) or write(self, path))
    lookup = ZoneLookup.of(zones(spark, [(1, "Queens", "Jamaica Bay", "Boro Zone")]))
    rows = [TRIP] * 3 + [{**TRIP, "fare_amount": 1.0}] + [{**TRIP, "PULocationID": None}] * 2
    found = cleaning.write_clean_month(trips(spark, rows), lookup, f"{scratch}/month")
    assert sorted(str(r.reject_reason) for r in found.collect()) == ["None", "None", "unknown_zone"]
    assert len(plans) == 2
    for plan in plans:
        assert_dealt_out_once(plan)


def test_publishable_trips_are_shuffled_whole_only_once(spark):
    lookup = ZoneLookup.of(zones(spark, [(1, "Queens", "Jamaica Bay", "Boro Zone"), (2, "Bronx", "City Island", "Boro Zone")]))
    at = lambda end, hour, n: [{**TRIP, "DOLocationID": end, "tpep_pickup_datetime": f"2025-11-03 {hour}:00", "fare_amount": float(k)} for k in range(n)]
    found = publish.publishable_trip_counts(trips(spark, at(1, 10, 12) * 2 + at(2, 10, 6) + at(None, 10, 11) + at(2, 11, 5)), lookup)
    tree = plan_text(found).split("\n\n")[0]
    assert tree.count("Scan ExistingRDD") - tree.count("BroadcastExchange") == 1
    got = sorted((r.level, r.period_start.hour, r.pickup_place, r.dropoff_place, r.n_trips) for r in found.collect())
    assert got == [(1, 10, "1", "1", 12), (2, 10, "Queens", "Unknown", 11), (3, 0, "Queens", "Bronx", 11)]
