"""Near-equal rides against comparing every pair."""

import datetime as dt
import random

import pytest

from cabstat.plans.near_equal import near_equal_trips
from tests.trips import trips

START = dt.datetime(2025, 11, 3, 8)


def by_all_pairs(rows, seconds):
    records = {tuple(sorted(r.items(), key=lambda i: i[0])) for r in rows}
    key = lambda r: (r["VendorID"], r["PULocationID"], r["DOLocationID"], r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"])
    records = [dict(r) for r in records]
    records = [r for r in records if None not in key(r)]
    limit, found = dt.timedelta(seconds=seconds), []
    for a in records:
        n = sum(
            a is not b and key(a)[:3] == key(b)[:3] and abs(key(a)[3] - key(b)[3]) <= limit and abs(key(a)[4] - key(b)[4]) <= limit
            for b in records
        )
        if n:
            found.append((*key(a), a["total_amount"], n))
    return sorted(found)


@pytest.mark.parametrize("seconds", [1, 60])
def test_equals_comparing_every_pair(spark, seconds):
    chance = random.Random(seconds)
    rows = []
    for _ in range(500):
        pickup = START + dt.timedelta(seconds=chance.randint(-200, 200) * seconds / 2)
        rows.append({
            "VendorID": chance.choice([1, 2]), "PULocationID": chance.choice([148, 148, 148, 7, None]), "DOLocationID": chance.choice([9, 9, None]),
            "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": chance.choice([None, *[pickup + dt.timedelta(seconds=s * seconds / 2) for s in range(5)]]),
            "total_amount": chance.choice([5.0, -5.0]),
        })
    rows += rows[:60]
    found = near_equal_trips(trips(spark, rows), seconds).collect()
    as_row = lambda r: (r.VendorID, r.PULocationID, r.DOLocationID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.total_amount, r.n_near)
    assert sorted(map(as_row, found)) == by_all_pairs(rows, seconds) != []


def test_many_records_of_one_moment_make_no_pairs(spark):
    row = {"PULocationID": 148, "DOLocationID": 9, "tpep_pickup_datetime": START, "tpep_dropoff_datetime": START}
    found = near_equal_trips(trips(spark, [{**row, "total_amount": float(n)} for n in range(3000)]))
    assert {(r.n_near) for r in found.collect()} == {2999} and found.count() == 3000


def test_exact_copies_are_one_record(spark):
    row = {"PULocationID": 1, "DOLocationID": 2, "tpep_pickup_datetime": START, "tpep_dropoff_datetime": START}
    assert near_equal_trips(trips(spark, [row] * 5)).count() == near_equal_trips(trips(spark, [])).count() == 0


def test_moments_and_records_are_each_shuffled_once(spark, scratch):
    trips(spark, [{"PULocationID": 1, "DOLocationID": 2, "tpep_pickup_datetime": START, "tpep_dropoff_datetime": START, "total_amount": n} for n in (1.0, 2.0)]).write.parquet(f"{scratch}/trips")
    found = near_equal_trips(spark.read.parquet(f"{scratch}/trips"))
    assert found.count() == 2 == len(found.collect())
    final = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final and final.count("FileScan parquet") == 2
