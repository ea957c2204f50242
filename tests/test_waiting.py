"""Time since the last dropoff in a zone, whatever the size of a block."""

import datetime as dt
import random

import pytest

from cabstat.plans.waiting import idle_before_pickup
from tests.trips import trips

START = dt.datetime(2025, 11, 3)


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(2)
    at = lambda: START + dt.timedelta(minutes=chance.randint(0, 3000) / 2)
    rows = []
    for _ in range(400):
        pickup = at()
        dropoff = chance.choice([None, pickup, pickup - dt.timedelta(hours=1), at(), at(), pickup + dt.timedelta(minutes=10)])
        rows.append({"PULocationID": chance.choice([148, 148, 5, 6, None]), "DOLocationID": chance.choice([148, 148, 5, None]),
                     "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff})
    return rows + rows[:20] + [{"PULocationID": 148, "tpep_pickup_datetime": dt.datetime(2008, 1, 1)}]


@pytest.mark.parametrize("minutes", [1, 10, 100_000])
def test_equals_looking_at_every_dropoff(spark, rows, minutes):
    freed = [(r["DOLocationID"], r["tpep_dropoff_datetime"]) for r in rows if r.get("tpep_dropoff_datetime") and r["tpep_dropoff_datetime"] > r["tpep_pickup_datetime"]]
    expected = []
    for r in rows:
        zone, pickup = r["PULocationID"], r["tpep_pickup_datetime"]
        last = max((at for place, at in freed if zone is not None and place == zone and at <= pickup), default=None)
        expected.append((str(zone), pickup, str(last), last and (pickup - last).total_seconds() / 60))
    found = [(str(r.PULocationID), r.tpep_pickup_datetime, str(r.last_dropoff), r.minutes_since_dropoff) for r in idle_before_pickup(trips(spark, rows), minutes).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {last for _, _, last, _ in found} > {"None"}
