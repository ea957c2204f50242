"""Daily totals kept up to date delivery by delivery, against a full recount."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

from cabstat.plans.reports import apply_reports, read_daily_totals

SCHEMA = "trip_id long, revision long, received_at timestamp_ntz, withdrawn boolean, tpep_pickup_datetime timestamp_ntz, total_amount double"
START = dt.datetime(2025, 11, 1)


def recount(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or latest[r[0]][1:3] <= r[1:3]:
            latest[r[0]] = r
    totals = defaultdict(lambda: [0, Decimal("0.00")])
    for r in rows:
        totals[r[4].date()]
    for _, _, _, withdrawn, pickup, amount in latest.values():
        if not withdrawn:
            totals[pickup.date()][0] += 1
            if amount is not None and amount == amount and abs(amount) != float("inf"):
                totals[pickup.date()][1] += Decimal(str(amount))
    return {d: tuple(t) for d, t in totals.items()}


def kept(spark, folder):
    return {r.pickup_date: (r.n_trips, r.revenue) for r in read_daily_totals(spark, folder).collect()}


def files(folder):
    return {date: sorted(os.listdir(f"{folder}/totals/{date}")) for date in os.listdir(f"{folder}/totals") if date.startswith("pickup")}


def test_totals_equal_a_recount_after_every_delivery(spark, scratch):
    chance = random.Random(9)
    received, before, wrote = [], {}, {}
    assert kept(spark, scratch) == {}
    for delivery in range(7):
        at = START + dt.timedelta(days=delivery)
        rows = [
            (chance.randint(1, 40), chance.randint(1, 3), at, chance.random() < 0.2, START + dt.timedelta(hours=chance.randint(0, 120)),
             chance.choice([None, float("nan"), float("inf"), -3.1, 10.25, 0.1]))
            for _ in range(12)
        ]
        # One report for each trip and revision in a delivery, and one of them twice.
        rows = list({r[:2]: r for r in rows}.values())
        rows += rows[:1]
        received += rows
        apply_reports(spark.createDataFrame(rows, SCHEMA), scratch, trips_per_shelf=15)
        now, written = kept(spark, scratch), files(scratch)
        assert now == recount(received)
        changed = {f"pickup_date={d}" for d in now if now[d] != before.get(d)}
        assert {d for d in written if written[d] != wrote.get(d)} == changed
        before, wrote = now, written
    apply_reports(spark.createDataFrame(rows, SCHEMA), scratch, trips_per_shelf=15)
    apply_reports(spark.createDataFrame(received[:12], SCHEMA), scratch, trips_per_shelf=15)
    apply_reports(spark.createDataFrame([], SCHEMA), scratch)
    assert kept(spark, scratch) == before and files(scratch) == wrote
