"""Late lines, merging and the raw report on hand-made feeds (all lines are invented)."""

import os

from cabstat.plans import feed, report
from cabstat.schema import TRIP_LINE_SCHEMA, ZONE_SCHEMA
from cabstat.sources.zone_csv import read_zone_csv, write_zone_csv
from tests.compare import plan_text
from tests.test_ingest import _line
from tests.trips import trips, zones


def _lines(spark, rows):
    return spark.createDataFrame(rows, TRIP_LINE_SCHEMA)


def test_late_lines_do_not_depend_on_blocks(spark):
    times = ["05 10:00:00", "04 10:00:00", "04 09:59:59", "08 00:00:00", "x", "05 12:00:00.5", "08 01:00:00"]
    lines = _lines(spark, [_line(i, tpep_pickup_datetime=f"2025-11-{t}") for i, t in enumerate(times, 2)] * 2)
    results = [sorted(map(tuple, feed.late_trip_lines(lines, size).collect())) for size in (1, 2, 3, 100)]
    # Exactly one day behind isn't late, and the unreadable line 6 measures nothing.
    assert [row[1] for row in results[0]] == [4, 7]
    assert all(result == results[0] for result in results)


def test_merging_the_same_feed_again_adds_nothing(spark):
    held = trips(spark, [{"VendorID": 2, "tpep_pickup_datetime": "2025-11-05 10:00:00", "PULocationID": 148}] * 2)
    lines = _lines(spark, [_line(4, DOLocationID=""), _line(3, fare_amount="1"), _line(2, fare_amount="7"), _line(2, fare_amount="7")])
    merged = feed.merge_feed(held, lines)
    # Line 4 is the held trip: no dropoff place on either side. Lines 2 and 3 are one new trip.
    assert [(r.line_no, r.fare_amount) for r in merged.where("line_no IS NOT NULL").collect()] == [(2, 7.0)]
    assert merged.count() == 3
    assert feed.merge_feed(merged, lines).count() == 3


def test_raw_report(spark, scratch):
    lookup = zones(spark, [(1, "B", 'the "b\\', "s"), (2, "B", None, "s"), (3, "B", "a, b", "s")])
    names = read_zone_csv(spark, write_zone_csv(lookup, f"{scratch}/zones"), schema=ZONE_SCHEMA)
    lines = _lines(spark, [_line(i, PULocationID=z) for i, z in enumerate(["1", "1", "3", "2", "3", "9"], 2)])
    row = report.raw_files_report(lines, names).first()
    assert (row.n_trips, row.busiest_zone, row.busiest_zone_trips) == (6, "a, b", 2)
    assert (row.least_frequent_zone, row.least_frequent_zone_trips) == (None, 1)
    empty = report.raw_files_report(_lines(spark, []), names).first()
    assert tuple(empty) == (0, 0, None, None, None, None, None, None)


def test_a_small_delivery_does_not_shuffle_the_trip_table(spark, scratch):
    trips(spark, [{"tpep_pickup_datetime": "2025-11-05 10:00:00", "PULocationID": i} for i in range(50)]).write.parquet(f"{scratch}/t")
    held, lines = spark.read.parquet(f"{scratch}/t"), _lines(spark, [_line(2)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(feed.new_trips(held, lines))
        many = feed.new_trips(held, lines, max_broadcast_rows=0)
        assert "SortMergeJoin" not in text and "SortMergeJoin" in plan_text(many)
        assert many.count() == feed.new_trips(held, lines).count() == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_appending_leaves_the_table_files_as_they_are(spark, scratch):
    feed.with_origin(trips(spark, [{"tpep_pickup_datetime": "2025-11-05 10:00:00"}])).write.parquet(f"{scratch}/t")
    before = {f for f in os.listdir(f"{scratch}/t") if f.startswith("part")}
    for _ in range(2):
        feed.append_feed(f"{scratch}/t", _lines(spark, [_line(2), _line(3)]))
        assert before < set(os.listdir(f"{scratch}/t")) and spark.read.parquet(f"{scratch}/t").count() == 2
