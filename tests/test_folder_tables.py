"""Tables stored as a folder of files, and text that needs care when read."""

import pytest

from cabstat import jobs
from cabstat.functions.parse import parse_clean
from cabstat.sources.zone_csv import read_zone_csv, write_zone_csv
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

STREAMS = [
    jobs.stream_ingest_trips, jobs.stream_trips_per_date, jobs.stream_zone_counts_upsert, jobs.stream_longest_trip,
    jobs.stream_top_pickup_zones, jobs.stream_trips_on_day, jobs.stream_ingest_trip_lines,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest tables, each as a folder of three files."""
    path = str(tmp_path_factory.mktemp("tables"))
    for name in ("trips", "zones", "trip_lines"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_a_folder_like_a_file(spark, folder, job):
    one_file = job(spark, tables_dir("sf0.001")).collect()
    assert one_file
    assert_same_rows(job(spark, folder).collect(), one_file)


def test_a_missing_table_raises(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_ingest_trips(spark, scratch)


def test_zone_names_survive_the_csv_file(spark, scratch):
    # Names made up to hold every character that CSV treats specially.
    rows = [(1, "A", 'say "hi", there', "x"), (2, "B", "ends in \\", "y"), (3, "C, D", "two\nlines", "z")]
    zones = spark.createDataFrame(rows, "LocationID long, Borough string, Zone string, service_zone string")
    found = read_zone_csv(spark, write_zone_csv(zones, f"{scratch}/zones"))
    assert sorted(tuple(r) for r in found.collect()) == rows


def test_fields_that_end_in_a_line_break_are_bad(spark):
    # Made-up fields with a stray carriage return or line feed.
    rows = spark.createDataFrame([("12\r", "9.50\n", "2025-11-15 10:00:00\r"), ("12", "9.50", "2025-11-15 10:00:00")], "i string, d string, t string")
    parsed = rows.select(parse_clean(rows.i, "int"), parse_clean(rows.d, "double"), parse_clean(rows.t, "timestamp_ntz")).collect()
    assert [sum(v is not None for v in r) for r in parsed] == [0, 3]


def test_empty_tables_give_empty_results(spark, scratch):
    for name in ("trips", "trip_lines"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.rewrite_by_pickup_date, jobs.parse_trip_lines, jobs.trip_line_rejects):
        assert job(spark, scratch).count() == 0
