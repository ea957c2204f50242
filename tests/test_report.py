"""The monthly report equals the single answers, and fails whole rather than partly."""

import os

import pytest

from cabstat import jobs
from cabstat.operators.lookup import ZoneLookup
from cabstat.plans import report, zones
from cabstat.schema import ZONE_SCHEMA
from cabstat.sources.tables import read_trips, read_zones
from cabstat.sources.zone_csv import read_zone_csv, write_zone_csv
from tests.conftest import tables_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_equals_single_jobs(spark, scratch, tables):
    folder = tables_dir(tables)
    row = report.run_monthly_report(
        spark, f"{folder}/trips.parquet", f"{folder}/zones.parquet", f"{scratch}/rewrite"
    ).first()
    rewrite = jobs.repartition_report(spark, folder, out_dir=f"{scratch}/again").first()
    day = jobs.trips_on_day(spark, folder).first()
    rarest = jobs.least_frequent_zone(spark, folder).first()
    assert row.n_rows == rewrite.n_rows
    assert abs(row.avg_mib - rewrite.avg_mib) < 1e-3
    assert (row.n_trips_day_15, row.pct_day_15) == (day.n_trips, day.pct)
    assert row.longest_trip_hours == jobs.longest_trip_hours(spark, folder).first().duration_hours
    assert (row.least_frequent_zone, row.least_frequent_zone_trips) == (rarest.zone, rarest.n_trips)


def test_a_failing_part_fails_the_report(spark, scratch):
    folder = tables_dir("sf0.001")
    trips = spark.read.parquet(f"{folder}/trips.parquet")
    broken_zones = spark.read.parquet(f"{folder}/zones.parquet").drop("Zone")
    with pytest.raises(Exception):
        report.monthly_trip_report(spark, trips, broken_zones, f"{scratch}/rewrite").collect()


def test_zone_lookup_from_csv_gives_the_same_answers(spark, scratch):
    folder = tables_dir("sf0.001")
    csv = write_zone_csv(read_zones(spark, folder), f"{scratch}/zones.csv")
    lookup, trips = read_zone_csv(spark, csv, schema=ZONE_SCHEMA), read_trips(spark, folder)
    assert lookup.schema == ZONE_SCHEMA
    assert zones.least_frequent_zone(spark, trips, lookup).collect() == jobs.least_frequent_zone(spark, folder).collect()
    assert zones.top_pickup_zones(trips, ZoneLookup.of(lookup)).collect() == jobs.top_pickup_zones(spark, folder).collect()
    monthly = report.run_monthly_report(spark, f"{folder}/trips.parquet", csv, f"{scratch}/rewrite").first()
    assert monthly.least_frequent_zone == jobs.least_frequent_zone(spark, folder).first().zone


def test_mean_file_size_is_that_of_the_written_files(spark, scratch):
    mean = jobs.mean_file_size(spark, tables_dir("sf0.001"), out_dir=f"{scratch}/out").first()[0]
    sizes = [os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(f"{scratch}/out") for f in files if f.endswith(".parquet")]
    assert len(sizes) == 4 and mean == pytest.approx(sum(sizes) / 4 / 1_048_576)
