"""Physical plans: pruned scans, broadcast lookups, top-k without sorting, no Python."""

import pytest

from cabstat import jobs
from tests.compare import plan_text as plan
from tests.conftest import tables_dir

READ_ONLY_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "cabstat.jobs"
    and "out_dir" not in getattr(jobs, name).__code__.co_varnames
]


def _trips_read_schema(text: str) -> str:
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "tpep_" in line]
    return schemas[0] if schemas else ""


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_the_columns_used(spark):
    text = plan(jobs.trips_on_day(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in text
    text = plan(jobs.top_pickup_zones(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<PULocationID:int>" in text


def test_lookup_is_broadcast_and_counting_comes_first(spark):
    text = plan(jobs.trip_zone_labels(spark, tables_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 2
    text = plan(jobs.borough_flow_matrix(spark, tables_dir("sf0.001")))
    # Trips are aggregated per id pair before either lookup join.
    assert text.index("HashAggregate") < text.index("BroadcastHashJoin")


def test_top_k_does_not_sort_everything(spark):
    for job in (jobs.top_pickup_zones, jobs.longest_trip_detail, jobs.longest_trips_top_k):
        assert "TakeOrderedAndProject" in plan(job(spark, tables_dir("sf0.001")))


def test_per_group_extremes_aggregate_partially_instead_of_windowing_raw_rows(spark):
    text = plan(jobs.longest_trip_per_pickup_location(spark, tables_dir("sf0.001")))
    assert "Window" not in text
    assert "partial_min" in text


def test_approx_jobs_use_mergeable_partial_aggregates(spark):
    for job in (jobs.approx_median_duration_per_zone, jobs.approx_top_pickup_locations):
        text = plan(job(spark, tables_dir("sf0.001")))
        assert "ObjectHashAggregate" in text


def test_calendar_date_filter_reaches_the_scan_as_a_range(spark):
    text = plan(jobs.pickups_on_date(spark, tables_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed
    assert "LessThan(tpep_pickup_datetime" in pushed
