"""Job entry points: ``job(spark, tables_dir) -> DataFrame``.

Each loads ``trips``, ``zones``, ``trip_lines`` or ``trip_reports`` from ``tables_dir`` (one
``<table>.parquet`` each) and runs one analysis. Jobs that write take an optional
``out_dir``; by default they write to a new folder under the session's shared
``spark.checkpoint.dir`` (see ``cabstat.workspace``), never to a machine-local path.
Run one from the command line with ``python -m cabstat <job> <tables_dir>``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstat.operators.lookup import ZoneLookup
from cabstat.plans import (
    approx, basics, breaks, calendar, cleaning, demand, durations, fares, feed, forecast, ingest, layout, near_equal, outliers,
    place_time, publish, quality, report, reports, routes, summaries, waiting, zone_forecast, zones,
)
from cabstat.schema import ZONE_SCHEMA
from cabstat.sources.tables import TRIPS, ZONES, read_trip_lines, read_trip_reports, read_trips, read_zones, table_path
from cabstat.sources.zone_csv import read_zone_csv, write_zone_csv
from cabstat.streaming import jobs as streaming_jobs
from cabstat.streaming import quiet
from cabstat.workspace import run_folder


def _lookup(spark: SparkSession, tables_dir: str) -> ZoneLookup:
    return ZoneLookup.of(read_zones(spark, tables_dir))


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_folder(spark, job)


# --- file layout -------------------------------------------------------------------


def repartition_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_files: int = 4
) -> DataFrame:
    folder = _out(spark, "repartition_report", out_dir)
    return layout.repartition_report(spark, read_trips(spark, tables_dir), folder, n_files)


def output_file_listing(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_files: int = 4
) -> DataFrame:
    folder = _out(spark, "output_file_listing", out_dir)
    return layout.output_file_listing(spark, read_trips(spark, tables_dir), folder, n_files)


def rewrite_by_pickup_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "rewrite_by_pickup_date", out_dir)
    return layout.rewrite_by_pickup_date(spark, read_trips(spark, tables_dir), folder)


def zone_csv_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "zone_csv_load", out_dir)
    return layout.zone_csv_load(spark, read_zones(spark, tables_dir), folder)


def monthly_trip_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_files: int = 4
) -> DataFrame:
    folder = _out(spark, "monthly_trip_report", out_dir)
    return report.run_monthly_report(
        spark, table_path(tables_dir, TRIPS), table_path(tables_dir, ZONES), folder, n_files
    )


def trips_by_place_and_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "trips_by_place_and_time", out_dir)
    return place_time.file_spans(spark, place_time.rewrite_by_place_and_time(read_trips(spark, tables_dir), folder))


# --- repeated, waiting and reported trips ------------------------------------------


def near_equal_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_equal.near_equal_trips(read_trips(spark, tables_dir))


def idle_before_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waiting.idle_before_pickup(read_trips(spark, tables_dir))


def range_summaries(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, month: str = cleaning.REPORT_MONTH
) -> DataFrame:
    """Stores a summary per date, then answers every range of the month from these alone."""
    folder = summaries.write_daily_summaries(read_trips(spark, tables_dir), _out(spark, "daily_summaries", out_dir))
    return summaries.summarize_ranges(summaries.read_daily_summaries(spark, folder), summaries.ranges_within(spark, month))


def corrected_daily_totals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, days_per_run: int = 14
) -> DataFrame:
    """Applies all reports in order of arrival, some days of deliveries at a time."""
    folder = _out(spark, "daily_totals", out_dir)
    received = read_trip_reports(spark, tables_dir)
    run = F.floor(F.unix_date(F.to_date("received_at")) / days_per_run)
    for (number,) in sorted(received.select(run).distinct().collect()):
        reports.apply_reports(received.where(run == number), folder)
    return reports.read_daily_totals(spark, folder)


def reconcile_trip_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconcile_trip_reports(read_trip_reports(spark, tables_dir), read_trips(spark, tables_dir))


def demand_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breaks.demand_breaks(read_trips(spark, tables_dir))


def publishable_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.publishable_trip_counts(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_forecast.zone_demand_forecast(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


# --- raw feed ingest ---------------------------------------------------------------


def parse_trip_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes both tables, ``trips`` and ``quarantine``, and returns the first."""
    folder = _out(spark, "trip_lines", out_dir)
    lines = read_trip_lines(spark, tables_dir)
    ingest.write_quarantine(lines, f"{folder}/quarantine")
    return spark.read.parquet(ingest.write_trip_table(lines, f"{folder}/trips"))


def trip_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "trip_line_rejects", out_dir)
    return spark.read.parquet(ingest.write_quarantine(read_trip_lines(spark, tables_dir), folder))


def late_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_trip_lines(read_trip_lines(spark, tables_dir))


def merge_feed_into_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "merged_trips", out_dir)
    feed.with_origin(read_trips(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    feed.append_feed(folder, read_trip_lines(spark, tables_dir))
    return spark.read.parquet(folder)


def raw_files_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    csv = write_zone_csv(read_zones(spark, tables_dir), _out(spark, "zone_csv", out_dir))
    return report.raw_files_report(read_trip_lines(spark, tables_dir), read_zone_csv(spark, csv, schema=ZONE_SCHEMA))


# --- cleaning, demand and forecasts ------------------------------------------------


def clean_month_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "clean_month_trips", out_dir)
    return cleaning.write_clean_month(read_trips(spark, tables_dir), _lookup(spark, tables_dir), folder)


def fare_per_mile_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.fare_per_mile_outliers(read_trips(spark, tables_dir))


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.monthly_zone_revenue(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def trips_under_way_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.trips_under_way_per_date(read_trips(spark, tables_dir))


def zone_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.zone_hour_demand(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def trip_duration_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "duration_model", out_dir)
    return forecast.last_week_forecast(read_trips(spark, tables_dir), folder)


# --- calendar ----------------------------------------------------------------------


def trips_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trips_on_day(read_trips(spark, tables_dir))


def trips_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trips_on_date(read_trips(spark, tables_dir))


def trips_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trips_per_date(read_trips(spark, tables_dir))


def trips_per_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trips_per_day_of_month(read_trips(spark, tables_dir))


def trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trips_per_month(read_trips(spark, tables_dir))


def trips_per_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trips_per_hour_of_day(read_trips(spark, tables_dir))


def payment_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.payment_type_summary(read_trips(spark, tables_dir))


def distinct_locations_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.distinct_locations_per_date(read_trips(spark, tables_dir))


def longest_trip_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.longest_trip_per_date(read_trips(spark, tables_dir))


def daily_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.daily_location_counts(read_trips(spark, tables_dir))


def busiest_zone_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.busiest_zone_per_date(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def trips_on_day_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trips_on_day_by_borough(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


# --- durations ---------------------------------------------------------------------


def trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.trip_durations(read_trips(spark, tables_dir))


def trip_hours_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.trip_hours_rounded(read_trips(spark, tables_dir))


def epoch_pickup_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.epoch_pickup_seconds(read_trips(spark, tables_dir))


def longest_trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.longest_trip_hours(read_trips(spark, tables_dir))


def longest_trip_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.longest_trip_detail(read_trips(spark, tables_dir))


def longest_trips_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.longest_trips_top_k(read_trips(spark, tables_dir))


def longest_trip_per_pickup_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.longest_trip_per_pickup_location(read_trips(spark, tables_dir))


def negative_duration_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.negative_duration_trips(read_trips(spark, tables_dir))


def duration_hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.duration_hour_histogram(read_trips(spark, tables_dir))


def highest_fare_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.highest_fare_trip(read_trips(spark, tables_dir))


def vendor_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.vendor_trip_counts(read_trips(spark, tables_dir))


# --- locations and zones -----------------------------------------------------------


def pickup_counts_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.pickup_counts_by_location(read_trips(spark, tables_dir))


def dropoff_counts_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.dropoff_counts_by_location(read_trips(spark, tables_dir))


def zone_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_pickup_counts(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def least_frequent_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.least_frequent_zone(spark, read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def rarest_zones_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.rarest_zones_with_ties(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def least_frequent_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.least_frequent_location(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.top_pickup_zones(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def top_dropoff_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.top_dropoff_zones(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def location_rank_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.location_rank_with_ties(read_trips(spark, tables_dir))


def zone_pickup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_pickup_coverage(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def borough_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.borough_pickup_counts(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def top_zones_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.top_zones_per_borough(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def rarest_location_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.rarest_location_per_borough(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def rarest_zone_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.rarest_zone_per_month(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


# --- routes ------------------------------------------------------------------------


def od_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.od_pair_counts(read_trips(spark, tables_dir))


def top_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.top_od_pairs(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.borough_flow_matrix(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def trip_zone_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.trip_zone_labels(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


# --- profiles and checks -----------------------------------------------------------


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dataset_summary(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def trip_column_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_column_nulls(read_trips(spark, tables_dir))


def shared_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_zone_names(read_zones(spark, tables_dir))


def unmatched_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_pickup_locations(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def exact_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicate_trips(read_trips(spark, tables_dir))


# --- bounded-memory estimates ------------------------------------------------------


def approx_distinct_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_pickup_locations(read_trips(spark, tables_dir))


def approx_distinct_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_od_pairs(read_trips(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(read_trips(spark, tables_dir))


def approx_median_duration_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_median_duration_per_zone(read_trips(spark, tables_dir))


def approx_top_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_pickup_locations(read_trips(spark, tables_dir))


# --- streaming ---------------------------------------------------------------------
# The stream jobs take the table ``<table>.parquet`` in ``tables_dir``, one file or a folder
# of files, as their landing folder, keep progress and results under a fresh shared folder, process
# everything available and stop. For a live feed, call ``cabstat.streaming.jobs`` with
# the feed's landing folder and ``available_now=False``.


def _stream_folders(
    spark: SparkSession, job: str, tables_dir: str, table: str, out_dir: str | None
) -> "streaming_jobs.StreamFolders":
    base = _out(spark, job, out_dir)
    path = table_path(tables_dir, table)
    files = spark.read.parquet(path).inputFiles()  # raises if there is nothing to read
    one_file = len(files) == 1 and re.search(rf"(?<!/{table}\.parquet)/{table}\.parquet$", files[0])
    return streaming_jobs.StreamFolders(
        landing_dir=tables_dir if one_file else path,
        checkpoint_dir=f"{base}/checkpoint",
        sink_dir=f"{base}/sink",
        glob=f"{table}.parquet" if one_file else "*",
    )


def stream_ingest_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folders = _stream_folders(spark, "stream_ingest_trips", tables_dir, "trips", out_dir)
    return streaming_jobs.ingest_trips(spark, folders)


def stream_trips_per_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folders = _stream_folders(spark, "stream_trips_per_date", tables_dir, "trips", out_dir)
    return streaming_jobs.trips_per_date(spark, folders)


def stream_zone_counts_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folders = _stream_folders(spark, "stream_zone_counts_upsert", tables_dir, "trips", out_dir)
    return streaming_jobs.zone_counts_upsert(spark, folders, read_zones(spark, tables_dir))


def stream_longest_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folders = _stream_folders(spark, "stream_longest_trip", tables_dir, "trips", out_dir)
    return streaming_jobs.longest_trip(spark, folders)


def stream_top_pickup_zones(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folders = _stream_folders(spark, "stream_top_pickup_zones", tables_dir, "trips", out_dir)
    return streaming_jobs.top_pickup_zones(spark, folders, read_zones(spark, tables_dir))


def stream_trips_on_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folders = _stream_folders(spark, "stream_trips_on_day", tables_dir, "trips", out_dir)
    return streaming_jobs.trips_on_day(spark, folders)


def stream_quiet_zones(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return quiet.quiet_zones(spark, _stream_folders(spark, "stream_quiet_zones", tables_dir, "trips", out_dir))


def stream_hourly_counts_watermark(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    folders = _stream_folders(spark, "stream_hourly_counts_watermark", tables_dir, "trips", out_dir)
    return streaming_jobs.hourly_counts_watermark(spark, folders)


def stream_ingest_trip_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folders = _stream_folders(spark, "stream_ingest_trip_lines", tables_dir, "trip_lines", out_dir)
    return streaming_jobs.accepted_trip_lines(spark, streaming_jobs.ingest_trip_lines(spark, folders))


# --- single-step building blocks ---------------------------------------------------


def trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir)


def partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.partition_spread(read_trips(spark, tables_dir))


def overwrite_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "overwrite_round_trip", out_dir)
    return basics.overwrite_round_trip(spark, read_trips(spark, tables_dir), folder)


def view_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.view_round_trip(spark, read_zones(spark, tables_dir))


def zone_counts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.zone_counts_sql(spark, read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def pickup_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.pickup_projection(read_trips(spark, tables_dir))


def with_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.with_duration(read_trips(spark, tables_dir))


def pickups_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.pickups_on_day(read_trips(spark, tables_dir))


def pickups_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.pickups_on_date(read_trips(spark, tables_dir))


def zone_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.zone_by_id(read_zones(spark, tables_dir))


def pickup_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.pickup_zone_names(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def pickup_zone_names_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.pickup_zone_names_or_default(read_trips(spark, tables_dir), _lookup(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.row_count(read_trips(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.table_shape(read_trips(spark, tables_dir))


def longest_exact_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.longest_exact_duration(read_trips(spark, tables_dir))


def pickup_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.pickup_id_counts(read_trips(spark, tables_dir))


def distinct_pickup_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.distinct_pickup_ids(read_trips(spark, tables_dir))


def smallest_pickup_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.smallest_pickup_count(read_trips(spark, tables_dir))


def day_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.day_share(read_trips(spark, tables_dir))


def mean_file_size(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = _out(spark, "mean_file_size", out_dir)
    return basics.mean_file_size(spark, read_trips(spark, tables_dir), folder)


def rows_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.rows_per_partition(read_trips(spark, tables_dir))


def busiest_ids_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.busiest_ids_ranked(read_trips(spark, tables_dir))


def rarest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.rarest_ids(read_trips(spark, tables_dir))


def busiest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.busiest_ids(read_trips(spark, tables_dir))


def rarest_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.rarest_id(read_trips(spark, tables_dir))


def longest_trip_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.longest_trip_row(read_trips(spark, tables_dir))


def trip_line_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.line_times(read_trip_lines(spark, tables_dir))


def pickup_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.pickup_days(read_trips(spark, tables_dir))


def whole_second_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.whole_second_hours(read_trips(spark, tables_dir))


def exact_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.exact_hours(read_trips(spark, tables_dir))


def duration_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.duration_days(read_trips(spark, tables_dir))
