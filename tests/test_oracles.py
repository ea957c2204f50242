"""Every analysis that SQL can state is compared with DuckDB over the same tables."""

import pytest

from cabstat import jobs
from cabstat.plans import (
    basics, breaks, calendar, demand, durations, fares, feed, ingest, near_equal, outliers, publish, quality,
    reports, routes, waiting, zones,
)
from cabstat.streaming import jobs as streaming
from cabstat.streaming import quiet
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

CASES = {
    "trips_on_day": (jobs.trips_on_day, calendar.TRIPS_ON_DAY_SQL),
    "trips_on_date": (jobs.trips_on_date, calendar.TRIPS_ON_DATE_SQL),
    "trips_per_date": (jobs.trips_per_date, calendar.TRIPS_PER_DATE_SQL),
    "trips_per_day_of_month": (jobs.trips_per_day_of_month, calendar.TRIPS_PER_DAY_OF_MONTH_SQL),
    "trips_per_month": (jobs.trips_per_month, calendar.TRIPS_PER_MONTH_SQL),
    "trips_per_hour_of_day": (jobs.trips_per_hour_of_day, calendar.TRIPS_PER_HOUR_OF_DAY_SQL),
    "payment_type_summary": (jobs.payment_type_summary, fares.PAYMENT_TYPE_SUMMARY_SQL),
    "distinct_locations_per_date": (jobs.distinct_locations_per_date, calendar.DISTINCT_LOCATIONS_PER_DATE_SQL),
    "longest_trip_per_date": (jobs.longest_trip_per_date, calendar.LONGEST_TRIP_PER_DATE_SQL),
    "daily_location_counts": (jobs.daily_location_counts, calendar.DAILY_LOCATION_COUNTS_SQL),
    "busiest_zone_per_date": (jobs.busiest_zone_per_date, calendar.BUSIEST_ZONE_PER_DATE_SQL),
    "trips_on_day_by_borough": (jobs.trips_on_day_by_borough, calendar.TRIPS_ON_DAY_BY_BOROUGH_SQL),
    "trip_durations": (jobs.trip_durations, durations.TRIP_DURATIONS_SQL),
    "trip_hours_rounded": (jobs.trip_hours_rounded, durations.TRIP_HOURS_ROUNDED_SQL),
    "epoch_pickup_seconds": (jobs.epoch_pickup_seconds, durations.EPOCH_PICKUP_SECONDS_SQL),
    "longest_trip_hours": (jobs.longest_trip_hours, durations.LONGEST_TRIP_HOURS_SQL),
    "longest_trip_detail": (jobs.longest_trip_detail, durations.LONGEST_TRIP_DETAIL_SQL),
    "longest_trips_top_k": (jobs.longest_trips_top_k, durations.LONGEST_TRIPS_TOP_K_SQL),
    "longest_trip_per_pickup_location": (
        jobs.longest_trip_per_pickup_location,
        durations.LONGEST_TRIP_PER_PICKUP_LOCATION_SQL,
    ),
    "negative_duration_trips": (jobs.negative_duration_trips, durations.NEGATIVE_DURATION_TRIPS_SQL),
    "duration_hour_histogram": (jobs.duration_hour_histogram, durations.DURATION_HOUR_HISTOGRAM_SQL),
    "highest_fare_trip": (jobs.highest_fare_trip, durations.HIGHEST_FARE_TRIP_SQL),
    "vendor_trip_counts": (jobs.vendor_trip_counts, durations.VENDOR_TRIP_COUNTS_SQL),
    "pickup_counts_by_location": (jobs.pickup_counts_by_location, zones.PICKUP_COUNTS_BY_LOCATION_SQL),
    "dropoff_counts_by_location": (jobs.dropoff_counts_by_location, zones.DROPOFF_COUNTS_BY_LOCATION_SQL),
    "zone_pickup_counts": (jobs.zone_pickup_counts, zones.ZONE_PICKUP_COUNTS_SQL),
    "least_frequent_zone": (jobs.least_frequent_zone, zones.LEAST_FREQUENT_ZONE_SQL),
    "rarest_zones_with_ties": (jobs.rarest_zones_with_ties, zones.RAREST_ZONES_WITH_TIES_SQL),
    "least_frequent_location": (jobs.least_frequent_location, zones.LEAST_FREQUENT_LOCATION_SQL),
    "top_pickup_zones": (jobs.top_pickup_zones, zones.TOP_PICKUP_ZONES_SQL),
    "top_dropoff_zones": (jobs.top_dropoff_zones, zones.TOP_DROPOFF_ZONES_SQL),
    "location_rank_with_ties": (jobs.location_rank_with_ties, zones.LOCATION_RANK_WITH_TIES_SQL),
    "zone_pickup_coverage": (jobs.zone_pickup_coverage, zones.ZONE_PICKUP_COVERAGE_SQL),
    "borough_pickup_counts": (jobs.borough_pickup_counts, zones.BOROUGH_PICKUP_COUNTS_SQL),
    "top_zones_per_borough": (jobs.top_zones_per_borough, zones.TOP_ZONES_PER_BOROUGH_SQL),
    "rarest_location_per_borough": (jobs.rarest_location_per_borough, zones.RAREST_LOCATION_PER_BOROUGH_SQL),
    "rarest_zone_per_month": (jobs.rarest_zone_per_month, zones.RAREST_ZONE_PER_MONTH_SQL),
    "od_pair_counts": (jobs.od_pair_counts, routes.OD_PAIR_COUNTS_SQL),
    "top_od_pairs": (jobs.top_od_pairs, routes.TOP_OD_PAIRS_SQL),
    "borough_flow_matrix": (jobs.borough_flow_matrix, routes.BOROUGH_FLOW_MATRIX_SQL),
    "trip_zone_labels": (jobs.trip_zone_labels, routes.TRIP_ZONE_LABELS_SQL),
    "dataset_summary": (jobs.dataset_summary, quality.DATASET_SUMMARY_SQL),
    "shared_zone_names": (jobs.shared_zone_names, quality.SHARED_ZONE_NAMES_SQL),
    "unmatched_pickup_locations": (jobs.unmatched_pickup_locations, quality.UNMATCHED_PICKUP_LOCATIONS_SQL),
    "exact_duplicate_trips": (jobs.exact_duplicate_trips, quality.EXACT_DUPLICATE_TRIPS_SQL),
    "fare_per_mile_outliers": (jobs.fare_per_mile_outliers, outliers.FARE_PER_MILE_OUTLIERS_SQL),
    "late_trip_lines": (jobs.late_trip_lines, feed.LATE_TRIP_LINES_SQL),
    "monthly_zone_revenue": (jobs.monthly_zone_revenue, fares.MONTHLY_ZONE_REVENUE_SQL),
    "trips_under_way_per_date": (jobs.trips_under_way_per_date, demand.TRIPS_UNDER_WAY_PER_DATE_SQL),
    "zone_hour_demand": (jobs.zone_hour_demand, demand.ZONE_HOUR_DEMAND_SQL),
    "demand_breaks": (jobs.demand_breaks, breaks.DEMAND_BREAKS_SQL),
    "publishable_trip_counts": (jobs.publishable_trip_counts, publish.PUBLISHABLE_TRIP_COUNTS_SQL),
    "near_equal_trips": (jobs.near_equal_trips, near_equal.NEAR_EQUAL_TRIPS_SQL),
    "idle_before_pickup": (jobs.idle_before_pickup, waiting.IDLE_BEFORE_PICKUP_SQL),
    "reconcile_trip_reports": (jobs.reconcile_trip_reports, reports.RECONCILED_TRIP_REPORTS_SQL),
    "parquet_scan": (jobs.trip_table, basics.ALL_TRIPS_SQL),
    "repartition": (jobs.partition_spread, basics.PARTITION_SPREAD_SQL),
    "temp_view": (jobs.view_round_trip, basics.ALL_ZONES_SQL),
    "sql_query": (jobs.zone_counts_sql, zones.ZONE_PICKUP_COUNTS_SQL),
    "project_alias": (jobs.pickup_projection, basics.PICKUP_PROJECTION_SQL),
    "derive_column": (jobs.with_duration, basics.WITH_DURATION_SQL),
    "filter_day_of_month": (jobs.pickups_on_day, basics.PICKUPS_ON_DAY_SQL),
    "filter_key_equals": (jobs.zone_by_id, basics.ZONE_BY_ID_SQL),
    "filter_calendar_date": (jobs.pickups_on_date, basics.PICKUPS_ON_DATE_SQL),
    "inner_join": (jobs.pickup_zone_names, basics.PICKUP_ZONE_NAMES_SQL),
    "lookup_with_default": (jobs.pickup_zone_names_or_default, basics.PICKUP_ZONE_NAMES_OR_DEFAULT_SQL),
    "row_count": (jobs.row_count, basics.ROW_COUNT_SQL),
    "table_shape": (jobs.table_shape, basics.TABLE_SHAPE_SQL),
    "global_max": (jobs.longest_exact_duration, basics.LONGEST_EXACT_DURATION_SQL),
    "group_count": (jobs.pickup_counts_by_location, zones.PICKUP_COUNTS_BY_LOCATION_SQL),
    "value_counts": (jobs.pickup_id_counts, basics.PICKUP_ID_COUNTS_SQL),
    "distinct_count": (jobs.distinct_pickup_ids, basics.DISTINCT_PICKUP_IDS_SQL),
    "min_group_count": (jobs.smallest_pickup_count, basics.SMALLEST_PICKUP_COUNT_SQL),
    "share_of_total": (jobs.day_share, basics.DAY_SHARE_SQL),
    "rank_ordinal": (jobs.busiest_ids_ranked, basics.BUSIEST_IDS_RANKED_SQL),
    "order_limit": (jobs.rarest_ids, basics.RAREST_IDS_SQL),
    "argmax_row": (jobs.longest_trip_row, basics.LONGEST_TRIP_ROW_SQL),
    "argmin_key": (jobs.rarest_id, basics.RAREST_ID_SQL),
    "top_k": (jobs.busiest_ids, basics.BUSIEST_IDS_SQL),
    "bottom_with_ties": (jobs.rarest_zones_with_ties, zones.RAREST_ZONES_WITH_TIES_SQL),
    "to_timestamp": (jobs.trip_line_times, ingest.LINE_TIMES_SQL),
    "day_of_month": (jobs.pickup_days, basics.PICKUP_DAYS_SQL),
    "epoch_seconds": (jobs.epoch_pickup_seconds, durations.EPOCH_PICKUP_SECONDS_SQL),
    "duration_hours_whole": (jobs.whole_second_hours, basics.WHOLE_SECOND_HOURS_SQL),
    "duration_hours_exact": (jobs.exact_hours, basics.EXACT_HOURS_SQL),
    "unit_convert": (jobs.duration_days, basics.DURATION_DAYS_SQL),
    "round_value": (jobs.trip_hours_rounded, durations.TRIP_HOURS_ROUNDED_SQL),
    "rows_per_partition": (jobs.rows_per_partition, basics.ROWS_PER_PARTITION_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    job, sql = CASES[name]
    folder = tables_dir(tables)
    actual = job(spark, folder).collect()
    expected = duck(folder).sql(sql).fetchall()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["trips_on_day", "trip_durations", "epoch_pickup_seconds", "trips_per_date", "trips_under_way_per_date", "zone_hour_demand"])
def test_session_time_zone_does_not_matter(spark, name):
    job, sql = CASES[name]
    folder = tables_dir("sf0.001")
    expected = duck(folder).sql(sql).fetchall()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        actual = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(actual, expected)

STREAM_CASES = {
    "stream_quiet_zones": (jobs.stream_quiet_zones, quiet.QUIET_ZONES_SQL),
    "stream_ingest_trips": (jobs.stream_ingest_trips, streaming.INGESTED_TRIPS_SQL),
    "stream_trips_per_date": (jobs.stream_trips_per_date, streaming.TRIPS_PER_DATE_SQL),
    "stream_longest_trip": (jobs.stream_longest_trip, streaming.LONGEST_TRIP_SQL),
    "stream_trips_on_day": (jobs.stream_trips_on_day, streaming.TRIPS_ON_DAY_SQL),
    "stream_top_pickup_zones": (jobs.stream_top_pickup_zones, streaming.TOP_PICKUP_ZONES_SQL),
    "stream_zone_counts_upsert": (jobs.stream_zone_counts_upsert, streaming.ZONE_COUNTS_UPSERT_SQL),
    "stream_ingest_trip_lines": (jobs.stream_ingest_trip_lines, ingest.PARSED_TRIP_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_results_match_sql(spark, name):
    job, sql = STREAM_CASES[name]
    folder = tables_dir("odd")
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall())
