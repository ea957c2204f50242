"""Duration, calendar and rounding rules on hand-made trips."""

from pyspark.sql import functions as F

from cabstat.functions.time import as_time, epoch_micros, epoch_seconds
from cabstat.plans import calendar, durations
from tests.trips import trips


def test_day_of_month_matches_any_month_and_counts_null_pickups_in_denominator(spark):
    df = trips(
        spark,
        [
            {"tpep_pickup_datetime": "2025-11-15 00:00:00"},
            {"tpep_pickup_datetime": "2025-11-15 23:59:59.999999"},
            {"tpep_pickup_datetime": "2025-11-16 00:00:00"},
            {"tpep_pickup_datetime": "2025-10-15 12:00:00"},
            {"tpep_pickup_datetime": None},
        ],
    )
    day = calendar.trips_on_day(df).first()
    assert (day.n_trips, day.pct) == (3, 60.0)
    date = calendar.trips_on_date(df).first()
    assert (date.n_trips, date.pct) == (2, 40.0)


def test_empty_input_gives_zero_count_null_share_and_no_ranked_rows(spark):
    df = trips(spark, [])
    row = calendar.trips_on_day(df).first()
    assert (row.n_trips, row.pct) == (0, None)
    assert durations.longest_trip_hours(df).first().duration_hours is None
    assert durations.longest_trip_detail(df).count() == 0


def test_whole_second_and_exact_durations_differ_on_fractions(spark):
    df = trips(
        spark,
        [{"tpep_pickup_datetime": "2025-11-01 00:00:00.900000", "tpep_dropoff_datetime": "2025-11-01 00:00:01.100000"}],
    )
    row = durations.trip_durations(df).first()
    assert row.duration_hours_whole * 3600 == 1.0
    assert abs(row.duration_hours * 3600 - 0.2) < 1e-9


def test_daylight_saving_change_adds_no_hour_in_any_session_zone(spark):
    df = trips(
        spark,
        [{"tpep_pickup_datetime": "2025-11-02 00:30:00", "tpep_dropoff_datetime": "2025-11-02 02:30:00"}],
    )
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            row = durations.trip_durations(df).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert row.duration_hours == 2.0 and row.duration_hours_whole == 2.0


def test_negative_and_null_durations_are_kept(spark):
    df = trips(
        spark,
        [
            {"tpep_pickup_datetime": "2025-11-01 10:00:00", "tpep_dropoff_datetime": "2025-11-01 09:00:00"},
            {"tpep_pickup_datetime": "2025-11-01 10:00:00", "tpep_dropoff_datetime": None},
        ],
    )
    values = sorted(
        (r.duration_hours for r in durations.trip_durations(df).collect()), key=lambda v: (v is None, v)
    )
    assert values == [-1.0, None]
    negatives = durations.negative_duration_trips(df).collect()
    assert [r.duration_hours for r in negatives] == [-1.0]


def test_equal_longest_trips_go_to_the_earliest_pickup(spark):
    df = trips(
        spark,
        [
            {"tpep_pickup_datetime": "2025-11-02 08:00:00", "tpep_dropoff_datetime": "2025-11-02 10:00:00", "PULocationID": 1},
            {"tpep_pickup_datetime": "2025-11-01 08:00:00", "tpep_dropoff_datetime": "2025-11-01 10:00:00", "PULocationID": 1},
            {"tpep_pickup_datetime": "2025-11-03 08:00:00", "tpep_dropoff_datetime": "2025-11-03 09:00:00", "PULocationID": 2},
        ],
    )
    best = durations.longest_trip_detail(df).first()
    assert str(best.pickup_ts) == "2025-11-01 08:00:00" and best.duration_days == 2.0 / 24
    per_location = {r.pu_location_id: str(r.pickup_ts) for r in durations.longest_trip_per_pickup_location(df).collect()}
    assert per_location == {1: "2025-11-01 08:00:00", 2: "2025-11-03 08:00:00"}


def test_halves_round_away_from_zero(spark):
    # 540 seconds is 0.15 hours; 900 seconds is 0.25 hours.
    df = trips(
        spark,
        [
            {"tpep_pickup_datetime": "2025-11-01 00:00:00", "tpep_dropoff_datetime": "2025-11-01 00:09:00"},
            {"tpep_pickup_datetime": "2025-11-01 00:00:00", "tpep_dropoff_datetime": "2025-11-01 00:15:00"},
            {"tpep_pickup_datetime": "2025-11-01 00:09:00", "tpep_dropoff_datetime": "2025-11-01 00:00:00"},
        ],
    )
    assert sorted(r.duration_hours_1dp for r in durations.trip_hours_rounded(df).collect()) == [-0.2, 0.2, 0.3]


def test_epoch_seconds_floor_fractions_also_before_1970(spark):
    df = trips(
        spark,
        [
            {"tpep_pickup_datetime": "1970-01-01 00:00:01.500000"},
            {"tpep_pickup_datetime": "1969-12-31 23:59:59.500000"},
            {"tpep_pickup_datetime": "2025-11-15 12:00:00"},
        ],
    )
    got = sorted(r.e for r in df.select(epoch_seconds("tpep_pickup_datetime").alias("e")).collect())
    assert got == [-1, 1, 1763208000]


def test_instant_round_trip_is_independent_of_session_zone(spark):
    df = trips(spark, [{"tpep_pickup_datetime": "2025-11-02 01:30:00"}])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = df.select(as_time(epoch_micros("tpep_pickup_datetime")).alias("t")).first().t
        micros = df.select(epoch_micros("tpep_pickup_datetime").alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(back) == "2025-11-02 01:30:00"
    assert micros == 1762047000 * 1_000_000


def test_histogram_rounds_down_negative_durations(spark):
    df = trips(
        spark,
        [
            {"tpep_pickup_datetime": "2025-11-01 10:30:00", "tpep_dropoff_datetime": "2025-11-01 10:00:00"},
            {"tpep_pickup_datetime": "2025-11-01 00:00:00", "tpep_dropoff_datetime": "2025-11-02 02:18:00"},
            {"tpep_pickup_datetime": "2025-11-01 00:00:00", "tpep_dropoff_datetime": None},
        ],
    )
    buckets = {r.bucket: r.n_trips for r in durations.duration_hour_histogram(df).collect()}
    assert buckets == {-1: 1, 26: 1, None: 1}
