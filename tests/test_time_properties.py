"""Duration and epoch arithmetic agree with Python's datetime on random wall-clock times."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cabstat.functions.time import (
    day_of_month,
    duration_hours,
    duration_hours_whole,
    duration_hours_rounded,
    epoch_seconds,
    pickup_date,
)

EPOCH = dt.datetime(1970, 1, 1)
times = st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2100, 1, 1))


def _micros(a, b):
    delta = b - a
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _floor_seconds(t):
    return t.replace(microsecond=0)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(times, times), min_size=1, max_size=80), st.sampled_from(["UTC", "America/New_York"]))
def test_time_arithmetic_matches_python(spark, pairs, zone):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = df.select(
            "a",
            "b",
            epoch_seconds("a").alias("e"),
            duration_hours("a", "b").alias("h"),
            duration_hours_whole("a", "b").alias("w"),
            duration_hours_rounded("a", "b", 1).alias("r"),
            day_of_month("a").alias("d"),
            pickup_date("a").alias("date"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        micros = _micros(r.a, r.b)
        assert r.e == _micros(EPOCH, r.a) // 1_000_000
        assert r.h == micros / 3.6e9
        assert r.w == _micros(_floor_seconds(r.a), _floor_seconds(r.b)) // 1_000_000 / 3600.0
        step = 360_000_000
        expected_steps = (abs(micros) + step // 2) // step
        assert r.r == (expected_steps if micros >= 0 else -expected_steps) / 10.0
        assert r.d == r.a.day and r.date == r.a.date()
