"""Time arithmetic on wall-clock trip timestamps.

Trip times are ``TIMESTAMP_NTZ``: local meter readings with no time zone. Every
expression here works on the wall-clock value directly, so results never depend on
the session time zone and no daylight-saving hour is added or lost. All of them are
built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def wall_clock(moment: dt.date) -> Column:
    """A date (its midnight) or a naive datetime as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ'{moment.isoformat()}'")


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of a ``yyyy-MM`` month and of the month after it."""
    first = dt.date.fromisoformat(f"{month}-01")
    return first, (first + dt.timedelta(days=31)).replace(day=1)


def in_month(ts: Column | str, month: str) -> Column:
    """Whether a wall-clock time lies in a ``yyyy-MM`` month, as a range a scan can prune by."""
    first, after = month_bounds(month)
    return (_col(ts) >= wall_clock(first)) & (_col(ts) < wall_clock(after))


def _epoch() -> Column:
    return wall_clock(dt.date(1970, 1, 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00, reading the wall clock as if it were UTC."""
    return micros_between(_epoch(), ts)


def start_of(ts: Column | str, micros: int) -> Column:
    """The wall-clock time cut down to a whole number of ``micros`` (an hour, a minute)."""
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(ts), F.lit(micros)), _col(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, fractions dropped toward earlier time (floor)."""
    micros = epoch_micros(ts)
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))
    return (whole / F.lit(MICROS_PER_SECOND)).cast("bigint")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Exact duration in hours, keeping fractions of a second; null if either is null."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def duration_hours_whole(start: Column | str, end: Column | str) -> Column:
    """Duration in hours with each timestamp first cut to whole seconds."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def pickup_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_of_month(ts: Column | str) -> Column:
    """Day of month, 1 to 31, of any month and year."""
    return F.dayofmonth(_col(ts))


def hour_bucket(hours: Column | str) -> Column:
    """Whole-hour bucket of a duration, rounded down: -0.5 falls in -1, 26.3 in 26."""
    return F.floor(_col(hours)).cast("bigint")


def duration_hours_rounded(start: Column | str, end: Column | str, digits: int = 1) -> Column:
    """Exact duration in hours rounded to ``digits`` decimals, halves away from zero.

    Computed on whole microseconds: with a step of 3.6e9 / 10^digits microseconds, a
    duration is a half exactly when its microseconds sit half-way between two steps.
    Microseconds are far coarser than the spacing of doubles near these values, so
    this is the same as rounding the shortest decimal text of the double duration
    (0.15 h, 540 s, gives 0.2) - and it needs no decimal conversion per row.
    """
    micros = micros_between(start, end)
    step = MICROS_PER_HOUR // 10**digits
    magnitude = F.abs(micros) + F.lit(step // 2)
    steps = ((magnitude - F.pmod(magnitude, F.lit(step))) / F.lit(step)).cast("bigint")
    signed = F.when(micros < 0, -steps).otherwise(steps)
    return signed / F.lit(float(10**digits))


def round_half_away(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal text, so 0.15 gives 0.2 and
    -0.15 gives -0.2, unlike binary round-half-even.
    """
    return F.round(_col(x), digits)


def as_time(micros: Column | str) -> Column:
    """Inverse of ``epoch_micros``: the wall-clock time that many microseconds after 1970."""
    return F.timestamp_add("MICROSECOND", _col(micros), _epoch())
