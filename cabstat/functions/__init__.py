"""Column expressions: trip durations, calendar keys and strict text parsing."""

from cabstat.functions.time import (
    day_of_month,
    duration_hours,
    duration_hours_rounded,
    duration_hours_whole,
    epoch_micros,
    epoch_seconds,
    hour_bucket,
    micros_between,
    pickup_date,
    round_half_away,
)

__all__ = [
    "day_of_month",
    "duration_hours",
    "duration_hours_rounded",
    "duration_hours_whole",
    "epoch_micros",
    "epoch_seconds",
    "hour_bucket",
    "micros_between",
    "pickup_date",
    "round_half_away",
]
