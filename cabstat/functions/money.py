"""Exact sums of dollar amounts that are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"
# Below this many dollars a double tells apart hundredths of a cent.
PLAIN_DOLLARS = 1e7
# What others have above this is added apart, so that both sums stay whole numbers.
LARGE_DOLLARS = 10_000_000_000


def sum_of_dollars(name: str) -> Column:
    """The amounts rounded to the cent, halves away from zero, and added without error.

    Null, NaN and infinite amounts add nothing. Ordinary amounts are added as whole cents,
    which is several times as fast as decimals. Very large ones, and those so close to half
    a cent that the double may lie on the wrong side, are rounded as decimals first.
    """
    amount = F.col(name)
    cents = F.rint(amount * 100)
    plain = (F.abs(amount) < PLAIN_DOLLARS) & (F.abs(F.abs(amount * 100 - cents) - 0.5) > 1e-6)
    exact = amount.try_cast(MONEY)
    rest = exact % LARGE_DOLLARS
    low = F.sum(F.when(plain, cents.cast("bigint")).otherwise((rest * 100).cast("bigint")))
    high = F.sum(F.when(~plain, ((exact - rest) / LARGE_DOLLARS).cast("bigint")))
    dollars = F.coalesce(low, F.lit(0)).cast("decimal(22,2)") / 100 + F.coalesce(high, F.lit(0)).cast("decimal(19,0)") * LARGE_DOLLARS
    return dollars.cast(MONEY)
