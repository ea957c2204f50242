"""Sums of dollars against decimal arithmetic."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from cabstat.functions.money import sum_of_dollars


def test_sums_equal_decimal_arithmetic(spark):
    chance = random.Random(4)
    odd = [None, math.nan, math.inf, -math.inf, 0.005, -0.005, 1.005, 2.675, 1e9 + 0.005, 1e7, -1e7, 123456789012.345, 9.9e24, -8.1e24, 1e25, 1e300, 0.0, -0.0, 1e-9]
    amounts = odd + [chance.choice([round(chance.uniform(-90, 900), 2), round(chance.uniform(-9, 9), 3), chance.uniform(-1e13, 1e13)]) for _ in range(3000)]
    rows = [(i % 7, a) for i, a in enumerate(amounts)]
    expected = {}
    for group, a in rows:
        cents = Decimal(0)
        if a is not None and math.isfinite(a) and abs(a) < 1e26:
            cents = Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected[group] = expected.get(group, Decimal(0)) + cents
    found = spark.createDataFrame(rows, "g int, a double").groupBy("g").agg(sum_of_dollars("a").alias("total")).collect()
    assert {r.g: r.total for r in found} == expected
