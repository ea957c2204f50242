"""Exact quantiles against sorting, with one value that fills most of the table."""

import math

import pytest
from pyspark.sql import functions as F

from cabstat.operators.quantiles import exact_quantiles


@pytest.mark.parametrize(
    "values",
    [[1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0], [2.5] * 500 + [1e-9, 1e300, 2.5001], [x / 7 for x in range(1, 400)], [3.0]],
)
def test_smallest_value_that_reaches_the_share(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    found = exact_quantiles(df, {"v": F.col("v"), "none": F.lit(None).cast("double")}, [25, 75])
    ordered = sorted(values)
    expected = {("v", p): ordered[math.ceil(len(values) * p / 100) - 1] for p in (25, 75)}
    assert found == expected
