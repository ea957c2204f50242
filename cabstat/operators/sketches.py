"""Bounded-memory estimates: distinct counts, quantiles and frequent items.

Each is a built-in Spark aggregate whose per-task state has a fixed size and merges
across tasks, so it runs in one pass with a partial step before the shuffle, however
large the table and however skewed its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ target relative standard deviation: 1% (about 2^14 registers).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch capacity for approx_top_k. Its count error is about
# 3.5 / capacity of the rows seen, far inside half a percent.
FREQUENT_ITEMS_CAPACITY = 10_000


def approx_distinct(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-null values of ``col`` (HyperLogLog++)."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: Column, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of values of ``col`` at the given quantiles, with rank error 1/accuracy."""
    return F.percentile_approx(col, qs, accuracy)


def approx_frequent_items(
    df: DataFrame, col: str, k: int, capacity: int = FREQUENT_ITEMS_CAPACITY
) -> DataFrame:
    """Up to ``k`` most frequent non-null values of ``col`` with estimated counts.

    Rows: ``item``, ``n_est`` (double). The sketch is asked for a few more items than
    ``k`` so that ties at the cut can be settled by the caller's own ordering.
    """
    fetch = max(2 * k, k + 5)
    sketch = (
        df.where(F.col(col).isNotNull())
        .agg(F.expr(f"approx_top_k(`{col}`, {fetch}, {capacity})").alias("items"))
    )
    return sketch.select(F.inline("items")).select(
        F.col("item"), F.col("count").cast("double").alias("n_est")
    )
