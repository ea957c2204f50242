"""Picking whole rows by an ordering: the overall first row, or the first per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``.

    Planned as a top-k (``TakeOrderedAndProject``): every task keeps its own best ``k``
    rows and only those reach the final merge, so nothing is fully sorted.
    """
    return df.orderBy(*order).limit(k)


def first_per_group(
    df: DataFrame, group: list[str], order_key: list[Column], payload: list[str]
) -> DataFrame:
    """For each group, the row with the smallest ``order_key`` (compared field by field).

    Written as ``min(struct(order_key..., payload...))``, an ordinary aggregate with a
    partial step in every task. Unlike a window partitioned by the group, a group that
    holds a third of all rows is reduced inside each task before the shuffle instead of
    landing whole in one task. Output: ``group..., payload...``.
    """
    keys = [c.alias(f"_k{i}") for i, c in enumerate(order_key)]
    best = F.min(F.struct(*keys, *[F.col(p) for p in payload])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col(f"_best.{p}").alias(p) for p in payload])
