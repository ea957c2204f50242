"""Frequency tables, shares and rankings over them.

Counting is a hash aggregation with a map-side partial step, so a key that holds a
large share of all rows (a hot pickup zone) is pre-counted in every task and only one
row per key and task crosses the shuffle. Rankings then run on the small counted
table, never on the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: Column | str, name: str = "n_trips") -> DataFrame:
    """Rows per distinct key (null is a key of its own), as ``keys..., name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, key: str, alias: str, name: str = "n_trips") -> DataFrame:
    """Rows per non-null value of ``key``, renamed to ``alias``; null keys are left out."""
    return count_by(df.where(F.col(key).isNotNull()), F.col(key).alias(alias), name=name)


def with_share(
    counts: DataFrame, n: str = "n_trips", out: str = "pct", of: DataFrame | None = None
) -> DataFrame:
    """Add ``out`` = 100 * n / (sum of n over all rows of ``counts``).

    The total is a scalar subquery over the aggregated table; at run time it reuses
    the aggregation's shuffle, so the input is scanned once, and each partition of
    ``counts`` divides its own rows - no task ever holds every group. If ``counts`` holds
    other aggregates, that shuffle can't be reused; then pass ``of``, the rows counted,
    whose number is read from the files' footers.
    """
    total = (counts.select(F.sum(F.col(n))) if of is None else of.select(F.count(F.lit(1)))).scalar()
    return counts.withColumn(out, F.try_divide(F.col(n) * F.lit(100.0), total))


def ranked_top_k(counts: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k (ties get distinct ranks).

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``k`` rows, so the
    ranking window afterwards sees at most ``k`` rows.
    """
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    counts: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows by ``order`` within each group, ranked 1..k.

    Spark pushes the rank limit below the shuffle (a partial ``WindowGroupLimit``), so
    each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        counts.withColumn(rank, F.row_number().over(w).cast("int"))
        .where(F.col(rank) <= k)
    )


def ties_at_minimum(counts: DataFrame, n: str = "n_trips") -> DataFrame:
    """Every row whose ``n`` equals the smallest ``n``, found by a scalar subquery."""
    smallest = counts.select(F.min(F.col(n))).scalar()
    return counts.where(F.col(n) == smallest)


def competition_ranks(counts: DataFrame, n: str = "n_trips") -> DataFrame:
    """Add ``rank`` (1 + keys with a larger count) and ``rank_from_rarest``
    (1 + keys with a smaller count); equal counts share a rank, the next one skips.

    The ranking runs over the distinct count values, not over the keys: counts that sum
    to N rows take at most about sqrt(2N) distinct values, so even a key table far too
    large for one task ranks in one small window, and the result is joined back.
    """
    levels = counts.groupBy(n).agg(F.count(F.lit(1)).alias("_keys"))
    larger = Window.orderBy(F.col(n).desc()).rowsBetween(Window.unboundedPreceding, -1)
    smaller = Window.orderBy(F.col(n).asc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        F.col(n),
        (F.lit(1) + F.coalesce(F.sum("_keys").over(larger), F.lit(0))).cast("int").alias("rank"),
        (F.lit(1) + F.coalesce(F.sum("_keys").over(smaller), F.lit(0)))
        .cast("int")
        .alias("rank_from_rarest"),
    )
    # Many keys can share one count (say, every id seen once), so a shuffle join on the
    # count could meet a hot value; the levels table is small by the bound above
    # (about 1.4 million rows for 10^12 counted rows) and is broadcast instead.
    return counts.join(F.broadcast(levels), n, "inner")
