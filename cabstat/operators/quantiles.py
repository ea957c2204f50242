"""Exact quantiles of positive numbers in two passes, whatever the size of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values within a thousandth of each other share a class.
CLASSES_PER_E_FOLD = 1000


def exact_quantiles(df: DataFrame, measures: dict[str, Column], percents: list[int]) -> dict[tuple[str, int], float]:
    """For each measure and percent, the smallest value with that share of values at or below it.

    Values must be positive and finite; nulls don't take part. A first pass counts values in
    narrow classes, a second counts the distinct values of the classes that hold a wanted
    rank. Both count before they shuffle, so no task sorts the values themselves, and a
    value that fills a third of the table is one row. Measures without values are left out.
    """
    values = df.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])).alias("m")
    ).select("m.*").where("value IS NOT NULL")
    classed = values.withColumn("class", F.floor(F.log("value") * CLASSES_PER_E_FOLD))

    classes = classed.groupBy("measure", "class").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("measure").orderBy("class"))
    ranked = classes.select("*", upto.alias("_upto"), F.sum("n").over(Window.partitionBy("measure")).alias("_total"))
    wanted = (
        ranked.select("*", F.explode(F.array(*[F.lit(p) for p in percents])).alias("percent"))
        .where(F.col("_upto") * 100 >= F.col("_total") * F.col("percent"))
        .groupBy("measure", "percent")
        .agg(F.min(F.struct("class", (F.col("_upto") - F.col("n")).alias("_below"), "_total")).alias("c"))
        .select("measure", "percent", "c.*")
    )

    # One row for each measure and percent, so it may go to every task.
    inside = classed.join(F.broadcast(wanted), ["measure", "class"])
    counts = inside.groupBy("measure", "percent", "_below", "_total", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = F.col("_below") + F.sum("n").over(Window.partitionBy("measure", "percent").orderBy("value"))
    reached = counts.select("*", upto.alias("_upto")).where(F.col("_upto") * 100 >= F.col("_total") * F.col("percent"))
    found = reached.groupBy("measure", "percent").agg(F.min("value").alias("value")).collect()
    return {(row.measure, row.percent): row.value for row in found}
