"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.llm.store import stored


def _star(links: DataFrame) -> DataFrame:
    """Each node's neighbours, linked to the smallest id around that node instead."""
    around = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    # Read from a table, it is shuffled like the links, and Spark can split a node with many.
    return links.join(stored(around, "least-neighbours"), "a")


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every node in ``links`` (a, b): the root is its component's smallest id.

    Each step is two shuffles of the links, and a node's smallest neighbour is found by
    an aggregation with a partial step, so a node with very many links is no hot spot.
    The number of steps grows with the logarithm of a component's size.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _star(large.distinct())
        small = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))
        )
        edges = stored(small.distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots)
