"""Finding benchmark items inside training documents by MinHash containment.

An item is short and a document may be very long, so their Jaccard similarity says little;
what counts is the share of the item's five-word shingles that the document contains. The
items are partitioned by size, and each item is sketched by its smallest shingle hashes:
all of them for the smallest items, a fixed number in the other partitions. These are a
uniform sample of its shingles, so a document that contains the share t of an item
contains about the share t of its sketch. Documents that hold enough of a sketch are
candidates, and their containment is then computed exactly.

Only built-in functions are used; documents are read once to search and, where there are
candidates, once to verify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstat.llm.store import stored

WIDTH = 5
CONTAINMENT = 0.8
#: (largest number of shingles, sketch size, sketch hits that make a candidate) of each
#: partition. A document with 80 % of an item misses so many of a sketch with a probability
#: under one in a million. None: the whole item, judged exactly.
PARTITIONS = ((24, None, None), (96, 24, 9), (None, 32, 13))
BROADCAST_BYTES = 64 << 20


def with_shingles(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with the hashes of the text's five-word shingles as a new column.

    Case and punctuation don't count; a text of fewer than five words has no shingles.
    Don't filter on the column or explode() it at once: Spark would move the condition to
    the scan and split the text anew for every shingle there.
    """
    words = df.withColumn("words", F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " "))
    starts = F.slice("words", 1, F.greatest(F.size("words") - (WIDTH - 1), F.lit(0)))
    hashes = F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WIDTH)]))
    return words.withColumn(name, hashes).drop("words")


def _small(df: DataFrame, numbers: Column) -> DataFrame:
    """Broadcast if its rows, of so many numbers each, are small in all; else Spark joins by a shuffle."""
    size = df.agg(F.sum(8 * numbers)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for each document and benchmark item it contains.

    ``containment`` is the share of the item's distinct five-word shingles that occur in
    the document, in any order, and is at least the given one. Null and empty texts, and
    items of fewer than five words, match nothing. Equal items are each reported;
    repeated documents are reported once a doc_id, with the largest containment; rows
    with a null doc_id are left out. Other columns are ignored.
    """
    items = stored(
        with_shingles(benchmark.select("item_id", F.col("text").cast("string").alias("text")), F.col("text"), "item")
        .select("item_id", F.array_distinct("item").alias("item")),
        "benchmark-items",
    ).where(F.size("item") > 0)
    n = F.size("item")
    size, hits = n, F.ceil(containment * n)
    for limit, sketch, needed in reversed(PARTITIONS):
        size = F.when(F.lit(True) if limit is None else n <= limit, F.lit(sketch) if sketch else n).otherwise(size)
        hits = F.when(F.lit(True) if limit is None else n <= limit, F.lit(needed) if needed else F.ceil(containment * n)).otherwise(hits)
    sketches = items.select(
        "item_id", hits.alias("needed"), F.explode(F.slice(F.sort_array("item"), 1, size)).alias("hash")
    )
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    candidates = (
        with_shingles(rows, F.col("text"), "document").select("doc_id", F.explode_outer("document").alias("hash"))
        .join(_small(stored(sketches, "benchmark-sketches"), F.lit(3)), "hash")
        .groupBy("doc_id", "item_id", "needed", "hash").agg(F.lit(1).alias("hit"))
        .groupBy("doc_id", "item_id", "needed").agg(F.sum("hit").alias("hits"))
        .where("hits >= needed").select("doc_id", "item_id")
    )
    candidates = stored(candidates, "contamination-candidates")
    found = F.size(F.array_intersect("item", "document")) / F.size("item")
    wanted = candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids"))
    return (
        with_shingles(rows.join(_small(wanted, 1 + F.size("item_ids")), "doc_id"), F.col("text"), "document")
        .withColumn("item_id", F.explode("item_ids"))
        .join(_small(items, 1 + F.size("item")), "item_id")
        .select("doc_id", "item_id", found.alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    found = stored(contained_items(docs, benchmark, containment).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
