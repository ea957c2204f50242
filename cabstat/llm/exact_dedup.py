"""Exact de-duplication by sorting the documents' contents.

Rows are range-partitioned on their normalised text by sampled splitters and sorted, so
equal texts are neighbours, and a run of neighbours that compare equal in full is a group.
Splitters hold a text's first bytes and its SHA-256 digest, which keeps the sample small
however long the texts are. Texts that a sample of the rows shows to be very frequent are
also salted: each is cut into several runs for different tasks, and one line a run is merged
across them, by digest. All other groups come from a single run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstat.llm.store import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SAMPLE_ROWS = 200_000
# A text is hot from this share of the sample on, and from this number of copies in it.
HOT_SHARE = 1 / 5_000
HOT_COPIES = 20
PREFIX = 32


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and nothing else; null is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # Without other letters, lower() does the same and is much faster.
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def exact_groups(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group and whether it stays.

    Texts are equal if identical once A-Z are lower-cased; a null text equals an empty
    one. Of equal texts the row with the ``largest`` (or ``smallest``) doc_id stays.
    Rows that repeat a doc_id all count in ``group_size``, and those with the kept id all
    stay; a null doc_id stays only if its group has no other. An empty table gives no
    rows; other columns are ignored.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    rows = docs.select(F.col("doc_id"), ascii_lower(F.col("text")).alias("content"))
    rows = rows.withColumns({"prefix": F.left("content", F.lit(PREFIX)), "text_sha256": F.sha2("content", 256)})

    total = docs.count()
    million = F.lit(1_000_000)
    sample = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), million) < F.lit(SAMPLE_ROWS / max(1, total)) * million)
    limit = max(HOT_COPIES, min(total, SAMPLE_ROWS) * HOT_SHARE)
    # At most SAMPLE_ROWS / HOT_COPIES texts, so they can be broadcast.
    hot = stored(
        sample.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= limit)
        .select("text_sha256", F.ceil(F.col("n") / limit).alias("runs")),
        "hot-texts",
    )
    salt = F.pmod(F.xxhash64("doc_id", F.lit("run")), F.coalesce("runs", F.lit(1)))
    splitters = ["prefix", "text_sha256", "salt"]
    run = Window.partitionBy(*splitters, "content")
    sorted_rows = stored(
        rows.join(F.broadcast(hot), "text_sha256", "left").withColumn("salt", salt).repartitionByRange(*splitters).select(
            "doc_id", "text_sha256", best("doc_id").over(run).alias("keep_id"), F.count(F.lit(1)).over(run).alias("group_size"),
            F.when(F.col("runs").isNotNull(), F.row_number().over(run.orderBy("doc_id")) == 1).alias("first_of_hot_run"),
        ),
        "sorted-contents",
    )
    merged = sorted_rows.where("first_of_hot_run").groupBy("text_sha256").agg(best("keep_id").alias("_keep_id"), F.sum("group_size").alias("_size"))
    in_runs = F.col("_size").isNotNull()
    return sorted_rows.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id", F.when(in_runs, F.col("_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"), "text_sha256",
    ).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
