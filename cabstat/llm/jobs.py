"""Jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstat.llm import chat, decontaminate, exact_dedup, line_dedup, near_dedup, packing, private_data, quality, toxicity, url_rules, warc
from cabstat.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def fold(folds: int) -> Column:
    """The fold of a document for held-out evaluation, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of passages of at least 50 words."""
    docs = read_table(spark, tables_dir, "documents")
    return line_dedup.without_repeated_lines(docs).select("doc_id", "text", "removed_lines")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece of a document lies."""
    return packing.packed_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontaminate.contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back by their index."""
    return warc.archived_pages(read_table(spark, tables_dir, "pages"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL under the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged_urls(read_table(spark, tables_dir, "pages"), rules)


def speaker_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return chat.perspectives(read_table(spark, tables_dir, "conversations"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels."""
    scores = quality.quality_scores(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), fold(3) != 1
    )
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, the largest doc_id of each staying."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity and toxic spans of every document, learned from three of four folds of the labels."""
    found = toxicity.toxic_spans(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), fold(4) != 2
    )
    return found.select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    found = private_data.personal_data(read_table(spark, tables_dir, "documents"))
    sure = F.filter("spans", lambda s: s.probability == 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda kind: F.size(F.filter(sure, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, private_data.KINDS), F.sha2(listed(sure), 256).alias("base_sha256"), listed("spans").alias("spans"))
