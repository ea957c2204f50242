"""From raw documents to packed training sequences, in five stages.

Every stage works on all that the one before it kept, and its result is written as Parquet
and read back before the next one starts, so a lost executor costs no more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstat.llm import decontaminate, jobs, line_dedup, near_dedup, packing, quality
from cabstat.llm.store import stored
from cabstat.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = quality.quality_scores(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    rejected = scores.where("score < 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of passages; those that held nothing else go."""
    cut = line_dedup.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where("removed_lines = 0 or trim(text) != ''").select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id."""
    others = near_dedup.near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all remaining documents, with their token ids, in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("MinHash near-dedup", one_of_each_class),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
