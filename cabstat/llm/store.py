"""Intermediate tables in the cluster's shared folder.

Writing a stage's result as Parquet cuts its lineage, survives lost executors, and gives
Spark the table's true size, from which it chooses between broadcast and shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstat.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    The files stay there for as long as results that read them may be evaluated.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
