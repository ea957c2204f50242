"""A small result table that each micro-batch rewrites whole, as a new version.

Micro-batch ``N`` writes its complete result, marked with its number, with ``overwrite``.
If a batch fails after writing but before the stream commits its progress, the restarted
stream replays batch ``N`` with the same input and state and rewrites the same version,
so nothing is counted twice. Readers take the highest version. Versions take turns in
``SLOTS`` folders: a long-running stream holds no more than that, and a reader keeps its
version while the next ones are written. Use it for results bounded by their key space
(per date, per location, a top-k, one row), not for tables that grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "batch_id"
SLOTS = 4


class SnapshotTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot={batch_id % SLOTS}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        marked = df.withColumn(VERSION, F.lit(batch_id).cast("bigint"))
        marked.write.mode("overwrite").parquet(self._slot(batch_id))

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest version (below ``before`` when given), or None when there is none."""
        try:
            versions = spark.read.parquet(self.path)
        except AnalysisException:
            return None
        if before is not None:
            versions = versions.where(F.col(VERSION) < F.lit(before))
        newest = versions.agg(F.max(VERSION)).first()[0]
        return None if newest is None else spark.read.parquet(self._slot(newest)).drop(VERSION)

    def read(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """The newest version as in ``latest``, or an empty table of ``schema`` when there is none."""
        current = self.latest(spark, before)
        return current if current is not None else spark.createDataFrame([], schema)
