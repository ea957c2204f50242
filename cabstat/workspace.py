"""Where jobs that write put their output.

Write jobs default to a fresh folder under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. The setting is read from the
session and never changed here: the caller owns the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can "
            "reach, or pass an explicit output folder"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cabstat/{job}/{uuid.uuid4().hex}"
