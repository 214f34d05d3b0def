"""Where jobs keep the layers and tables they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; every executor can reach it, so written layers and
streaming checkpoints survive the loss of an executor. Each run takes a
fresh sub-folder so that runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from fleetlake.sources.sinks import session_settings

#: Spark's setting to delete an execution's shuffle files when it ends.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/fleetlake/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Used where a small intermediate result feeds several later steps: the
    work behind it runs once, and the lineage is cut at a copy that every
    executor can read, so a lost executor does not force a recomputation.
    The shuffle files behind it are of no more use then and are deleted, so
    that a job of many steps needs disk for one step's shuffles at a time.
    Runs a Spark job immediately.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    with session_settings(spark, {DROP_SHUFFLE_FILES: "true"}):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
