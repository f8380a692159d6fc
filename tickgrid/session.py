"""Session helpers: the shared folder for checkpoints and job outputs, and table loading.

The cluster names a shared folder in ``spark.checkpoint.dir``. Reliable checkpoints,
which cut long lineages and survive the loss of executors, are written there, and so
are the working outputs of jobs that are given no explicit output folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``; fails when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/tickgrid/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    The rows are cached while the checkpoint is written, so they are computed once
    rather than once for the action and again for the checkpoint files.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet to ``folder`` (a fresh path in the shared folder) and read it back.

    One job computes and stores the rows; the returned DataFrame starts a new, short
    lineage. Metrics observed on ``df`` are reported by that job.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
