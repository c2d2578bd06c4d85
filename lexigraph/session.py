"""Session helpers: the shared work folder and fresh run folders.

Jobs that save outputs, snapshots or tables put them under the folder the cluster
names as its checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), because that folder is visible to every
executor and survives the loss of any one of them.  Only a local-mode session
with no checkpoint directory gets one made for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexigraph-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/lexigraph-runs/{label}-{uuid.uuid4().hex}"


def target_partitions(spark: SparkSession) -> int:
    """Parallelism to aim for when an input arrives in too few partitions."""
    return max(spark.sparkContext.defaultParallelism, 1)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved by a reliable checkpoint into the shared folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a folder of this run) and read it back.

    A written table cuts the lineage and survives the loss of any executor, so a
    result used by several later steps is computed once.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
