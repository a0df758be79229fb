"""Where jobs write their outputs, snapshots and stream state.

Jobs that write (snapshots, staging tables, ingest outputs, stream state) place their files in
the shared folder the cluster names in ``spark.checkpoint.dir``, so every executor sees them and
they survive the loss of any executor. Each run takes a fresh sub-folder; nothing here deletes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder when the context has no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/ledgerlens/rdd-checkpoints")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/ledgerlens/{purpose}/run-{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a complete new snapshot at ``path``.

    The write goes through Spark's commit protocol: task attempts lost with an executor are
    retried, and the folder only becomes complete (``_SUCCESS``) when the job commits. A rerun
    into the same path overwrites it, so no row is ever written twice.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
