"""Where jobs keep their output tables and streaming checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so that outputs and checkpoints survive the loss of
any executor.  Each call of a job gets its own run folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/wordsurge/{job}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Points ``DataFrame.checkpoint()`` at the shared checkpoint folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/wordsurge/rdd")
