"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and their stores below it, so it must be
    storage every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stockcast jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_store_root(spark: SparkSession, purpose: str) -> str:
    """A fresh, empty store folder for one run of a job."""
    return os.path.join(shared_dir(spark), "stockcast", f"{purpose}-{uuid.uuid4().hex}")


def checkpointed(df):
    """Compute ``df`` once into the shared checkpoint folder; later branches read the saved result."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
