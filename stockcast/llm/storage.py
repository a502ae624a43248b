"""Intermediate tables of the text jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from stockcast.session import shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later branches read the files instead of repeating the work, and a lost
    executor costs only its running tasks.
    """
    path = os.path.join(shared_dir(df.sparkSession), "text-jobs", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
