"""Append-only history of inventory plans and its CSV export."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_COLUMNS = [
    "dataset_id", "store_id", "item_id", "generated_at", "safety_stock", "reorder_point", "eoq",
    "suggested_order", "stockout_risk", "overstock_risk", "reason",
]


def append_plan(plan: DataFrame, history_path: str, dataset_id: int) -> str:
    """Append the plan rows stamped with one ``generated_at``; return the run id of the append.

    Earlier rows are never rewritten: each append adds new files under
    ``dataset_id=N``, so concurrent readers see whole runs only after the
    write commits.
    """
    run = uuid.uuid4().hex
    stamped = plan.select(
        F.lit(int(dataset_id)).cast("long").alias("dataset_id"),
        "store_id", "item_id",
        F.current_timestamp().alias("generated_at"),
        "safety_stock", "reorder_point", "eoq", "suggested_order", "stockout_risk", "overstock_risk", "reason",
        F.lit(run).alias("plan_run"),
    )
    stamped.write.mode("append").partitionBy("dataset_id").parquet(history_path)
    return run


def read_history(spark: SparkSession, history_path: str, dataset_id: int | None = None) -> DataFrame:
    h = spark.read.parquet(history_path)
    if dataset_id is not None:
        h = h.where(F.col("dataset_id") == int(dataset_id))
    return h


def export_history_csv(history: DataFrame, export_root: str) -> str:
    """Write the whole history as CSV files with headers, one for each partition; return their folder."""
    out = os.path.join(export_root, f"plans-{uuid.uuid4().hex}")
    history.select(*HISTORY_COLUMNS).write.option("header", True).csv(out)
    return out
