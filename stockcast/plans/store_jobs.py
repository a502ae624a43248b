"""Jobs that save and read dataset versions, plan history and exports.

Each job call works in a fresh store folder below the shared checkpoint
folder, so its results depend only on the input tables.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import features as fe
from stockcast.operators import inventory as iv
from stockcast.operators import plan_history as ph
from stockcast.operators import runs as rn
from stockcast.session import new_store_root
from stockcast.plans.common import cleaned_sales
from stockcast.sources import datasets as ds
from stockcast.sources import panel as pl
from stockcast.sources.roles import normalize_columns as bind_roles
from stockcast.sources.tables import read_table

MANIFEST_COLUMNS = [
    "dataset_id", "raw_rows", "cleaned_rows", "flagged_rows", "quality_score", "date_start", "date_end",
    "n_stores", "n_items", "created_at",
]


def ingest_sales(spark: SparkSession, data_dir: str, root: str, dataset_id: int = 1) -> DataFrame:
    """Save the sales upload as a dataset version in the store at ``root``."""
    return ds.ingest(spark, read_table(spark, data_dir, "sales_raw"), root, dataset_id, "sales_raw")


def ingest_pos(spark: SparkSession, data_dir: str, root: str, dataset_id: int = 2) -> DataFrame:
    """Save the till-system upload as a dataset version in the store at ``root``."""
    return ds.ingest(spark, read_table(spark, data_dir, "pos_export"), root, dataset_id, "pos_export")


def ingest_sales_dataset(spark: SparkSession, data_dir: str, dataset_id: int = 1) -> DataFrame:
    """Save sales_raw as a new dataset version and return its manifest row."""
    root = new_store_root(spark, "store")
    return ingest_sales(spark, data_dir, root, dataset_id).select(*MANIFEST_COLUMNS)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The till-system upload with its date, store, item and sales columns renamed."""
    return bind_roles(read_table(spark, data_dir, "pos_export"))


def ingest_pos_export(spark: SparkSession, data_dir: str, dataset_id: int = 2) -> DataFrame:
    """Save the till-system upload as its own dataset version; return its cleaned rows."""
    root = new_store_root(spark, "store")
    ingest_pos(spark, data_dir, root, dataset_id)
    return ds.load_dataset_version(spark, root, dataset_id).select("date", "store_id", "item_id", "sales", "region")


def _two_versions(spark: SparkSession, data_dir: str) -> str:
    root = new_store_root(spark, "store")
    ingest_sales(spark, data_dir, root, 1)
    ingest_pos(spark, data_dir, root, 2)
    return root


def load_dataset_version(spark: SparkSession, data_dir: str, dataset_id: int = 1) -> DataFrame:
    """Cleaned rows of one saved dataset version (both uploads saved first)."""
    root = _two_versions(spark, data_dir)
    return ds.load_dataset_version(spark, root, dataset_id)


def dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved dataset versions with their manifest, newest first (both uploads saved first)."""
    root = _two_versions(spark, data_dir)
    return ds.dataset_versions(spark, root)


def dataset_flagged_rows(spark: SparkSession, data_dir: str, dataset_id: int = 1) -> DataFrame:
    """The quarantine saved with a dataset version (both uploads saved first)."""
    return ds.load_flagged_rows(spark, _two_versions(spark, data_dir), dataset_id)


def dataset_profile(spark: SparkSession, data_dir: str, dataset_id: int = 1) -> DataFrame:
    """The profile, quality score and cleaning log saved with a dataset version (the sales upload saved first)."""
    root = new_store_root(spark, "store")
    ingest_sales(spark, data_dir, root)
    return ds.load_profile(spark, root, dataset_id)


def saved_features(spark: SparkSession, root: str, dataset_id: int) -> DataFrame:
    """Feature table of a dataset's current version, built once and reused from the store."""
    current = ds.current_versions(spark, root).where(F.col("dataset_id") == int(dataset_id)).first()["version"]
    folder = os.path.join(root, "features", f"dataset_id={int(dataset_id)}", f"version={current}")
    attempts = (os.path.join(folder, f"attempt={i}") for i in itertools.count())
    # An attempt without the mark of success was cut off; leave it and write beside it.
    path = next(p for p in attempts if not ds._exists(spark, p) or ds._exists(spark, os.path.join(p, "_SUCCESS")))
    if not ds._exists(spark, path):
        cleaned = ds.load_dataset_version(spark, root, dataset_id)
        fe.feature_table(fe.sales_panel(cleaned)).write.parquet(path)
    return spark.read.parquet(path)


def plan_and_record(spark: SparkSession, data_dir: str, root: str, dataset_id: int = 1) -> DataFrame:
    """Plan every series of a saved dataset and append the plan to the history; return this run's plan."""
    if ds.current_versions(spark, root).where(F.col("dataset_id") == dataset_id).limit(1).count() == 0:
        ingest_sales(spark, data_dir, root, dataset_id)
    feats = saved_features(spark, root, dataset_id)
    plan = iv.inventory_plan(iv.demand_stats(feats), read_table(spark, data_dir, "inventory_policy"))
    plan_path = os.path.join(root, "plans", f"run={os.urandom(8).hex()}")
    plan.write.parquet(plan_path)
    saved = spark.read.parquet(plan_path)
    ph.append_plan(saved, os.path.join(root, "plan_history"), dataset_id)
    return saved


def inventory_plan(spark: SparkSession, data_dir: str, dataset_id: int = 1, store: str | None = None) -> DataFrame:
    """Flagship: reorder plan for every series under its current policy, recorded in the plan history.

    Runs on the same ``store`` folder share saved datasets and add to one
    history; without it the run starts an empty one.
    """
    root = store or new_store_root(spark, "store")
    return plan_and_record(spark, data_dir, root, dataset_id)


def export_inventory_plans(spark: SparkSession, data_dir: str, dataset_id: int = 1, store: str | None = None) -> DataFrame:
    """Plan once, append to the history of ``store`` (or a new one) and export the whole history as a header CSV."""
    root = store or new_store_root(spark, "store")
    plan_and_record(spark, data_dir, root, dataset_id)
    history = ph.read_history(spark, os.path.join(root, "plan_history"))
    ph.export_history_csv(history, os.path.join(root, "exports"))
    return history.select(*ph.HISTORY_COLUMNS)


def merge_sales_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge all delivered sales files into the panel of ``store`` (or a new one); return the panel.

    Files that were merged before may be among them.
    """
    root = store or new_store_root(spark, "panel")
    pl.merge_delivery(cleaned_sales(spark, data_dir), root)
    return pl.merged_panel(spark, root)


def export_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's latest run flattened and written as one header CSV."""
    root = new_store_root(spark, "exports")
    export = rn.run_metrics_export(read_table(spark, data_dir, "model_runs"))
    path = os.path.join(root, "run_metrics")
    rn.write_run_metrics_csv(export, path)
    return export
