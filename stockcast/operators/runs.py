"""Reports over the registry of forecasting runs.

The registry is append-only; a retried append can repeat a run, so every
report first keeps one row per ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import METRIC_NAMES, RETRAIN_MAE_THRESHOLD
from stockcast.functions.numeric import round_even
from stockcast.functions.scan import global_running_sum

PERIODS = ["train_start", "train_end", "val_start", "val_end", "test_start", "test_end"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id"])


def _metric_columns(prefix: str, struct_col: str) -> list:
    return [F.col(f"{struct_col}.{m}").cast("double").alias(f"{prefix}_{m}") for m in METRIC_NAMES]


def latest_run_rows(runs: DataFrame) -> DataFrame:
    """Full registry row of the newest run per dataset (latest trained_at, then larger run_id)."""
    d = distinct_runs(runs)
    latest = d.groupBy("dataset_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in d.columns]), F.struct("trained_at", "run_id")).alias("_r")
    )
    return latest.select("_r.*")


def latest_runs(runs: DataFrame) -> DataFrame:
    return latest_run_rows(runs).select(
        "dataset_id", "run_id", "algorithm", "status", "trained_at", "horizon", "residual_std", "artifact_path"
    )


def model_monitoring(runs: DataFrame, threshold: float = RETRAIN_MAE_THRESHOLD) -> DataFrame:
    d = distinct_runs(runs)
    mae = F.col("test_metrics.mae").cast("double")
    per = d.groupBy("dataset_id").agg(
        F.count_distinct("run_id").cast("long").alias("run_count"),
        F.max_by(
            F.struct(F.col("run_id"), mae.alias("mae"), F.col("test_metrics.wape").cast("double").alias("wape")),
            F.struct("trained_at", "run_id"),
        ).alias("_latest"),
        F.sort_array(F.collect_list(F.struct("trained_at", "run_id", mae.alias("test_mae")))).alias("_hist"),
    )
    history = F.transform(
        "_hist", lambda h: F.struct(h["run_id"].alias("run_id"), h["trained_at"].alias("trained_at"),
                                    h["test_mae"].alias("test_mae"))
    )
    latest_mae = F.col("_latest.mae")
    return per.select(
        "dataset_id",
        "run_count",
        F.col("_latest.run_id").alias("latest_run_id"),
        latest_mae.alias("latest_test_mae"),
        F.col("_latest.wape").alias("latest_test_wape"),
        history.alias("mae_history"),
        (F.coalesce(latest_mae, F.lit(0.0)) > threshold).alias("retraining_recommended"),
        F.lit(float(threshold)).alias("retraining_threshold_mae"),
    )


def compare_runs(runs: DataFrame, run_ids: list[int] | None = None) -> DataFrame:
    """Validation and test metrics of the chosen runs (all when none chosen), newest first."""
    d = distinct_runs(runs)
    if run_ids:
        d = d.where(F.col("run_id").isin([int(r) for r in run_ids]))
    newest_first = [F.col("trained_at").desc(), F.col("run_id").desc()]
    numbered = global_running_sum(d.withColumn("_one", F.lit(1.0)), "_one", newest_first, "_position")
    return numbered.select(
        F.col("_position").cast("int").alias("position"),
        "run_id", "dataset_id", "algorithm", "status", "trained_at",
        *_metric_columns("val", "val_metrics"),
        *_metric_columns("test", "test_metrics"),
    ).orderBy("position")


def run_metrics_export(runs: DataFrame) -> DataFrame:
    """Each dataset's latest run flattened: identity, periods, validation and test metrics."""
    return latest_run_rows(runs).select(
        "dataset_id", "run_id", "algorithm", "trained_at", *PERIODS,
        *_metric_columns("val", "val_metrics"),
        *_metric_columns("test", "test_metrics"),
    )


def write_run_metrics_csv(export: DataFrame, path: str) -> None:
    """One header CSV file per export run."""
    export.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def executive_summary(dataset_id: int, records: DataFrame, cleaned: DataFrame, quality: DataFrame,
                      cardinality: DataFrame, alerts: DataFrame, runs: DataFrame) -> DataFrame:
    """One row: size, quality, breadth and alert count of a dataset with its latest run's metrics."""
    base = (
        records.agg(F.count(F.lit(1)).cast("long").alias("records"))
        .crossJoin(cleaned.agg(F.count(F.lit(1)).cast("long").alias("cleaned_records")))
        .crossJoin(quality.select(F.col("score").alias("quality_score")))
        .crossJoin(cardinality.select(F.col("unique_stores").alias("stores"), F.col("unique_products").alias("products")))
        .crossJoin(alerts.agg(F.count(F.lit(1)).cast("long").alias("alert_count")))
        .withColumn("dataset_id", F.lit(int(dataset_id)).cast("long"))
    )
    latest = latest_run_rows(runs).where(F.col("dataset_id") == int(dataset_id)).select(
        "dataset_id", "run_id",
        *[round_even(F.col(f"val_metrics.{m}").cast("double"), 2).alias(f"val_{m}") for m in METRIC_NAMES],
        *[round_even(F.col(f"test_metrics.{m}").cast("double"), 2).alias(f"test_{m}") for m in METRIC_NAMES],
    )
    return base.join(latest, "dataset_id", "left").select(
        "dataset_id", "records", "cleaned_records", "quality_score", "stores", "products", "alert_count",
        "run_id", *[f"val_{m}" for m in METRIC_NAMES], *[f"test_{m}" for m in METRIC_NAMES],
    )
