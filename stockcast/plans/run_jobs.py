"""Reports over the registry of forecasting runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import profile as pr
from stockcast.operators import runs as rn
from stockcast.operators import signals as sg
from stockcast.plans.common import cleaned_sales, features, raw_sales
from stockcast.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest registered run of each dataset."""
    return rn.latest_runs(_runs(spark, data_dir))


def model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run count, test error history and retraining advice per dataset."""
    return rn.model_monitoring(_runs(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str, run_ids: list[int] | None = None) -> DataFrame:
    """Validation and test metrics of chosen runs side by side, newest first."""
    return rn.compare_runs(_runs(spark, data_dir), run_ids)


def executive_summary(spark: SparkSession, data_dir: str, dataset_id: int = 1) -> DataFrame:
    """One row on the sales dataset: size, quality, breadth, alerts and latest model errors."""
    raw = raw_sales(spark, data_dir)
    return rn.executive_summary(
        dataset_id,
        raw,
        cleaned_sales(spark, data_dir),
        pr.quality_score(raw),
        pr.key_cardinality(raw),
        sg.alert_feed(features(spark, data_dir)),
        _runs(spark, data_dir),
    )
