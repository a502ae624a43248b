"""Feature jobs over the cleaned sales panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import features as fe
from stockcast.plans.common import features, panel


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every panel row."""
    return fe.calendar_features(panel(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the row 1 to 90 positions earlier in each series."""
    return fe.lag_features(panel(spark, data_dir))


def rolling_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing rolling means, standard deviations, minimum, maximum and median of earlier rows."""
    return fe.rolling_window_features(panel(spark, data_dir))


def demand_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, trend and intermittency measured on the rows before each row."""
    return fe.demand_behavior_features(panel(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of every panel row once its warm-up rows are dropped."""
    return features(spark, data_dir)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of each series with every model feature known."""
    return fe.latest_features(features(spark, data_dir))
