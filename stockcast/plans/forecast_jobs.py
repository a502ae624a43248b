"""Split and baseline forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import forecast as fc
from stockcast.plans.common import series_sales


def time_split(spark: SparkSession, data_dir: str, horizon: int = 14, val_days: int = 90) -> DataFrame:
    """Train, validation and test labels of the feature rows by calendar days before the latest date."""
    return fc.time_split(series_sales(spark, data_dir), horizon, val_days).select(
        "store_id", "item_id", "date", "sales", "split"
    )


def baseline_forecasts(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Forecasts of four simple methods for each series' test rows, fitted on its train rows."""
    return fc.baseline_forecasts(fc.time_split(series_sales(spark, data_dir), horizon))


def series_forecast_accuracy(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Error metrics of each simple method per series on its test rows."""
    return fc.series_forecast_accuracy(baseline_forecasts(spark, data_dir, horizon))


def baseline_backtest(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Error metrics of each simple method pooled over all series."""
    return fc.baseline_backtest(baseline_forecasts(spark, data_dir, horizon))


def _future(spark: SparkSession, data_dir: str, method: str, horizon: int = 14) -> DataFrame:
    out = fc.future_forecasts(series_sales(spark, data_dir), horizon)
    return out.where(out.method == method).drop("method")


def naive_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Each series' last value, for the next ``horizon`` days."""
    return _future(spark, data_dir, "naive", horizon)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Each series' last seven values repeated in order, for the next ``horizon`` days."""
    return _future(spark, data_dir, "seasonal_naive", horizon)


def moving_average_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """The mean of each series' last 28 values, for the next ``horizon`` days."""
    return _future(spark, data_dir, "moving_average", horizon)


def exp_smoothing_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Each series' exponentially smoothed level (alpha 0.3), for the next ``horizon`` days."""
    return _future(spark, data_dir, "exponential_smoothing", horizon)
