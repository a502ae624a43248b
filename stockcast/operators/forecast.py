"""Chronological split, simple baseline forecasts and error metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import SERIES_KEYS
from stockcast.functions.windows import series_window, series_window_desc

K = list(SERIES_KEYS)
BASELINE_METHODS = ["naive", "seasonal_naive", "moving_average", "exponential_smoothing"]


def time_split(features: DataFrame, horizon: int = 14, val_days: int = 90, latest: dt.date | None = None) -> DataFrame:
    """Label rows train, val or test by calendar days before ``latest``, by default the table-wide latest date.

    The job fails inside the plan, before any row is returned, when a split is empty.
    """
    bounds = features.agg((F.max("date") if latest is None else F.lit(latest)).alias("_max"))
    bounds = bounds.select(
        F.date_sub(F.col("_max"), horizon - 1).alias("_test_start"),
        F.date_sub(F.date_sub(F.col("_max"), horizon - 1), val_days).alias("_val_start"),
    )
    labelled = features.crossJoin(F.broadcast(bounds)).withColumn(
        "split",
        F.when(F.col("date") >= F.col("_test_start"), F.lit("test"))
        .when(F.col("date") >= F.col("_val_start"), F.lit("val"))
        .otherwise(F.lit("train")),
    ).drop("_test_start", "_val_start")
    counts = labelled.agg(
        F.count_if(F.col("split") == "train").alias("_n_train"),
        F.count_if(F.col("split") == "val").alias("_n_val"),
        F.count_if(F.col("split") == "test").alias("_n_test"),
    )
    guard = counts.select(
        F.when(
            (F.col("_n_train") == 0) | (F.col("_n_val") == 0) | (F.col("_n_test") == 0),
            F.raise_error(F.lit("time split left a train, validation or test part empty")),
        ).alias("_guard")
    )
    # A filter on the guard keeps it in the plan (a merely dropped column would
    # be pruned away); it passes every row unless the guard raises.
    return labelled.crossJoin(F.broadcast(guard)).where(F.col("_guard").isNull()).drop("_guard")


def error_metrics(pairs: DataFrame, by: list[str], actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """MAE, RMSE, MAPE, sMAPE, WAPE and bias of ``forecast - actual`` per group."""
    a, f = F.col(actual), F.col(forecast)
    e = f - a
    denom = F.abs(a) + F.abs(f)
    abs_sum = F.sum(F.abs(a))
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100.0 * F.avg(F.when(a != 0, F.abs(e) / F.abs(a)))).alias("mape"),
        (200.0 * F.avg(F.when(denom == 0, F.lit(0.0)).otherwise(F.abs(e) / denom))).alias("smape"),
        F.when(abs_sum != 0, 100.0 * F.sum(F.abs(e)) / abs_sum).alias("wape"),
        F.avg(e).alias("bias"),
    )


def _series_fits(train: DataFrame, season: int, window: int, alpha: float) -> DataFrame:
    """One row per series with the four baseline parameters fitted on its train rows."""
    rd = F.col("_rd")
    y = F.col("sales")
    ranked = train.select(*K, "sales", F.row_number().over(series_window_desc()).alias("_rd"))
    decay = F.pow(F.lit(1.0 - alpha), (rd - 1).cast("double"))
    return ranked.groupBy(*K).agg(
        F.count(F.lit(1)).alias("_n_train"),
        F.max(F.when(rd == 1, y)).alias("_naive"),
        F.array(*[F.max(F.when(rd == k, y)) for k in range(1, season + 1)]).alias("_season"),
        F.avg(F.when(rd <= window, y)).alias("_ma"),
        F.sum(y * alpha * decay).alias("_es_body"),
        F.max_by(y, rd).alias("_oldest"),
        F.max(rd).alias("_max_rd"),
    ).withColumn(
        "_es",
        F.col("_es_body") + F.col("_oldest") * F.pow(F.lit(1.0 - alpha), F.col("_max_rd").cast("double")),
    )


def baseline_forecasts(split: DataFrame, min_train_rows: int = 10, season: int = 7, window: int = 28,
                       alpha: float = 0.3, fit_splits: tuple[str, ...] = ("train",)) -> DataFrame:
    """Forecasts of the four simple methods for each series' test rows.

    Series qualify with at least one test row and ``min_train_rows`` rows in
    ``fit_splits``.  Step i pairs with the i-th test row of the series.
    """
    fits = _series_fits(split.where(F.col("split").isin(*fit_splits)), season, window, alpha)
    fits = fits.where(F.col("_n_train") >= min_train_rows)
    test = split.where(F.col("split") == "test").select(
        *K, "date", F.col("sales").alias("actual"), F.row_number().over(series_window()).alias("step")
    )
    j = test.join(fits, K)
    seasonal = F.element_at(F.col("_season"), (F.lit(season) - F.pmod(F.col("step") - 1, F.lit(season))).cast("int"))
    methods = F.array(
        F.struct(F.lit("naive").alias("method"), F.col("_naive").alias("forecast")),
        F.struct(F.lit("seasonal_naive").alias("method"), seasonal.alias("forecast")),
        F.struct(F.lit("moving_average").alias("method"), F.col("_ma").alias("forecast")),
        F.struct(F.lit("exponential_smoothing").alias("method"), F.col("_es").alias("forecast")),
    )
    return j.select(*K, "step", "date", "actual", F.explode(methods).alias("_m")).select(
        *K, F.col("_m.method").alias("method"), F.col("step").cast("int"), "date", "actual",
        F.col("_m.forecast").alias("forecast"),
    )


def series_forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    m = error_metrics(forecasts, [*K, "method"])
    return m.select(*K, "method", "n", "mae", "rmse", "mape", "smape", "wape", "bias")


def baseline_backtest(forecasts: DataFrame) -> DataFrame:
    m = error_metrics(forecasts, ["method"])
    return m.select("method", "n", "mae", "rmse", "mape", "smape", "wape", "bias")



def future_forecasts(history: DataFrame, horizon: int = 14, min_rows: int = 10, season: int = 7,
                     window: int = 28, alpha: float = 0.3) -> DataFrame:
    """The four simple methods fitted on each series' whole history, for the ``horizon`` days after it.

    Step i is dated i days after the series' last row.  One row per series,
    method and step.
    """
    fits = _series_fits(history, season, window, alpha).where(F.col("_n_train") >= min_rows)
    last = history.groupBy(*K).agg(F.max("date").alias("_last"))
    steps = fits.join(last, K).select("*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("step"))
    seasonal = F.element_at(F.col("_season"), (F.lit(season) - F.pmod(F.col("step") - 1, F.lit(season))).cast("int"))
    methods = F.array(
        F.struct(F.lit("naive").alias("method"), F.col("_naive").alias("forecast")),
        F.struct(F.lit("seasonal_naive").alias("method"), seasonal.alias("forecast")),
        F.struct(F.lit("moving_average").alias("method"), F.col("_ma").alias("forecast")),
        F.struct(F.lit("exponential_smoothing").alias("method"), F.col("_es").alias("forecast")),
    )
    return steps.select(*K, "step", F.date_add(F.col("_last"), F.col("step")).alias("date"),
                        F.explode(methods).alias("_m")).select(
        *K, F.col("_m.method").alias("method"), F.col("step").cast("int"), "date", F.col("_m.forecast").alias("forecast")
    )
