"""Time-series features of the cleaned panel.

The panel is the cleaned rows with a date, a store and an item.  Every
feature frame ends at or before the previous row, so no feature sees its own
row's sales.  All features use the same series window, which Spark plans as a
single exchange and sort followed by window operators; per-series partitions stay small because a series holds about one
row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import FEATURE_COLUMNS, LAG_COLUMNS, LAGS, MODEL_FEATURES, ROLLING_COLUMNS
from stockcast.functions.numeric import gated, safe_divide
from stockcast.functions.recent import recent_statistics
from stockcast.functions.windows import all_before, series_window, series_window_desc

PANEL_COLUMNS = ["store_id", "item_id", "date", "sales"]


def sales_panel(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that have a date and both keys, reduced to the panel columns."""
    return cleaned.where(
        F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("item_id").isNotNull()
    ).select(*PANEL_COLUMNS)


def calendar_columns() -> list:
    d = F.col("date")
    dow = F.weekday(d)  # Monday 0 .. Sunday 6
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        dow.alias("day_of_week"),
        (dow >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
    ]


def lag_columns() -> list:
    w = series_window()
    return [F.lag("sales", n).over(w).alias(f"lag_{n}") for n in LAGS]


def with_recent(panel: DataFrame, *columns) -> DataFrame:
    """The panel with ``columns``, ``_position`` in the series and ``_recent``, the statistics of the rows just before each row."""
    placed = panel.select(*PANEL_COLUMNS, *columns, F.row_number().over(series_window()).alias("_position"))
    return placed.withColumn("_recent", recent_statistics(F.col("sales"), F.col("_position")))


def rolling_columns() -> list:
    """Trailing statistics, from the columns of ``with_recent``."""
    return [F.col(f"_recent.{name}").alias(name) for name in ROLLING_COLUMNS]


def history_columns() -> list:
    """What ``behavior_columns`` needs of all rows before each row."""
    y, past = F.col("sales"), all_before()
    return [
        gated(F.stddev_samp(y).over(past), F.count(y).over(past), 5).alias("_std"), F.avg(y).over(past).alias("_mean"),
    ]


def behavior_columns() -> list:
    """Volatility, trend and intermittency of the rows before each row, from ``with_recent`` and ``history_columns``."""
    std, recent, prior = F.col("_std"), F.col("_recent.recent_mean"), F.col("_recent.prior_mean")
    cv = F.when(std.isNotNull(), safe_divide(std, F.col("_mean")))
    intermittency = F.when(recent.isNotNull(), F.col("_recent.recent_zeros") / F.least(F.col("_position"), F.lit(28)))
    return [
        std.alias("demand_volatility"),
        cv.alias("coefficient_of_variation"),
        (1 - F.least(F.greatest(F.coalesce(cv, F.lit(1.0)), F.lit(0.0)), F.lit(1.0))).alias("demand_stability_score"),
        ((recent - prior) / 28).alias("trend_slope"),
        safe_divide(recent - prior, prior).alias("recent_growth_rate"),
        intermittency.alias("intermittent_demand_indicator"),
    ]


def calendar_features(panel: DataFrame) -> DataFrame:
    return panel.select(*PANEL_COLUMNS, *calendar_columns())


def lag_features(panel: DataFrame) -> DataFrame:
    return panel.select(*PANEL_COLUMNS, *lag_columns())


def rolling_window_features(panel: DataFrame) -> DataFrame:
    return with_recent(panel).select(*PANEL_COLUMNS, *rolling_columns())


def demand_behavior_features(panel: DataFrame) -> DataFrame:
    return with_recent(panel, *history_columns()).select(*PANEL_COLUMNS, *behavior_columns())


def all_features(panel: DataFrame) -> DataFrame:
    """Every feature of every panel row, before the warm-up filter."""
    return with_recent(panel, *lag_columns(), *history_columns()).select(
        *PANEL_COLUMNS, *calendar_columns(), *LAG_COLUMNS, *rolling_columns(), *behavior_columns()
    )


def feature_table(panel: DataFrame) -> DataFrame:
    """Rows whose sales and all ten lags are known: each series loses its first 90 rows."""
    feats = all_features(panel)
    keep = F.col("sales").isNotNull()
    for c in LAG_COLUMNS:
        keep = keep & F.col(c).isNotNull()
    return feats.where(keep).select(*PANEL_COLUMNS, *FEATURE_COLUMNS)


def latest_features(features: DataFrame) -> DataFrame:
    """The newest row of each series whose model features are all known."""
    complete = F.lit(True)
    for c in MODEL_FEATURES:
        complete = complete & F.col(c).isNotNull()
    rd = F.row_number().over(series_window_desc())
    return features.where(complete).withColumn("_rd", rd).where(F.col("_rd") == 1).drop("_rd")

