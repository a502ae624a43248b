"""Segmentation, anomaly, alert, scenario and ranking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import inventory as iv
from stockcast.operators.recommendations import recommendations as rec
from stockcast.operators import rankings as rk
from stockcast.operators import scenarios as sc
from stockcast.operators import signals as sg
from stockcast.plans.common import features, policy, reused, stats
from stockcast.sources.tables import read_table


def series_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units, mean, sample std and coefficient of variation of each series over its feature rows."""
    return sg.series_value_stats(features(spark, data_dir))


def _value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reused(sg.series_value_stats(features(spark, data_dir)))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class of each series by its cumulative share of all units, largest first."""
    return sg.abc_classes(_value_stats(spark, data_dir)).select(
        "store_id", "item_id", "annual_value", "contribution_pct", "cumulative_pct", "abc_class"
    )


def xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """XYZ variability class of each series from its coefficient of variation."""
    return sg.xyz_classes(sg.series_value_stats(features(spark, data_dir)))


def abc_xyz_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined ABC-XYZ segment and value/risk quadrant of each series."""
    return sg.abc_xyz_segments(_value_stats(spark, data_dir))


def demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest volatility, trend and intermittency of each series with pattern and trend labels."""
    return sg.demand_profiles(features(spark, data_dir))


def sales_anomalies(spark: SparkSession, data_dir: str, z_threshold: float = 3.0) -> DataFrame:
    """Feature rows whose sales lie far from the series' trailing 28-row mean, as spikes or collapses."""
    return sg.sales_anomalies(features(spark, data_dir), z_threshold=z_threshold)


def top_anomalies(spark: SparkSession, data_dir: str, z_threshold: float = 3.0, limit: int = 50) -> DataFrame:
    """The strongest anomalies by score with the number of rows returned."""
    return rk.top_anomalies(sg.sales_anomalies(features(spark, data_dir), z_threshold=z_threshold), limit)


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose last week averages well above the four weeks before."""
    return sg.spike_alerts(features(spark, data_dir))


def volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose recent coefficient of variation is above 0.6."""
    return sg.volatility_alerts(features(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str, alert_type: str | None = None) -> DataFrame:
    """Spike and volatility alerts in one feed, optionally of one type."""
    return sg.alert_feed(features(spark, data_dir), alert_type)


def top_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten series with the most units, their share of all units and ABC class."""
    return rk.top_value_series(_value_stats(spark, data_dir))


def growth_impact(spark: SparkSession, data_dir: str, demand_growth_pct: float = 0.0) -> DataFrame:
    """Inventory quantities of every series before and after a demand growth percentage."""
    return sc.growth_impact(stats(spark, data_dir), policy(spark, data_dir), demand_growth_pct)


def scenario_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory quantities of every series under each demand scenario."""
    return sc.scenario_plans(stats(spark, data_dir), policy(spark, data_dir),
                             read_table(spark, data_dir, "demand_scenarios"))


def event_uplift_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory quantities of every series under each declared business event's demand impact."""
    return sc.event_uplift_plans(stats(spark, data_dir), policy(spark, data_dir),
                                 read_table(spark, data_dir, "business_events"))


def stockout_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten series most at risk of stock-out with ten days of assumed cover."""
    return rk.stockout_ranking(iv.days_of_cover_plan(stats(spark, data_dir), 10))


def policy_stockout_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten series most at risk of stock-out with their real stock and policy."""
    return rk.policy_stockout_ranking(iv.inventory_plan(stats(spark, data_dir), policy(spark, data_dir)))


def overstock_declining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series overstocked at 25 days of cover whose demand trend is decreasing."""
    feats = features(spark, data_dir, reuse=True)
    return rk.overstock_declining(iv.days_of_cover_plan(iv.demand_stats(feats), 25), sg.demand_profiles(feats))


def recommendations(spark: SparkSession, data_dir: str, dataset_id: int = 1, limit: int = 20) -> DataFrame:
    """Ranked actions: reorders, excess reductions, anomalies to investigate and retraining."""
    feats = features(spark, data_dir, reuse=True)
    plan = iv.days_of_cover_plan(iv.demand_stats(feats), 10)
    anomalies = rk.top_anomalies(sg.sales_anomalies(feats), 10)
    return rec(plan, anomalies, read_table(spark, data_dir, "model_runs"), dataset_id, limit)
