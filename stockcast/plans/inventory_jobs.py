"""Inventory planning jobs: demand statistics, policy, quantities, risk and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import inventory as iv
from stockcast.plans.common import policy, stats


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent mean daily demand, its standard deviation and annual demand of each series."""
    return stats(spark, data_dir)


def effective_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest settings of each series with defaults and the service-level z."""
    return iv.effective_policy(policy(spark, data_dir))


def reorder_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time demand, safety stock, reorder point, EOQ and suggested order of each series."""
    return iv.reorder_quantities(stats(spark, data_dir), policy(spark, data_dir))


def stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out risk and overstock flag of each series at its current stock."""
    return iv.stock_risk(stats(spark, data_dir), policy(spark, data_dir))


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score of each series with its four deductions."""
    return iv.inventory_health(stats(spark, data_dir), policy(spark, data_dir))


def days_of_cover_plan(spark: SparkSession, data_dir: str, days: float = 10) -> DataFrame:
    """Plan of every series under the default policy with stock assumed to be days of demand."""
    return iv.days_of_cover_plan(stats(spark, data_dir), days)
