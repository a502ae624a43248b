"""Shared reading and derivation steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators.clean import clean_upload, tag_issues
from stockcast.operators.features import feature_table, sales_panel
from stockcast.operators.inventory import demand_stats
from stockcast.session import checkpointed
from stockcast.sources.tables import read_table


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales upload as delivered."""
    return read_table(spark, data_dir, "sales_raw")


def tagged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows with copy counts and the issue of each kept copy."""
    return tag_issues(raw_sales(spark, data_dir))


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned daily sales rows."""
    return clean_upload(raw_sales(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a date, a store and an item, reduced to the series panel."""
    return sales_panel(cleaned_sales(spark, data_dir))


def series_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and sales of every series, computed once for jobs that need no other feature."""
    return reused(features(spark, data_dir).select("store_id", "item_id", "date", "sales"))


def features(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """The feature rows; with ``reuse`` they are checkpointed once for jobs that read them in several branches."""
    out = feature_table(panel(spark, data_dir))
    return reused(out) if reuse else out


def stats(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Per-series demand statistics; with ``reuse`` they are checkpointed once."""
    out = demand_stats(features(spark, data_dir))
    return reused(out) if reuse else out


def reused(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder so every later branch reads the result."""
    return checkpointed(df)


def policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned per-series inventory settings."""
    return read_table(spark, data_dir, "inventory_policy")
