"""Profiling and cleaning jobs over the raw sales upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import clean as cl
from stockcast.operators import profile as pr
from stockcast.plans.common import cleaned_sales, raw_sales


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type and NULL count of every column of the raw upload."""
    return pr.column_profile(raw_sales(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw rows that repeat an earlier row."""
    return pr.duplicate_count(raw_sales(spark, data_dir))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores and items in the raw upload."""
    return pr.key_cardinality(raw_sales(spark, data_dir))


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable dates and the range of valid dates in the raw upload."""
    return pr.date_profile(raw_sales(spark, data_dir))


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative sales and the share of zero sales in the raw upload."""
    return pr.sales_profile(raw_sales(spark, data_dir))


def iqr_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales outside the 1.5 IQR fences of exact quartiles."""
    return pr.iqr_outlier_count(raw_sales(spark, data_dir))


def approx_iqr_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales outside the 1.5 IQR fences of sketched quartiles, for very large tables."""
    return pr.iqr_outlier_count(raw_sales(spark, data_dir), approximate=True)


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score out of 100 of the raw upload with its five deductions."""
    return pr.quality_score(raw_sales(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned daily sales rows: copies, invalid dates and negative sales removed."""
    return cleaned_sales(spark, data_dir)


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw rows, one per row and issue."""
    raw = raw_sales(spark, data_dir)
    return cl.flagged_rows(cl.tag_issues(raw), raw.columns)


def transformation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six cleaning steps with the number of rows each affected."""
    return cl.transformation_log(cl.issue_counts(cl.tag_issues(raw_sales(spark, data_dir))))
