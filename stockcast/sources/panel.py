"""A stored sales panel that deliveries are merged into, with the newest figure for each series and day.

Layout under ``root``::

    figures/version=V/month=M/    every distinct figure ever delivered for a month
    figures-manifest/             one row per month and merge (append-only)

The store keeps figures, not decisions: a merge forms the union of the stored
and the delivered figures of a month and marks the current one anew.  A union
gives the same set in any order and however often a part of it is repeated, so
late files, corrections and repeated deliveries need no care, and figures that
were replaced stay readable.

A merge rewrites only the months that the delivery touches.  They become
visible together with their manifest rows, the last write; a merge that was cut
off leaves the panel as it was.  One merge runs at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.sources.datasets import _exists

KEY = ["date", "store_id", "item_id"]
FIGURE = [*KEY, "sales", "loaded_at"]
_MANIFEST = "month string, version string, merge_no long"


def _versions(spark: SparkSession, root: str) -> dict[str, tuple[int, str]]:
    """The newest merge of each month, as ``(merge_no, version)``."""
    path = os.path.join(root, "figures-manifest")
    if not _exists(spark, path):
        return {}
    newest = spark.read.schema(_MANIFEST).parquet(path).groupBy("month").agg(F.max(F.struct("merge_no", "version")).alias("newest"))
    return {r.month: tuple(r.newest) for r in newest.collect()}


def _stored(spark: SparkSession, root: str, months: dict[str, tuple[int, str]], like: DataFrame | None = None) -> DataFrame:
    """The figures of some months; without any, no rows with the columns of ``like``."""
    if not months:
        if like is None:
            raise ValueError("no delivery has been merged yet")
        return like.where(F.lit(False))
    base = os.path.join(root, "figures")
    folders = [os.path.join(base, f"version={version}", f"month={month}") for month, (_, version) in sorted(months.items())]
    return spark.read.parquet(*folders)


def merge_delivery(delivery: DataFrame, root: str) -> None:
    """Add the cleaned rows of one or more delivery files to the panel at ``root``.

    ``delivery`` holds ``date, store_id, item_id, sales, loaded_at``; rows that
    lack a date or key are left out.  For each key the latest ``loaded_at``
    with a figure is current, at equal times the larger one; zero is a figure,
    NULL is current only where nothing else was ever delivered.
    """
    spark = delivery.sparkSession
    known = F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("item_id").isNotNull()
    new = delivery.where(known).select(*FIGURE)
    month = F.date_format("date", "yyyy-MM")
    touched = {r.month for r in new.select(month.alias("month")).distinct().collect()}
    if not touched:
        return
    versions = _versions(spark, root)
    stored = _stored(spark, root, {m: v for m, v in versions.items() if m in touched}, new)
    figures = stored.select(*FIGURE).unionByName(new).distinct()
    newest = Window.partitionBy(*KEY).orderBy(
        F.col("sales").isNull(), F.col("loaded_at").desc_nulls_last(), F.col("sales").desc_nulls_last()
    )
    marked = figures.withColumn("is_current", F.row_number().over(newest) == 1).withColumn("month", month)
    version = uuid.uuid4().hex
    marked.hint("rebalance", "month").write.partitionBy("month").parquet(os.path.join(root, "figures", f"version={version}"))
    merge_no = max((no for no, _ in versions.values()), default=0) + 1
    rows = [(m, version, merge_no) for m in sorted(touched)]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(os.path.join(root, "figures-manifest"))


def sales_figures(spark: SparkSession, root: str) -> DataFrame:
    """Every figure ever delivered, ``is_current`` telling the current ones from those that were replaced."""
    return _stored(spark, root, _versions(spark, root)).select(*FIGURE, "is_current")


def merged_panel(spark: SparkSession, root: str) -> DataFrame:
    """The current figure of every series and day."""
    return sales_figures(spark, root).where("is_current").select(*FIGURE)
