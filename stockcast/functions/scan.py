"""Distributed running sums over a global ordering.

A window without ``partitionBy`` moves every row to one task.  Here the rows
are range-partitioned on the full ordering (tie-breaking keys included, so a
value shared by many rows still spreads over tasks), each partition is
totalled, the per-partition offsets (one row per partition, so their size is
bounded by the partition count) are broadcast, and the running sum continues
inside each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.session import shared_dir


def _checkpointed(df: DataFrame) -> DataFrame:
    """Freeze ``df`` in the shared checkpoint folder so partition ids stay fixed across branches."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_ranges(df: DataFrame, order: list[Column], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``, the number of the row's range in ``order``; ranges hold about equally many rows.

    The borders are sampled anew whenever the plan runs, so save the result before reading it twice.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn(out, F.spark_partition_id())


def global_running_sum(df: DataFrame, value: str, order: list[Column], out: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out`` = running sum of ``value`` in ``order``, the current row included."""
    ranged = _checkpointed(in_ranges(df, order, "_pid", partitions))
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_ptotal"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_ptotal").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0.0),
        ).alias("_offset"),
    )
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_offset") + F.sum(value).over(local))
        .drop("_pid", "_offset")
    )
