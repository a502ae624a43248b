"""Repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.storage import saved


def with_text_key(docs: DataFrame, *keys: str) -> DataFrame:
    """Whole rows in ``doc``, beside the named columns and ``text_key``, the hash of the text."""
    return docs.select(F.struct("*").alias("doc"), *keys, F.xxhash64(F.col("text").cast("string")).alias("text_key"))


def joined_on(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on equal ``keys``, NULLs too; the keys stay once, from ``left``."""
    theirs = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"right_{k}"))
    return left.join(theirs, same, how).drop(*(f"right_{k}" for k in keys))


def one_of_each(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each combination of ``keys``; only rows that have copies are shuffled.

    The combinations that repeat are stored first, so that Spark knows their
    size and sends them to the rows where they are few.
    """
    repeated = saved(rows.groupBy(*keys).count().where("count > 1").drop("count"), "repeated-rows")
    copies = joined_on(rows, repeated, keys, "left_semi")
    numbered = copies.withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0))))
    return joined_on(rows, repeated, keys, "left_anti").unionByName(numbered.where("copy = 1").drop("copy"))
