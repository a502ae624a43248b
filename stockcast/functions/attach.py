"""Attaching every row of a table (scenarios, declared events) to every series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_each(df: DataFrame, other: DataFrame, alias: str) -> DataFrame:
    """One row per row of ``df`` and row of ``other``, whose columns become ``alias.*``.

    Every pair is wanted, so the tables are crossed; Spark broadcasts one of
    them only if its size allows.
    """
    return df.crossJoin(other.select(F.struct(*other.columns).alias(alias)))
