"""Series windows.

A series is one (store_id, item_id) ordered by date, then sales ascending with
NULLs first.  Every window counts rows, never days.  A series of daily sales
holds at most one row per day and copy, so a partition of this window stays
small however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

from stockcast.config import SERIES_KEYS


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy(F.col("date").asc(), F.col("sales").asc_nulls_first())


def series_window_desc() -> WindowSpec:
    """Reverse series order: row 1 is the newest row."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(F.col("date").desc(), F.col("sales").desc_nulls_last())


def trailing(rows: int) -> WindowSpec:
    """The up to ``rows`` rows just before the current one."""
    return series_window().rowsBetween(-rows, -1)


def between(start: int, end: int) -> WindowSpec:
    return series_window().rowsBetween(start, end)


def all_before() -> WindowSpec:
    return series_window().rowsBetween(Window.unboundedPreceding, -1)
