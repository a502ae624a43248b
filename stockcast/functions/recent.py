"""Statistics of the rows just before each row of a series.

A sliding window aggregate is computed anew for every row, and a median costs
far more than a sum.  So Spark only brings the rows of a series together, in
their order, and NumPy computes all statistics of a whole batch of rows at once.
A batch needs no more than the last rows of the one before it, however long a
series is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.config import ROLLING_MEANS, ROLLING_STDS

# Executors need only NumPy and Arrow, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The 28 rows before the current one and the 28 before those.
REACH = 56
STATISTICS = [
    *(f"rolling_mean_{w}" for w, _ in ROLLING_MEANS), *(f"rolling_std_{w}" for w, _ in ROLLING_STDS),
    "rolling_min_28", "rolling_max_28", "rolling_median_28", "recent_mean", "prior_mean", "recent_zeros",
]


def rows_before(values: np.ndarray, position: np.ndarray) -> np.ndarray:
    """For each value from the 57th on, the 56 before it in its series, newest last; NaN beyond its start.

    ``position`` numbers those values within their series, from 1.
    """
    before = np.lib.stride_tricks.sliding_window_view(values[:-1], REACH)
    return np.where(np.arange(REACH, 0, -1) < position[:, None], before, np.nan)


def statistics(values: np.ndarray) -> dict[str, np.ndarray]:
    """Each of ``STATISTICS`` for every row of ``values``; NaN where too few values are known."""
    known = ~np.isnan(values)
    # Differences from one of the values keep the deviation of equal values exactly 0.
    lowest = np.min(np.where(known, values, np.inf), axis=1, initial=np.inf)
    base = np.where(np.isinf(lowest), 0.0, lowest)[:, None]
    plain, shifted = np.where(known, values, 0.0), np.where(known, values - base, 0.0)

    def mean(of: np.ndarray, start: int, end: int | None, least: int) -> np.ndarray:
        count = known[:, start:end].sum(axis=1)
        return np.where(count >= least, of[:, start:end].sum(axis=1) / np.maximum(count, 1), np.nan)

    def deviation(rows: int, least: int) -> np.ndarray:
        count = known[:, -rows:].sum(axis=1)
        apart = np.where(known[:, -rows:], shifted[:, -rows:] - mean(shifted, -rows, None, 1)[:, None], 0.0)
        return np.where(count >= least, np.sqrt((apart**2).sum(axis=1) / np.maximum(count - 1, 1)), np.nan)

    ordered = np.sort(values[:, -28:], axis=1)  # NaN stands last
    count = known[:, -28:].sum(axis=1)
    at = lambda place: np.where(count >= 5, np.take_along_axis(ordered, np.maximum(place, 0)[:, None], axis=1)[:, 0], np.nan)
    columns = [
        *(mean(plain, -rows, None, least) for rows, least in ROLLING_MEANS), *(deviation(rows, least) for rows, least in ROLLING_STDS),
        at(np.zeros_like(count)), at(count - 1), (at((count - 1) // 2) + at(count // 2)) / 2,
        mean(plain, -28, None, 5), mean(plain, -56, -28, 5), (values[:, -28:] == 0).sum(axis=1).astype(float),
    ]
    return dict(zip(STATISTICS, columns, strict=True))


def recent_statistics(value: Column, position: Column) -> Column:
    """A struct with each of ``STATISTICS`` of the rows before each row; NULL where too few values are known.

    ``position`` is the row's number in the series window.  That window has to
    be the step just before, as it leaves the rows in the order needed here.
    """

    def compute(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        earlier, last = np.full(REACH, np.nan), 0
        for value, position in batches:
            place = position.to_numpy(zero_copy_only=False)
            if np.any((place != 1) & (place != np.append(last, place[:-1]) + 1)):
                raise ValueError("the rows of a series do not follow each other")
            values = np.append(earlier, value.to_numpy(zero_copy_only=False))
            columns = statistics(rows_before(values, place))
            if len(place):
                earlier, last = values[-REACH:], place[-1]
            yield pa.StructArray.from_arrays([pa.array(c, from_pandas=True) for c in columns.values()], list(columns))

    compute.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    function = F.arrow_udf(compute, ", ".join(f"{name} double" for name in STATISTICS))
    # Otherwise a filter would be moved below it and take rows away that others need.
    return function.asNondeterministic()(value.cast("double"), position)
