"""Exact quantiles against NumPy, on values made up for the test."""

import numpy as np
import pytest

from stockcast.functions.quantiles import exact_quantiles


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_quantiles_equal_numpy(spark, size):
    rng = np.random.default_rng(size)
    values = np.where(rng.random(size) < 0.5, 3.0, rng.normal(0, 9, size).round(2))
    times = rng.integers(1, 4, size)
    rows = spark.createDataFrame([*zip(values.tolist(), times.tolist()), (None, 5)], "v double, n long")
    shares = [0.0, 0.25, 0.5, 0.75, 1.0]
    assert exact_quantiles(rows, "v", shares) == pytest.approx(np.quantile(values, shares).tolist())
    assert exact_quantiles(rows, "v", shares, "n") == pytest.approx(np.quantile(np.repeat(values, times), shares).tolist())


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]) == [None]
