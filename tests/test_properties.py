"""Properties checked on many generated inputs."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st


def _loop(opening, quantities):
    stock, out = opening, []
    for q in quantities:
        stock = max(0.0, stock - q)
        out.append(stock)
    return out


def _closed_form(opening, quantities):
    """stock_k = max(opening, max(C_1..C_k)) - C_k with C the running total, as the ledger computes it."""
    c = np.cumsum(quantities)
    return list(np.maximum(opening, np.maximum.accumulate(c)) - c)


@given(
    st.floats(min_value=0, max_value=1e4, allow_nan=False),
    st.lists(st.integers(min_value=-50, max_value=80).map(float), min_size=1, max_size=60),
)
@settings(max_examples=300, deadline=None)
def test_ledger_closed_form_equals_the_recurrence(opening, quantities):
    np.testing.assert_allclose(_closed_form(opening, quantities), _loop(opening, quantities), atol=1e-6)


def test_a_huge_group_of_copies_is_quarantined_in_full(spark):
    from stockcast.operators import clean as cl

    n = 250_001
    # made-up upload: one row delivered n times, plus one ordinary row
    one = spark.createDataFrame([("2021-01-01", 1, 1, "5")], "date string, store_id bigint, item_id bigint, sales string")
    raw = one.crossJoin(spark.range(n).select()).unionByName(
        spark.createDataFrame([("2021-01-02", 1, 1, "6")], "date string, store_id bigint, item_id bigint, sales string")
    )
    tagged = cl.tag_issues(raw)
    flagged = cl.flagged_rows(tagged, raw.columns)
    assert flagged.where("issue = 'duplicate_row'").count() == n - 1
    assert cl.clean_sales(tagged, raw.columns).count() == 2
