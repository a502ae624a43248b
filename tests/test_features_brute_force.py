"""Window features against a plain pandas computation on series with nulls, zeros, gaps and ties."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from stockcast.operators import features as fe


def _panel_rows(seed=7):
    """Made-up daily sales of two series for the test."""
    rng = np.random.default_rng(seed)
    rows = []
    for item in (1, 2):
        day = dt.date(2016, 1, 1)
        for i in range(140):
            day += dt.timedelta(days=int(rng.integers(1, 3)))  # gaps of one day now and then
            v = float(rng.integers(0, 6)) if rng.random() > 0.08 else None
            rows.append((1, item, day, v))
            if i == 50:
                rows.append((1, item, day, 3.0))  # a second row on the same date
    return rows


def _pandas_features(df: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in df.sort_values(["store_id", "item_id", "date", "sales"], na_position="first").groupby(["store_id", "item_id"]):
        g = g.copy()
        y = g["sales"]
        prev = y.shift(1)
        g["lag_7"] = y.shift(7)
        g["rolling_mean_14"] = prev.rolling(14, min_periods=7).mean()
        g["rolling_std_28"] = prev.rolling(28, min_periods=5).std()
        g["rolling_median_28"] = prev.rolling(28, min_periods=5).median()
        g["demand_volatility"] = prev.expanding(min_periods=5).std()
        g["intermittent_demand_indicator"] = prev.rolling(28, min_periods=5).apply(
            lambda x: float(np.sum(x == 0)) / len(x), raw=True
        )
        recent = prev.rolling(28, min_periods=5).mean()
        before = y.shift(29).rolling(28, min_periods=5).mean()
        g["trend_slope"] = (recent - before) / 28
        g["recent_growth_rate"] = ((recent - before) / before).where(before != 0)
        out.append(g)
    return pd.concat(out)


def test_window_features_match_pandas(spark):
    rows = _panel_rows()
    panel = spark.createDataFrame(rows, "store_id bigint, item_id bigint, date date, sales double")
    got = fe.all_features(panel).toPandas()
    want = _pandas_features(pd.DataFrame(rows, columns=["store_id", "item_id", "date", "sales"]))
    key = ["store_id", "item_id", "date", "sales"]
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    assert len(got) == len(want)
    for c in ["lag_7", "rolling_mean_14", "rolling_std_28", "rolling_median_28", "demand_volatility",
              "intermittent_demand_indicator", "trend_slope", "recent_growth_rate"]:
        np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-9, err_msg=c)


def test_iso_week_53_and_weekday(spark):
    panel = spark.createDataFrame([(1, 1, dt.date(2016, 1, 3), 1.0)], "store_id bigint, item_id bigint, date date, sales double")
    r = fe.calendar_features(panel).first()
    assert (r.week, r.day_of_week, r.is_weekend) == (53, 6, 1)


def test_changing_a_sale_leaves_earlier_features_unchanged(spark):
    rows = _panel_rows(seed=3)
    base = fe.all_features(spark.createDataFrame(rows, "store_id bigint, item_id bigint, date date, sales double"))
    changed_rows = list(rows)
    k = 100
    s, i, d, v = changed_rows[k]
    changed_rows[k] = (s, i, d, 999.0)
    changed = fe.all_features(spark.createDataFrame(changed_rows, "store_id bigint, item_id bigint, date date, sales double"))
    cutoff = rows[k][2]
    cols = [c for c in base.columns if c not in ("sales",)]
    a = base.where((base.item_id == rows[k][1]) & (base.date <= cutoff)).select(*cols).toPandas()
    b = changed.where((changed.item_id == rows[k][1]) & (changed.date <= cutoff)).select(*cols).toPandas()
    key = ["store_id", "item_id", "date"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


@pytest.mark.parametrize("n_rows,kept", [(90, 0), (91, 1)])
def test_warm_up_drops_first_ninety_rows(spark, n_rows, kept):
    rows = [(1, 1, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i % 7)) for i in range(n_rows)]
    panel = spark.createDataFrame(rows, "store_id bigint, item_id bigint, date date, sales double")
    assert fe.feature_table(panel).count() == kept


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_of_recent_rows_are_computed_once(spark):
    panel = spark.createDataFrame(_panel_rows(), "store_id bigint, item_id bigint, date date, sales double")
    for features in (fe.rolling_window_features(panel), fe.latest_features(fe.feature_table(panel))):
        assert _plan(features).count("ArrowEvalPython") == 1 and "percentile(" not in _plan(features)
    # Jobs that use none of them don't compute them.
    assert "ArrowEvalPython" not in _plan(fe.feature_table(panel).select("store_id", "date", "sales", "demand_volatility"))


def test_equal_sales_have_no_deviation(spark):
    rows = [(1, 1, dt.date(2020, 1, 1) + dt.timedelta(days=i), 0.1) for i in range(40)]
    panel = spark.createDataFrame(rows, "store_id bigint, item_id bigint, date date, sales double")
    stats = fe.rolling_window_features(panel).orderBy("date").collect()
    assert [r.rolling_std_28 for r in stats] == [None] * 5 + [0.0] * 35
    assert [r.rolling_min_28 for r in stats] == [r.rolling_median_28 for r in stats] == [None] * 5 + [0.1] * 35


def test_statistics_carry_over_from_batch_to_batch(spark):
    panel = spark.createDataFrame(_panel_rows(), "store_id bigint, item_id bigint, date date, sales double")
    key = ["store_id", "item_id", "date", "sales"]
    whole = fe.rolling_window_features(panel).toPandas().sort_values(key).reset_index(drop=True)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "9")
    try:
        parts = fe.rolling_window_features(panel).toPandas().sort_values(key).reset_index(drop=True)
    finally:
        spark.conf.set(size, before)
    pd.testing.assert_frame_equal(whole, parts)


def test_rows_do_not_carry_copies_of_the_rows_before_them(spark):
    panel = spark.createDataFrame(_panel_rows(), "store_id bigint, item_id bigint, date date, sales double")
    assert "collect_list" not in _plan(fe.feature_table(panel))
