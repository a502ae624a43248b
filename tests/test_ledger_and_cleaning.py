"""Stock ledger against a plain loop, and the cleaning laws on the odd-rows tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockcast.operators import clean as cl
from stockcast.operators import ledger as lg
from stockcast.plans.common import raw_sales

EVENTS_SCHEMA = "event_id bigint, ts timestamp, store_id bigint, item_id bigint, quantity double, received_at timestamp"
STATS_SCHEMA = "store_id bigint, item_id bigint, avg_daily_demand double, demand_std double, annual_demand double, history_rows bigint"


def _loop(opening, quantities):
    stock, out = opening, []
    for q in quantities:
        stock = max(0.0, stock - q)
        out.append(stock)
    return out


def test_ledger_matches_loop_with_oversell_and_returns(spark):
    # made-up sale events for the test
    t0 = dt.datetime(2024, 1, 1)
    qty = [3.0, 50.0, -7.0, 2.0, -1.0, 10.0, 4.0, -20.0, 5.0, 1.0]
    events = [(i + 1, t0 + dt.timedelta(hours=9 * i), 1, 1, q, t0) for i, q in enumerate(qty)]
    events.append((99, t0 + dt.timedelta(days=1), 1, 1, None, t0))  # no quantity: skipped
    events.append((98, t0, 9, 9, 5.0, t0))  # series without history: skipped
    events.append((3, t0 + dt.timedelta(hours=18), 1, 1, -7.0, t0 + dt.timedelta(days=3)))  # a late repeat delivery
    stats = spark.createDataFrame([(1, 1, 2.0, 1.0, 730.0, 400)], STATS_SCHEMA)
    ledger = lg.stock_ledger(spark.createDataFrame(events, EVENTS_SCHEMA), stats, chunks=4)
    got = [r.stock_after for r in ledger.orderBy("ts", "event_id").collect()]
    assert got == pytest.approx(_loop(30.0, qty))
    quarantine = lg.ledger_quarantine(spark.createDataFrame(events, EVENTS_SCHEMA), stats)
    assert sorted(r.event_id for r in quarantine.collect()) == [98, 99]


def test_events_of_one_moment_spread_over_many_chunks(spark):
    # made-up sale events for the test: one series sells all of them at the same time
    t0 = dt.datetime(2024, 1, 1)
    qty = [float((i * 37) % 11 - 4) for i in range(4000)]
    events = spark.createDataFrame([(i, t0, 1, 1, q, t0) for i, q in enumerate(qty)], EVENTS_SCHEMA)
    sizes = [r["count"] for r in lg.in_chunks(events, ["ts", "event_id"], 8).groupBy("_chunk").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
    stats = spark.createDataFrame([(1, 1, 2.0, 1.0, 730.0, 400)], STATS_SCHEMA)
    got = [r.stock_after for r in lg.stock_ledger(events, stats, chunks=8).orderBy("event_id").collect()]
    assert got == pytest.approx(_loop(30.0, qty))


def test_cleaning_accounts_for_every_raw_row(spark, odd_dir):
    raw = raw_sales(spark, odd_dir)
    tagged = cl.tag_issues(raw)
    counts = cl.issue_counts(tagged).first()
    removed = counts.duplicate_row + counts.invalid_date + counts.negative_sales
    assert raw.count() == counts.cleaned_rows + removed
    cleaned = cl.clean_sales(tagged, raw.columns)
    assert cleaned.count() == counts.cleaned_rows
    assert cleaned.count() == cleaned.distinct().count()
    flagged = cl.flagged_rows(tagged, raw.columns).groupBy("issue").count().collect()
    by_issue = {r["issue"]: r["count"] for r in flagged}
    assert by_issue.get("duplicate_row", 0) == counts.duplicate_row
    assert by_issue.get("outlier_sales", 0) == counts.outlier_sales


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    from stockcast.plans.common import features

    a = features(spark, small_dir).agg(F.sum("rolling_mean_28"), F.count("*")).first()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = features(spark, small_dir).agg(F.sum("rolling_mean_28"), F.count("*")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a[1] == b[1] and a[0] == pytest.approx(b[0])


def test_one_pass_profile_equals_direct_profiles(spark, odd_dir):
    from stockcast.operators import profile as pr

    raw = raw_sales(spark, odd_dir)
    row = pr.profile_from_groups(cl.tag_issues(raw), raw.columns)
    direct = pr.quality_counts(raw).first()
    got = row.first()
    for name in ["n", "missing_values", "duplicate_rows", "invalid_dates", "negative_sales", "outliers"]:
        assert got[name] == direct[name], name
    assert pr.quality_from_counts(row).first() == pr.quality_score(raw).first()
    by_col = {r.column_name: r.null_count for r in pr.column_profile_from_groups(row, raw).collect()}
    assert by_col == {r.column_name: r.null_count for r in pr.column_profile(raw).collect()}


def test_approximate_quartiles_stay_within_the_rank_bound(spark, mid_dir):
    import numpy as np

    from stockcast.operators import profile as pr

    raw = raw_sales(spark, mid_dir)
    got = pr.iqr_outlier_count(raw, approximate=True).first()
    values = np.sort(np.array([r[0] for r in cl.parse_raw(raw, date_col=None).select("_sales_num")
                               .where("_sales_num IS NOT NULL").collect()]))
    n = len(values)
    for q, p in ((got.q1, 0.25), (got.q3, 0.75)):
        assert q in set(values)
        lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right") - 1
        target = p * (n - 1)
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n
    iqr = got.q3 - got.q1
    expected = 0 if iqr == 0 else int(np.sum((values < got.q1 - 1.5 * iqr) | (values > got.q3 + 1.5 * iqr)))
    assert got.outliers == expected


def test_profile_counts_distinct_keys_after_adding_up_each_series(spark):
    from stockcast.operators import clean, profile

    rows = [("2020-01-01", 1, 7, "3"), ("2020-01-01", 1, 7, "3"), ("2020-01-02", 1, None, "-1"), ("2020-01-03", 2, 7, "x"), ("bad", None, 8, "0")]
    raw = spark.createDataFrame(rows, "date string, store_id long, item_id long, sales string")
    found = profile.profile_from_groups(clean.copy_groups(raw).localCheckpoint(), raw.columns)
    row = found.first()
    assert (row.n, row.n_stores, row.n_items, row.duplicate_rows, row.invalid_dates, row.negative_sales) == (5, 2, 2, 1, 1, 1)
    assert (row._null_1, row._null_2, str(row.date_start), str(row.date_end)) == (1, 1, "2020-01-01", "2020-01-03")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Expand")[-1]
