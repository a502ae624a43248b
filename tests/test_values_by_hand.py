"""Results worked out by hand or in plain Python, on small rows made up for the tests."""

import datetime as dt
import math
import statistics as st

import pytest

from stockcast.operators import forecast, inventory, profile, runs, scenarios
from stockcast.operators.recommendations import recommendations

START = dt.date(2023, 1, 1)
Z = 1.6449  # of a service level of 95 percent
SALES = "store_id long, item_id long, date date, sales double"
STATS = "store_id long, item_id long, avg_daily_demand double, demand_std double, annual_demand double, history_rows long"
VALUES = "store_id long, item_id long, annual_value double, demand_mean double, demand_std double, cv double"
POLICY = (
    "store_id long, item_id long, lead_time_days int, service_level double, ordering_cost double, "
    "holding_cost_per_unit_per_year double, current_stock double, min_order_qty double, max_stock_capacity double, updated_at timestamp"
)
METRICS = "struct<mae:double,rmse:double,mape:double,smape:double,wape:double,bias:double>"
RUNS = (
    "run_id long, dataset_id long, algorithm string, status string, trained_at timestamp, horizon int, residual_std double, "
    f"artifact_path string, val_metrics {METRICS}, test_metrics {METRICS}"
)


def series(store, item, sales):
    return [(store, item, START + dt.timedelta(i), float(y)) for i, y in enumerate(sales)]


# ---- profiles

@pytest.fixture(scope="module")
def upload(spark):
    rows = [
        ("2023-01-01", 1, 1, "10"), ("2023-01-01", 1, 1, "10"),  # a copy
        ("2023-01-03", 1, 2, "0"), ("soon", 2, 2, "12"), ("", 2, None, "-4"), (None, None, 3, "many"), ("2023-01-02", 2, 2, "11"),
        ("2023-02-01", 2, 2, "9"), ("2023-02-02", 2, 2, "900"), ("2023-02-03", 2, 2, None),
    ]
    return spark.createDataFrame(rows, "date string, store_id long, item_id long, sales string")


def test_profiles_of_an_upload(upload):
    columns = {r.column_name: (r.data_type, r.null_count, r.total_rows) for r in profile.column_profile(upload).collect()}
    assert columns == {"date": ("string", 1, 10), "store_id": ("bigint", 1, 10), "item_id": ("bigint", 1, 10), "sales": ("string", 1, 10)}
    assert tuple(profile.key_cardinality(upload).first()) == (2, 3)
    assert tuple(profile.date_profile(upload).first()) == (1, START, dt.date(2023, 2, 3))
    assert tuple(profile.sales_profile(upload).first()) == (1, 12.5)  # one zero among eight readable sales


def test_quality_score_of_an_upload(upload):
    # Missing: two dates, one store, one item and two sales. Quartiles of -4 0 9 10 10 11 12 900 are 6.75 and 11.25,
    # so -4 and 900 lie outside 0 to 18.
    assert tuple(profile.quality_score(upload).first()) == (76, 15.0, 2.0, 2.0, 2.0, 3.0)


# ---- simple forecasts

def plain_forecasts(history, steps):
    level = history[0]
    for y in history:
        level = 0.3 * y + 0.7 * level
    return {
        "naive": [history[-1]] * steps,
        "seasonal_naive": [history[-7:][i % 7] for i in range(steps)],
        "moving_average": [st.mean(history[-28:])] * steps,
        "exponential_smoothing": [level] * steps,
    }


def test_simple_forecasts_and_their_errors(spark):
    sales = [float((7 * i) % 13 + i // 10) for i in range(130)]
    features = spark.createDataFrame(series(1, 1, sales), SALES)
    test = sales[-14:]
    expected = plain_forecasts(sales[:26], 14)  # 90 days of validation and 14 of test follow the training rows
    split = forecast.baseline_forecasts(forecast.time_split(features))
    got = {}
    for r in split.orderBy("step").collect():
        got.setdefault(r.method, []).append(r.forecast)
        assert r.actual == test[r.step - 1]
    assert {m: pytest.approx(v) for m, v in expected.items()} == got
    for r in forecast.baseline_backtest(split).collect():
        errors = [f - a for f, a in zip(expected[r.method], test, strict=True)]
        assert r.n == 14 and r.bias == pytest.approx(st.mean(errors))
        assert r.mae == pytest.approx(st.mean(map(abs, errors))) and r.rmse == pytest.approx(math.sqrt(st.mean(e * e for e in errors)))
        assert r.wape == pytest.approx(100 * sum(map(abs, errors)) / sum(test))
    coming = {}
    for r in forecast.future_forecasts(features, horizon=9).orderBy("step").collect():
        coming.setdefault(r.method, []).append(r.forecast)
        assert r.date == START + dt.timedelta(129 + r.step)
    assert {m: pytest.approx(v) for m, v in plain_forecasts(sales, 9).items()} == coming


# ---- demand, segments and alerts

def test_demand_statistics(spark):
    long, short = [float(i % 17) for i in range(400)], [2.0, 4.0, 9.0]
    got = {r.item_id: r for r in inventory.demand_stats(spark.createDataFrame(series(1, 1, long) + series(1, 2, short), SALES)).collect()}
    assert got[1].avg_daily_demand == pytest.approx(st.mean(long[-90:])) and got[1].demand_std == pytest.approx(st.stdev(long[-90:]))
    assert got[1].annual_demand == sum(long[-365:]) and got[1].history_rows == 400
    assert (got[2].avg_daily_demand, got[2].annual_demand, got[2].history_rows) == (5.0, 1825.0, 3)


# ---- plans under other demand

def test_scenarios_events_and_growth(spark):
    stats = spark.createDataFrame([(1, 1, 10.0, 2.0, 3650.0, 400)], STATS)
    policy = spark.createDataFrame([(1, 1, 4, 0.95, 50.0, 5.0, 30.0, 500.0, 1.0, dt.datetime(2024, 1, 1))], POLICY)

    def plan(growth, lead):  # no minimum order and no capacity in these tables
        safety = Z * 2.0 * growth * math.sqrt(lead)
        reorder = 10 * growth * lead + safety
        return [round(v, 2) for v in (safety, reorder, max(0, reorder + math.sqrt(2 * 3650 * growth * 50 / 5) - 30))]

    figures = lambda r: [r.safety_stock, r.reorder_point, r.suggested_order]
    wanted = spark.createDataFrame([("calm", 0.0, 1.0), ("rush", 50.0, 1.125), ("slow", -20.0, 2.25)],
                                   "scenario string, demand_growth_pct double, lead_time_multiplier double")
    got = {r.scenario: r for r in scenarios.scenario_plans(stats, policy, wanted).collect()}
    for name, growth, lead in (("calm", 1, 4), ("rush", 1.5, 4), ("slow", 0.8, 9)):  # 4.5 days become 4
        assert got[name].lead_time_days == lead and figures(got[name]) == pytest.approx(plan(growth, lead), abs=0.011)
    events = spark.createDataFrame([(1, "fair", "May", "?", 50.0), (2, "unknown", None, None, None)],
                                   "event_id long, name string, start_date string, end_date string, expected_demand_impact_pct double")
    fair = scenarios.event_uplift_plans(stats, policy, events).collect()
    assert len(fair) == 1 and fair[0].forecast_demand_with_event == 15 and figures(fair[0]) == pytest.approx(plan(1.5, 4), abs=0.011)
    grown = scenarios.growth_impact(stats, policy, 50.0).first()
    before, after = plan(1, 4), plan(1.5, 4)
    assert [grown.base_safety_stock, grown.base_reorder_point, grown.base_suggested_order] == pytest.approx(before, abs=0.011)
    assert [grown.new_safety_stock, grown.new_reorder_point, grown.new_suggested_order] == pytest.approx(after, abs=0.011)
    assert grown.delta_reorder_point == pytest.approx(after[1] - before[1], abs=0.011)


# ---- reports over forecasting runs

def run(run_id, dataset, day, mae):
    metrics = None if mae is None else (mae, 2 * mae, 1.0, 1.0, 1.0, 0.0)
    return (run_id, dataset, "gbt", "done", dt.datetime(2024, 1, day), 14, 1.0, f"runs/{run_id}", metrics, metrics)


RUN_ROWS = [run(1, 1, 1, 9.0), run(2, 1, 5, 11.0), run(3, 1, 5, 15.5), run(3, 1, 5, 15.5), run(4, 2, 9, None), run(5, 3, 2, 15.0)]


def test_run_reports(spark):
    table = spark.createDataFrame(RUN_ROWS, RUNS)
    assert sorted((r.dataset_id, r.run_id) for r in runs.latest_runs(table).collect()) == [(1, 3), (2, 4), (3, 5)]
    watched = {r.dataset_id: r for r in runs.model_monitoring(table).collect()}
    assert [(i, watched[i].run_count, watched[i].retraining_recommended) for i in (1, 2, 3)] == [(1, 3, True), (2, 1, False), (3, 1, False)]
    assert [(h.run_id, h.test_mae) for h in watched[1].mae_history] == [(1, 9.0), (2, 11.0), (3, 15.5)]
    assert [(r.position, r.run_id, r.test_rmse) for r in runs.compare_runs(table).collect()] == [
        (1, 4, None), (2, 3, 31.0), (3, 2, 22.0), (4, 5, 30.0), (5, 1, 18.0),
    ]
    assert [(r.position, r.run_id) for r in runs.compare_runs(table, [1, 2, 99]).collect()] == [(1, 2), (2, 1)]


# ---- explanations
