"""Hand-built cases for the inventory, metric, class and health formulas."""

import math

import pytest
from pyspark.sql import functions as F

from stockcast.operators import forecast as fc
from stockcast.operators import inventory as iv

STATS_SCHEMA = "store_id bigint, item_id bigint, avg_daily_demand double, demand_std double, annual_demand double, history_rows bigint"
POLICY_SCHEMA = (
    "store_id bigint, item_id bigint, lead_time_days int, service_level double, ordering_cost double, "
    "holding_cost_per_unit_per_year double, current_stock double, min_order_qty double, "
    "max_stock_capacity double, updated_at timestamp"
)

# (mu, sigma, annual, lead, level, order cost, holding cost, stock) -> (ss, rop, eoq, order, risk, overstock)
CASES = [
    ((10, 3, 3650, 9, 0.95, 10, 2, 0), (14.80, 104.80, 191.05, 295.85, "CRITICAL", False)),
    ((20, 4, 7300, 5, 0.90, 10, 2, 0), (11.46, 111.46, 270.19, 381.65, "CRITICAL", False)),
    ((10, 2, 3650, 7, 0.95, 50, 5, 0), (8.70, 78.70, 270.19, 348.89, "CRITICAL", False)),
    ((10, 2, 3650, 7, 0.95, 50, 0, 0), (8.70, 78.70, 0.0, 78.70, "CRITICAL", False)),
    ((10, 2, 3650, 7, 0.95, 50, 5, 1000), (8.70, 78.70, 270.19, 0.0, "LOW", True)),
    ((10, 2, 3650, 7, 0.95, 50, 5, 1), (8.70, 78.70, 270.19, 347.89, "CRITICAL", False)),
]


def _plan(spark, case, min_order=0.0, cap=None):
    mu, sigma, annual, lead, level, s_cost, h, stock = case
    stats = spark.createDataFrame([(1, 1, float(mu), float(sigma), float(annual), 400)], STATS_SCHEMA)
    policy = spark.createDataFrame(
        [(1, 1, lead, float(level), float(s_cost), float(h), float(stock), float(min_order), cap, None)],
        POLICY_SCHEMA,
    ).withColumn("updated_at", F.current_timestamp())
    return iv.inventory_plan(stats, policy).first()


@pytest.mark.parametrize("case,expected", CASES)
def test_inventory_quantities(spark, case, expected):
    row = _plan(spark, case)
    ss, rop, eoq, order, risk, over = expected
    assert row.safety_stock == pytest.approx(ss, abs=0.05)
    assert row.reorder_point == pytest.approx(rop, abs=0.05)
    assert row.eoq == pytest.approx(eoq, abs=0.5)
    assert row.suggested_order == pytest.approx(order, abs=0.05)
    assert row.stockout_risk == risk
    assert row.overstock_risk == over


def test_minimum_order_then_capacity(spark):
    # order 348.89 is below the minimum 600, raised to it, then capped at capacity - stock = 500
    row = _plan(spark, (10, 2, 3650, 7, 0.95, 50, 5, 0), min_order=600.0, cap=500.0)
    assert row.suggested_order == pytest.approx(500.0)


def test_service_level_z_nearest_lower_on_tie(spark):
    policy = spark.createDataFrame(
        [(1, i, 7, lv, None, None, None, None, None, None) for i, lv in enumerate([0.8, 0.93, 0.999, 0.975, None])],
        POLICY_SCHEMA,
    ).withColumn("updated_at", F.current_timestamp())
    z = {r.item_id: r.z for r in iv.effective_policy(policy).collect()}
    assert z == {0: 1.2816, 1: 1.6449, 2: 2.3263, 3: 1.96, 4: 1.6449}


def test_one_row_history_has_no_safety_stock(spark):
    stats = spark.createDataFrame([(1, 1, 5.0, None, 1825.0, 1)], STATS_SCHEMA)
    policy = spark.createDataFrame([], POLICY_SCHEMA)
    row = iv.inventory_plan(stats, policy).first()
    assert row.safety_stock is None and row.reorder_point is None
    assert row.suggested_order == 0.0 and row.stockout_risk == "LOW"


def test_error_metrics_on_four_points(spark):
    pairs = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 36.0)], "actual double, forecast double")
    m = fc.error_metrics(pairs, []).first()
    assert m.mae == pytest.approx(2.75)
    assert m.bias == pytest.approx(-0.25)
    assert m.rmse == pytest.approx(math.sqrt(33 / 4))
    assert m.mape == pytest.approx(12.5)
    assert m.smape == pytest.approx(12.1896, abs=1e-4)
    assert m.wape == pytest.approx(11.0)


def test_perfect_forecast_has_zero_error(spark):
    pairs = spark.createDataFrame([(5.0, 5.0), (10.0, 10.0), (15.0, 15.0), (0.0, 0.0)], "actual double, forecast double")
    m = fc.error_metrics(pairs, []).first()
    assert (m.mae, m.rmse, m.wape, m.bias, m.smape) == (0.0, 0.0, 0.0, 0.0, 0.0)


def test_health_score_bounds(spark):
    healthy = _plan_health(spark, mu=10.0, sigma=0.0, stock=100.0)
    assert healthy == 100
    poor = _plan_health(spark, mu=10.0, sigma=20.0, stock=1.0)
    assert 0 <= poor < 100


def _plan_health(spark, mu, sigma, stock):
    stats = spark.createDataFrame([(1, 1, mu, sigma, mu * 365, 400)], STATS_SCHEMA)
    policy = spark.createDataFrame([(1, 1, 7, 0.95, 50.0, 5.0, stock, 0.0, None, None)], POLICY_SCHEMA).withColumn(
        "updated_at", F.current_timestamp()
    )
    return iv.inventory_health(stats, policy).first().health_score


def test_time_split_fails_when_a_part_is_empty(spark):
    import datetime as dt

    from pyspark.errors import PySparkException

    # made-up feature rows covering only the last ten days, so train and validation are empty
    rows = [(1, 1, dt.date(2023, 12, 20) + dt.timedelta(days=i), 1.0) for i in range(10)]
    feats = spark.createDataFrame(rows, "store_id bigint, item_id bigint, date date, sales double")
    with pytest.raises(PySparkException, match="empty"):
        fc.time_split(feats, 14, 90).collect()
    ok = spark.createDataFrame([(1, 1, dt.date(2023, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(365)],
                               "store_id bigint, item_id bigint, date date, sales double")
    counts = {r.split: r["count"] for r in fc.time_split(ok, 14, 90).groupBy("split").count().collect()}
    assert counts == {"test": 14, "val": 90, "train": 261}
