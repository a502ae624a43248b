"""Training, evaluation at past dates, forecasts of withheld days and orders from forecasts."""

import datetime as dt
import os
import tempfile

import pytest
from stockcast.operators import features as fe
from stockcast.operators import inventory as iv
from stockcast.plans.common import cleaned_sales

QUICK = {"max_rounds": 30, "patience": 10, "learning_rate": 0.2, "max_depth": 4}


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return fe.sales_panel(cleaned_sales(spark, small_dir)).checkpoint()


def test_orders_follow_the_forecast(spark):
    series = "store_id long, item_id long"
    forecasts = spark.createDataFrame([(1, 1, 2.0), (1, 1, 4.0), (1, 2, 0.0), (1, 9, 5.0)], f"{series}, point double")
    stats = spark.createDataFrame(
        [(1, 1, 10.0, 2.0, 3650.0, 400), (1, 2, 10.0, 2.0, 3650.0, 400), (1, 3, 1.0, 1.0, 365.0, 400)],
        f"{series}, avg_daily_demand double, demand_std double, annual_demand double, history_rows long",
    )
    policy = spark.createDataFrame(
        [], f"{series}, lead_time_days int, service_level double, ordering_cost double, holding_cost_per_unit_per_year double, "
        "current_stock double, min_order_qty double, max_stock_capacity double, updated_at timestamp",
    )
    got = {r.item_id: r for r in iv.forecast_driven_reorders(forecasts, stats, policy).collect()}
    past = {r.item_id: r for r in iv.inventory_plan(stats, policy).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].forecast_daily_demand, got[1].lead_time_demand, got[1].reorder_point) == (3.0, 21.0, round(21 + 1.6449 * 2 * 7**0.5, 2))
    assert all((got[i].safety_stock, got[i].eoq) == (past[i].safety_stock, past[i].eoq) for i in got)
    assert got[2].overstock_risk and got[2].lead_time_demand == 0
