"""Constants and defaults shared by the jobs."""

from __future__ import annotations

SERIES_KEYS = ("store_id", "item_id")

# Candidate column names for each role, in priority order.
ROLE_CANDIDATES = {
    "date": ["date", "sale_date", "order_date", "day", "transaction_date"],
    "store": ["store_id", "store", "storeid", "shop_id", "location_id"],
    "item": ["item_id", "item", "itemid", "sku", "product_id", "product"],
    "sales": ["sales", "quantity", "qty", "units_sold", "demand", "sales_qty"],
}
ROLE_OUTPUT_NAMES = {"date": "date", "store": "store_id", "item": "item_id", "sales": "sales"}

# Inventory policy defaults used when a series has no setting.
DEFAULT_POLICY = {
    "lead_time_days": 7,
    "service_level": 0.95,
    "ordering_cost": 50.0,
    "holding_cost_per_unit_per_year": 5.0,
    "current_stock": 100.0,
    "min_order_qty": 0.0,
}

# Standard-normal z for the supported service levels: (service level, z).
SERVICE_LEVEL_Z = [(0.90, 1.2816), (0.95, 1.6449), (0.975, 1.96), (0.99, 2.3263)]

# Row offsets of the lag features.
LAGS = [1, 2, 3, 7, 14, 21, 28, 30, 60, 90]
# Rolling means: (window rows, minimum non-null values).
ROLLING_MEANS = [(7, 3), (14, 7), (28, 14), (30, 15)]
# Rolling sample standard deviations: (window rows, minimum non-null values).
ROLLING_STDS = [(7, 3), (28, 5)]

CALENDAR_COLUMNS = [
    "year", "month", "quarter", "day", "week", "day_of_week", "is_weekend",
    "is_month_start", "is_month_end", "day_of_month", "week_of_year",
]
LAG_COLUMNS = [f"lag_{n}" for n in LAGS]
ROLLING_COLUMNS = (
    [f"rolling_mean_{w}" for w, _ in ROLLING_MEANS]
    + [f"rolling_std_{w}" for w, _ in ROLLING_STDS]
    + ["rolling_min_28", "rolling_max_28", "rolling_median_28"]
)
BEHAVIOR_COLUMNS = [
    "demand_volatility", "coefficient_of_variation", "demand_stability_score",
    "trend_slope", "recent_growth_rate", "intermittent_demand_indicator",
]
FEATURE_COLUMNS = CALENDAR_COLUMNS + LAG_COLUMNS + ROLLING_COLUMNS + BEHAVIOR_COLUMNS
# The model uses every feature except the two calendar aliases.
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("day_of_month", "week_of_year")]

# Data-quality deductions: (name, weight).
QUALITY_WEIGHTS = [
    ("missing_values", 25.0),
    ("duplicate_rows", 20.0),
    ("invalid_dates", 20.0),
    ("negative_sales", 20.0),
    ("outliers", 15.0),
]

RETRAIN_MAE_THRESHOLD = 15.0
METRIC_NAMES = ["mae", "rmse", "mape", "smape", "wape", "bias"]
