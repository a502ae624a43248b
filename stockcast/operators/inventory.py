"""Demand statistics and the inventory plan of every series.

The plan is one projection over a per-series aggregate: demand statistics come
from the newest feature rows of each series (a window-group limit keeps only
the last 365 rows per series before aggregating), and the policy table is a
per-series left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULT_POLICY, SERIES_KEYS
from stockcast.functions import inventory as inv
from stockcast.functions.numeric import round_even, safe_divide
from stockcast.functions.windows import series_window_desc

K = list(SERIES_KEYS)
POLICY_SETTINGS = [
    "lead_time_days", "service_level", "ordering_cost", "holding_cost_per_unit_per_year",
    "current_stock", "min_order_qty", "max_stock_capacity",
]


def demand_stats(features: DataFrame, recent_rows: int = 90, annual_rows: int = 365,
                 min_annual_rows: int = 30) -> DataFrame:
    """Mean and sample std of the last 90 rows, annual demand from the last 365 rows.

    With fewer than ``min_annual_rows`` rows, annual demand is 365 times the
    mean.  One window numbers each series' rows newest first and the
    aggregate reuses the window's partitioning, so this costs a single shuffle.
    """
    rd = F.col("_rd")
    y = F.col("sales")
    ranked = features.select(*K, "sales", F.row_number().over(series_window_desc()).alias("_rd"))
    recent = F.when(rd <= recent_rows, y)
    stats = ranked.groupBy(*K).agg(
        F.avg(recent).alias("avg_daily_demand"),
        F.stddev_samp(recent).alias("demand_std"),
        F.sum(F.when(rd <= annual_rows, y)).alias("_sum_annual"),
        F.max(rd).cast("long").alias("history_rows"),
    )
    return stats.select(
        *K,
        "avg_daily_demand",
        "demand_std",
        F.when(F.col("history_rows") >= min_annual_rows, F.col("_sum_annual"))
        .otherwise(365.0 * F.col("avg_daily_demand"))
        .alias("annual_demand"),
        "history_rows",
    )


def effective_policy(policy: DataFrame) -> DataFrame:
    """Newest policy version per series with defaults filled and the service-level z."""
    latest = policy.groupBy(*K).agg(
        F.max_by(F.struct(*POLICY_SETTINGS), F.col("updated_at")).alias("_p")
    )
    d = DEFAULT_POLICY
    level = F.coalesce(F.col("_p.service_level"), F.lit(d["service_level"]))
    return latest.select(
        *K,
        F.coalesce(F.col("_p.lead_time_days"), F.lit(d["lead_time_days"])).cast("int").alias("lead_time_days"),
        level.alias("service_level"),
        inv.service_level_z(level).alias("z"),
        F.coalesce(F.col("_p.ordering_cost"), F.lit(d["ordering_cost"])).alias("ordering_cost"),
        F.coalesce(F.col("_p.holding_cost_per_unit_per_year"), F.lit(d["holding_cost_per_unit_per_year"]))
        .alias("holding_cost_per_unit_per_year"),
        F.coalesce(F.col("_p.current_stock"), F.lit(d["current_stock"])).alias("current_stock"),
        F.coalesce(F.col("_p.min_order_qty"), F.lit(d["min_order_qty"])).alias("min_order_qty"),
        F.col("_p.max_stock_capacity").cast("double").alias("max_stock_capacity"),
    )


def default_policy_columns(stock: Column | None = None) -> list[Column]:
    """The default policy as literal columns (no minimum order, no capacity)."""
    d = DEFAULT_POLICY
    return [
        F.lit(d["lead_time_days"]).cast("int").alias("lead_time_days"),
        F.lit(d["service_level"]).alias("service_level"),
        inv.service_level_z(F.lit(d["service_level"])).alias("z"),
        F.lit(d["ordering_cost"]).alias("ordering_cost"),
        F.lit(d["holding_cost_per_unit_per_year"]).alias("holding_cost_per_unit_per_year"),
        (stock if stock is not None else F.lit(d["current_stock"])).alias("current_stock"),
        F.lit(d["min_order_qty"]).alias("min_order_qty"),
        F.lit(None).cast("double").alias("max_stock_capacity"),
    ]


def with_policy(stats: DataFrame, policy: DataFrame) -> DataFrame:
    """Every demand-stats series with its effective policy, defaults when it has none."""
    eff = effective_policy(policy)
    j = stats.join(eff, K, "left")
    has = F.col("z").isNotNull()
    d = DEFAULT_POLICY
    return j.select(
        *stats.columns,
        F.coalesce(F.col("lead_time_days"), F.lit(d["lead_time_days"])).cast("int").alias("lead_time_days"),
        F.coalesce(F.col("service_level"), F.lit(d["service_level"])).alias("service_level"),
        F.when(has, F.col("z")).otherwise(inv.service_level_z(F.lit(d["service_level"]))).alias("z"),
        F.coalesce(F.col("ordering_cost"), F.lit(d["ordering_cost"])).alias("ordering_cost"),
        F.coalesce(F.col("holding_cost_per_unit_per_year"), F.lit(d["holding_cost_per_unit_per_year"]))
        .alias("holding_cost_per_unit_per_year"),
        F.coalesce(F.col("current_stock"), F.lit(d["current_stock"])).alias("current_stock"),
        F.coalesce(F.col("min_order_qty"), F.lit(d["min_order_qty"])).alias("min_order_qty"),
        F.col("max_stock_capacity"),
    )


def add_quantities(df: DataFrame, mu: str = "avg_daily_demand", sigma: str = "demand_std",
                   annual: str = "annual_demand", lead: str = "lead_time_days", stock: str = "current_stock",
                   apply_min_and_cap: bool = True) -> DataFrame:
    """Unrounded plan quantities and risks as ``_ltd, _ss, _rop, _eoq, _order, _risk, _over``."""
    m, s, a, L, st = F.col(mu), F.col(sigma), F.col(annual), F.col(lead), F.col(stock)
    out = df.withColumns({
        "_ltd": inv.lead_time_demand(m, L),
        "_ss": inv.safety_stock(F.col("z"), s, L),
    })
    out = out.withColumns({
        "_rop": F.col("_ltd") + F.col("_ss"),
        "_eoq": inv.economic_order_qty(a, F.col("ordering_cost"), F.col("holding_cost_per_unit_per_year")),
    })
    mn = F.col("min_order_qty") if apply_min_and_cap else None
    cap = F.col("max_stock_capacity") if apply_min_and_cap else None
    out = out.withColumn("_order", inv.suggested_order(F.col("_rop"), F.col("_eoq"), st, mn, cap))
    out = out.withColumns({
        "_risk": inv.stockout_risk(st, F.col("_ss"), F.col("_rop")),
        "_over": inv.overstock_risk(st, m, L, F.col("_ss")),
    })
    return out


def rounded_quantities() -> list[Column]:
    return [
        round_even(F.col("_ltd")).alias("lead_time_demand"),
        round_even(F.col("_ss")).alias("safety_stock"),
        round_even(F.col("_rop")).alias("reorder_point"),
        round_even(F.col("_eoq")).alias("eoq"),
        round_even(F.col("_order")).alias("suggested_order"),
    ]


def planned(stats: DataFrame, policy: DataFrame) -> DataFrame:
    return add_quantities(with_policy(stats, policy))


def reorder_quantities(stats: DataFrame, policy: DataFrame) -> DataFrame:
    return planned(stats, policy).select(*K, *rounded_quantities())


def _reason() -> Column:
    return inv.risk_reason(F.col("_risk"), F.col("_over"), F.col("current_stock"), F.col("_ss"), F.col("_rop"))


def stock_risk(stats: DataFrame, policy: DataFrame) -> DataFrame:
    p = planned(stats, policy)
    return p.select(
        *K,
        F.col("_risk").alias("stockout_risk"),
        F.col("_over").alias("overstock_risk"),
        safe_divide(F.col("current_stock"), F.col("avg_daily_demand")).alias("days_of_inventory"),
        _reason().alias("reason"),
    )


def _health_columns() -> list[Column]:
    mu, sigma, L, stock = F.col("avg_daily_demand"), F.col("demand_std"), F.col("lead_time_days"), F.col("current_stock")
    cv = F.when((mu == 0) | sigma.isNull(), F.lit(0.0)).otherwise(sigma / mu)
    days = safe_divide(stock, mu)
    return [
        inv.risk_deduction(F.col("_risk")).cast("int").alias("risk_deduction"),
        F.when(F.col("_over"), F.lit(15)).otherwise(F.lit(0)).cast("int").alias("overstock_deduction"),
        round_even(F.least(F.lit(20.0), 20.0 * cv), 2).alias("volatility_deduction"),
        F.when((L > 0) & days.isNotNull() & ((days > 3 * L) | (days < L / 2.0)), F.lit(10))
        .otherwise(F.lit(0)).cast("int").alias("cover_deduction"),
    ]


def _health_score() -> Column:
    total = F.col("risk_deduction") + F.col("overstock_deduction") + F.col("volatility_deduction") + F.col("cover_deduction")
    return F.greatest(F.lit(0.0), round_even(100.0 - total, 0)).cast("int")


def inventory_health(stats: DataFrame, policy: DataFrame) -> DataFrame:
    p = planned(stats, policy).select(*K, *_health_columns())
    return p.select("*", _health_score().alias("health_score"))


def inventory_plan(stats: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per series: demand, policy, quantities, risks, reason and health score."""
    p = planned(stats, policy)
    p = p.select("*", *_health_columns())
    return p.select(
        *K,
        round_even(F.col("avg_daily_demand")).alias("avg_daily_demand"),
        round_even(F.col("demand_std")).alias("demand_std"),
        round_even(F.col("annual_demand")).alias("annual_demand"),
        "history_rows",
        "lead_time_days",
        "service_level",
        "current_stock",
        *rounded_quantities(),
        F.col("_risk").alias("stockout_risk"),
        F.col("_over").alias("overstock_risk"),
        _reason().alias("reason"),
        _health_score().alias("health_score"),
    )


def with_default_policy(stats: DataFrame, stock: Column) -> DataFrame:
    return stats.select(*stats.columns, *default_policy_columns(stock))


def days_of_cover_plan(stats: DataFrame, days: float = 10) -> DataFrame:
    """The plan under the default policy with stock assumed to be ``days`` of mean demand."""
    p = add_quantities(with_default_policy(stats, F.col("avg_daily_demand") * F.lit(float(days))))
    return p.select(
        *K,
        round_even(F.col("avg_daily_demand")).alias("avg_daily_demand"),
        round_even(F.col("current_stock")).alias("assumed_current_stock"),
        *rounded_quantities(),
        F.col("_risk").alias("stockout_risk"),
        F.col("_over").alias("overstock_risk"),
    )


def forecast_driven_reorders(forecasts: DataFrame, stats: DataFrame, policy: DataFrame) -> DataFrame:
    """Reorder quantities and stock risk of every series from its forecast demand instead of its past mean.

    Daily demand is the mean of the series' ``point`` values in ``forecasts``;
    its deviation and annual demand are those of the past.  Series without a
    forecast or without demand statistics are left out.
    """
    coming = forecasts.groupBy(*K).agg(F.avg("point").alias("_coming"))
    demand = stats.join(coming, K).withColumn("avg_daily_demand", F.col("_coming")).select(*stats.columns)
    return planned(demand, policy).select(
        *K,
        round_even(F.col("avg_daily_demand")).alias("forecast_daily_demand"),
        round_even(F.col("demand_std")).alias("demand_std"),
        "lead_time_days",
        round_even(F.col("current_stock")).alias("current_stock"),
        *rounded_quantities(),
        F.col("_risk").alias("stockout_risk"),
        F.col("_over").alias("overstock_risk"),
    )
