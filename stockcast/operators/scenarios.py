"""What-if inventory tables: demand growth, named scenarios and declared events.

Scenario rows are attached to every series through a size-guarded broadcast;
the inventory expressions then run as one projection.  Minimum order and
capacity are not applied in these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import SERIES_KEYS
from stockcast.functions.attach import attach_each
from stockcast.functions.numeric import round_even
from stockcast.operators.inventory import add_quantities, with_policy

K = list(SERIES_KEYS)


def _scaled(df: DataFrame, growth) -> DataFrame:
    return df.withColumns({
        "_mu": F.col("avg_daily_demand") * growth,
        "_sigma": F.col("demand_std") * growth,
        "_annual": F.col("annual_demand") * growth,
    })


def growth_impact(stats: DataFrame, policy: DataFrame, demand_growth_pct: float = 0.0) -> DataFrame:
    """Quantities before and after scaling demand by ``1 + pct/100``, with rounded deltas."""
    base = add_quantities(with_policy(stats, policy), apply_min_and_cap=False)
    base = base.select(
        *K, "current_stock", "lead_time_days", "z", "ordering_cost", "holding_cost_per_unit_per_year",
        "avg_daily_demand", "demand_std", "annual_demand",
        round_even(F.col("avg_daily_demand")).alias("base_avg_daily_demand"),
        round_even(F.col("_ss")).alias("base_safety_stock"),
        round_even(F.col("_rop")).alias("base_reorder_point"),
        round_even(F.col("_order")).alias("base_suggested_order"),
        F.col("_risk").alias("base_stockout_risk"),
    )
    g = F.lit(1.0 + float(demand_growth_pct) / 100.0)
    new = add_quantities(_scaled(base, g), mu="_mu", sigma="_sigma", annual="_annual", apply_min_and_cap=False)
    new = new.select(
        "*",
        round_even(F.col("_mu")).alias("new_avg_daily_demand"),
        round_even(F.col("_ss")).alias("new_safety_stock"),
        round_even(F.col("_rop")).alias("new_reorder_point"),
        round_even(F.col("_order")).alias("new_suggested_order"),
        F.col("_risk").alias("new_stockout_risk"),
        F.col("_over").alias("new_overstock_risk"),
    )
    return new.select(
        *K,
        "base_avg_daily_demand", "base_safety_stock", "base_reorder_point", "base_suggested_order",
        "base_stockout_risk",
        "new_avg_daily_demand", "new_safety_stock", "new_reorder_point", "new_suggested_order",
        "new_stockout_risk", "new_overstock_risk",
        round_even(F.col("new_safety_stock") - F.col("base_safety_stock")).alias("delta_safety_stock"),
        round_even(F.col("new_reorder_point") - F.col("base_reorder_point")).alias("delta_reorder_point"),
        round_even(F.col("new_suggested_order") - F.col("base_suggested_order")).alias("delta_suggested_order"),
    )


def _plan_outputs() -> list:
    return [
        round_even(F.col("_ss")).alias("safety_stock"),
        round_even(F.col("_rop")).alias("reorder_point"),
        round_even(F.col("_eoq")).alias("eoq"),
        round_even(F.col("_order")).alias("suggested_order"),
        F.col("_risk").alias("stockout_risk"),
        F.col("_over").alias("overstock_risk"),
    ]


def scenario_plans(stats: DataFrame, policy: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Quantities per series and scenario: demand scaled, lead time multiplied and rounded half-even."""
    base = with_policy(stats, policy)
    both = attach_each(base, scenarios.select("scenario", "demand_growth_pct", "lead_time_multiplier"), "_sc")
    g = 1.0 + F.col("_sc.demand_growth_pct") / 100.0
    both = _scaled(both, g).withColumn(
        "_lead", round_even(F.col("lead_time_days") * F.col("_sc.lead_time_multiplier"), 0).cast("int")
    )
    q = add_quantities(both, mu="_mu", sigma="_sigma", annual="_annual", lead="_lead", apply_min_and_cap=False)
    return q.select(
        *K,
        F.col("_sc.scenario").alias("scenario"),
        F.col("_sc.demand_growth_pct").alias("demand_growth_pct"),
        F.col("_sc.lead_time_multiplier").alias("lead_time_multiplier"),
        F.col("_lead").alias("lead_time_days"),
        round_even(F.col("_mu")).alias("forecast_demand"),
        *_plan_outputs(),
    )


def event_uplift_plans(stats: DataFrame, policy: DataFrame, events: DataFrame) -> DataFrame:
    """Quantities per series and declared event, demand scaled by the event's impact.

    Event names and dates pass through as stored; dates are not interpreted.
    """
    base = with_policy(stats, policy)
    ev = events.where(F.col("expected_demand_impact_pct").isNotNull()).select(
        "event_id", "name", "start_date", "end_date", "expected_demand_impact_pct"
    )
    both = attach_each(base, ev, "_ev")
    g = 1.0 + F.col("_ev.expected_demand_impact_pct") / 100.0
    q = add_quantities(_scaled(both, g), mu="_mu", sigma="_sigma", annual="_annual", apply_min_and_cap=False)
    return q.select(
        *K,
        F.col("_ev.event_id").alias("event_id"),
        F.col("_ev.name").alias("name"),
        F.col("_ev.start_date").alias("start_date"),
        F.col("_ev.end_date").alias("end_date"),
        F.col("_ev.expected_demand_impact_pct").alias("expected_demand_impact_pct"),
        round_even(F.col("_mu")).alias("forecast_demand_with_event"),
        *_plan_outputs(),
    )
