"""Inventory formulas as column expressions.

``mu``, ``sigma`` and ``D`` are mean daily demand, its sample standard
deviation and annual demand.  The policy columns are lead time ``L``, z,
ordering cost ``S``, holding cost ``H``, stock, minimum order and capacity.
Comparisons use unrounded values; callers round on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.config import SERVICE_LEVEL_Z


def service_level_z(level: Column) -> Column:
    """z of the listed service level nearest to ``level``; the lower level wins a tie."""
    options = F.array(
        *[
            F.struct(F.round(F.abs(level - F.lit(lv)), 9).alias("d"), F.lit(lv).alias("level"), F.lit(z).alias("z"))
            for lv, z in SERVICE_LEVEL_Z
        ]
    )
    return F.array_min(options)["z"]


def lead_time_demand(mu: Column, lead: Column) -> Column:
    return mu * lead


def safety_stock(z: Column, sigma: Column, lead: Column) -> Column:
    return z * sigma * F.sqrt(lead.cast("double"))


def economic_order_qty(annual: Column, order_cost: Column, holding: Column) -> Column:
    return F.when((holding > 0) & (annual > 0), F.sqrt(2 * annual * order_cost / holding)).otherwise(F.lit(0.0))


def suggested_order(rop: Column, eoq: Column, stock: Column, min_order: Column | None = None,
                    capacity: Column | None = None) -> Column:
    """max(0, ROP + EOQ - stock), raised to the minimum, then capped at capacity - stock."""
    base = F.when(rop.isNull(), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), rop + eoq - stock))
    if min_order is not None:
        base = F.when((base > 0) & (base < min_order), min_order).otherwise(base)
    if capacity is not None:
        base = F.when(capacity.isNotNull(), F.least(base, F.greatest(F.lit(0.0), capacity - stock))).otherwise(base)
    return base


def stockout_risk(stock: Column, ss: Column, rop: Column) -> Column:
    """CRITICAL below safety stock, HIGH below ROP, MEDIUM below 1.25 ROP, else LOW."""
    return (
        F.when(stock < ss, F.lit("CRITICAL"))
        .when(stock < rop, F.lit("HIGH"))
        .when(stock < 1.25 * rop, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def overstock_risk(stock: Column, mu: Column, lead: Column, ss: Column) -> Column:
    """Days of cover beyond three times (lead time + safety days); always true without demand."""
    return (
        F.when(mu <= 0, F.lit(True))
        .when(ss.isNull(), F.lit(False))
        .otherwise(stock / mu > 3 * (lead + ss / mu))
    )


def risk_reason(risk: Column, overstock: Column, stock: Column, ss: Column, rop: Column) -> Column:
    """Plain-text reason naming the risk and, when overstocked, the excess (figures to 2 dp)."""
    st, s2, r2 = F.bround(stock, 2), F.bround(ss, 2), F.bround(rop, 2)
    base = (
        F.when(risk == "CRITICAL", F.format_string("Stock %.2f is below safety stock %.2f", st, s2))
        .when(risk == "HIGH", F.format_string("Stock %.2f is below the reorder point %.2f", st, r2))
        .when(risk == "MEDIUM", F.format_string("Stock %.2f is within 25%% above the reorder point %.2f", st, r2))
        .otherwise(F.lit("Stock is comfortably above the reorder point"))
    )
    return F.when(overstock, F.concat(base, F.lit("; stock exceeds three times the lead-time cover"))).otherwise(base)


RISK_DEDUCTION = {"LOW": 0, "MEDIUM": 15, "HIGH": 30, "CRITICAL": 45}
RISK_ORDER = {"CRITICAL": 0, "HIGH": 1, "MEDIUM": 2, "LOW": 3}


def risk_rank(risk: Column) -> Column:
    expr = None
    for name, rank in RISK_ORDER.items():
        expr = F.when(risk == name, F.lit(rank)) if expr is None else expr.when(risk == name, F.lit(rank))
    return expr.otherwise(F.lit(len(RISK_ORDER)))


def risk_deduction(risk: Column) -> Column:
    expr = None
    for name, d in RISK_DEDUCTION.items():
        expr = F.when(risk == name, F.lit(d)) if expr is None else expr.when(risk == name, F.lit(d))
    return expr.otherwise(F.lit(0))
