"""Stock ledger: replaying sale events against each series' stock.

Each event sets ``stock = max(0, stock - quantity)`` (a negative quantity is a
return).  With ``C`` the running total of quantities and ``O`` the opening
stock, this recurrence has the closed form

    stock_k = max(O, max(C_1 .. C_k)) - C_k

so the ledger is a running sum and a running max, both computed as a
two-level prefix scan: inside chunks of one series, then across the chunk
summaries of the series.  Chunks come from ranges of about equally many events,
so a series that holds a large share of all events is spread over many tasks,
even if all of them happened within one minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.config import SERIES_KEYS
from stockcast.functions.numeric import round_even
from stockcast.functions.scan import in_ranges
from stockcast.operators.inventory import add_quantities, default_policy_columns
from stockcast.session import checkpointed

K = list(SERIES_KEYS)
OPENING_DAYS = 15.0


def unique_events(events: DataFrame) -> DataFrame:
    """Each event once; repeated deliveries differ only in arrival time."""
    return events.dropDuplicates(["event_id"])


def ledger_quarantine(events: DataFrame, stats: DataFrame) -> DataFrame:
    """Events that cannot be applied: no quantity, or a series without sales history."""
    ev = unique_events(events)
    known = stats.select(*K, F.lit(True).alias("_known"))
    j = ev.join(known, K, "left")
    reason = (
        F.when(F.col("quantity").isNull(), F.lit("missing_quantity"))
        .when(F.col("_known").isNull(), F.lit("unknown_series"))
    )
    return j.withColumn("issue", reason).where(F.col("issue").isNotNull()).drop("_known")


def in_chunks(events: DataFrame, order: list[str], chunks: int | None = None) -> DataFrame:
    """Add ``_chunk``: ranges of equal row count by series and ``order`` (default: one per shuffle partition).

    Save the result before passing it to ``running_stock``.
    """
    return in_ranges(events, [F.col(c) for c in [*K, *order]], "_chunk", chunks)


def running_stock(chunked: DataFrame, opening: str, order: list[str]) -> DataFrame:
    """Add ``_stock``: stock after each event, by the closed form over a prefix scan of saved chunks."""
    q = F.col("quantity")
    local_w = Window.partitionBy(*K, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("_c_local", F.sum(q).over(local_w))
    local = local.withColumn("_m_local", F.max("_c_local").over(local_w))
    chunks = local.groupBy(*K, "_chunk").agg(F.sum(q).alias("_q_chunk"), F.max("_c_local").alias("_m_chunk"))
    before = Window.partitionBy(*K).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_c_off", F.coalesce(F.sum("_q_chunk").over(before), F.lit(0.0)))
    chunks = chunks.withColumn("_g_max", F.col("_c_off") + F.col("_m_chunk"))
    chunks = chunks.withColumn("_m_before", F.max("_g_max").over(before)).select(*K, "_chunk", "_c_off", "_m_before")
    j = local.join(chunks, [*K, "_chunk"])
    c = F.col("_c_off") + F.col("_c_local")
    m = F.greatest(F.col("_m_before"), F.col("_c_off") + F.col("_m_local"))
    return j.withColumn("_stock", F.greatest(F.col(opening), m) - c).drop(
        "_chunk", "_c_local", "_m_local", "_c_off", "_m_before"
    )


def ledger_risk_columns(df: DataFrame, stock: str) -> DataFrame:
    """Quantities and risks at ``stock`` under the default policy, no minimum and no cap."""
    with_pol = df.select("*", *[c for c in default_policy_columns(F.col(stock))])
    return add_quantities(with_pol, apply_min_and_cap=False)


def stock_ledger(events: DataFrame, stats: DataFrame, chunks: int | None = None) -> DataFrame:
    """One row per applied event with the stock after it and the plan at that stock."""
    ev = unique_events(events).where(F.col("quantity").isNotNull())
    s = stats.select(*K, "avg_daily_demand", "demand_std", "annual_demand")
    j = ev.join(s, K).withColumn("_opening", OPENING_DAYS * F.col("avg_daily_demand"))
    order = ["ts", "event_id"]
    run = running_stock(checkpointed(in_chunks(j, order, chunks)), "_opening", order)
    planned = ledger_risk_columns(run.drop("current_stock"), "_stock")
    return planned.select(
        "event_id", "ts", *K, "quantity",
        round_even(F.col("_stock")).alias("stock_after"),
        round_even(F.col("_ss")).alias("safety_stock"),
        round_even(F.col("_rop")).alias("reorder_point"),
        round_even(F.col("_eoq")).alias("eoq"),
        round_even(F.col("_order")).alias("suggested_order"),
        F.col("_risk").alias("stockout_risk"),
        F.col("_over").alias("overstock_risk"),
    )


def current_stock(stats: DataFrame, ledger: DataFrame) -> DataFrame:
    """Latest ledger stock per series with history; uninitialized before its first sale."""
    last = ledger.groupBy(*K).agg(
        F.max_by(F.struct("stock_after", "ts"), F.struct("ts", "event_id")).alias("_last")
    )
    j = stats.select(*K).join(last, K, "left")
    return j.select(
        *K,
        F.col("_last").isNotNull().alias("initialized"),
        F.col("_last.stock_after").alias("current_stock"),
        F.col("_last.ts").alias("updated_at"),
    )
