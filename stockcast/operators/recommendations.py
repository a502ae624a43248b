"""Ranked action list traced to its signals: reorders, excess, anomalies and retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.config import RETRAIN_MAE_THRESHOLD
from stockcast.operators.runs import latest_run_rows

PRIORITY_ORDER = {"HIGH": 0, "MEDIUM": 1, "LOW": 2}
KIND_ORDER = {"Reorder": 0, "Investigate demand anomaly": 1, "Retrain forecasting model": 2, "Reduce excess inventory": 3}
COLUMNS = ["action", "priority", "store_id", "item_id", "anomaly_date", "run_id", "reason", "expected_impact"]


def _lookup(col, mapping):
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr.otherwise(F.lit(len(mapping)))


def recommendations(cover_plan: DataFrame, top_anomalies: DataFrame, runs: DataFrame, dataset_id: int = 1,
                    limit: int = 20, threshold: float = RETRAIN_MAE_THRESHOLD) -> DataFrame:
    """Actions ordered by priority, kind, then series or anomaly rank; the count is taken before the limit."""
    null_date = F.lit(None).cast("date")
    null_run = F.lit(None).cast("long")
    reorder = cover_plan.where(F.col("stockout_risk").isin("CRITICAL", "HIGH")).select(
        F.lit("Reorder").alias("action"),
        F.when(F.col("stockout_risk") == "CRITICAL", F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("priority"),
        "store_id", "item_id", null_date.alias("anomaly_date"), null_run.alias("run_id"),
        F.format_string("Stock-out risk %s: assumed stock %.2f against reorder point %.2f",
                        F.col("stockout_risk"), F.col("assumed_current_stock"), F.col("reorder_point")).alias("reason"),
        F.format_string("Order %.2f units to restore cover", F.col("suggested_order")).alias("expected_impact"),
        F.lit(0).alias("_rank"),
    )
    excess = cover_plan.where(F.col("overstock_risk")).select(
        F.lit("Reduce excess inventory").alias("action"), F.lit("LOW").alias("priority"),
        "store_id", "item_id", null_date.alias("anomaly_date"), null_run.alias("run_id"),
        F.format_string("Stock %.2f exceeds three times the lead-time cover", F.col("assumed_current_stock")).alias("reason"),
        F.lit("Frees working capital and storage").alias("expected_impact"),
        F.lit(0).alias("_rank"),
    )
    anomalies = top_anomalies.select(
        F.lit("Investigate demand anomaly").alias("action"), F.lit("MEDIUM").alias("priority"),
        "store_id", "item_id", F.col("date").alias("anomaly_date"), null_run.alias("run_id"),
        F.format_string("%s of %.2f units against %.2f expected (score %.2f)", F.col("anomaly_type"),
                        F.col("sales"), F.col("expected_sales"), F.col("anomaly_score")).alias("reason"),
        F.lit("Cleaner demand history and better forecasts").alias("expected_impact"),
        F.col("rank").alias("_rank"),
    )
    latest = latest_run_rows(runs).where(F.col("dataset_id") == int(dataset_id))
    mae = F.coalesce(F.col("test_metrics.mae").cast("double"), F.lit(0.0))
    retrain = latest.where(mae > threshold).select(
        F.lit("Retrain forecasting model").alias("action"), F.lit("MEDIUM").alias("priority"),
        F.lit(None).cast("long").alias("store_id"), F.lit(None).cast("long").alias("item_id"),
        null_date.alias("anomaly_date"), F.col("run_id").cast("long"),
        F.format_string("Latest run test MAE %.2f is above %.1f", F.bround(mae, 2), F.lit(float(threshold))).alias("reason"),
        F.lit("Restores forecast accuracy").alias("expected_impact"),
        F.lit(0).alias("_rank"),
    )
    allrec = reorder.unionByName(anomalies).unionByName(retrain).unionByName(excess)
    allrec = allrec.withColumns({
        "_p": _lookup(F.col("priority"), PRIORITY_ORDER),
        "_k": _lookup(F.col("action"), KIND_ORDER),
    })
    order = [F.col("_p"), F.col("_k"), F.col("_rank"), F.col("store_id").asc_nulls_last(),
             F.col("item_id").asc_nulls_last()]
    total = allrec.agg(F.count(F.lit(1)).cast("long").alias("recommendation_count"))
    top = allrec.orderBy(*order).limit(limit)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.crossJoin(F.broadcast(total)).select("position", *COLUMNS, "recommendation_count").orderBy("position")
