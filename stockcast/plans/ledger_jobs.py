"""Stock ledger jobs over the sale events table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import ledger as lg
from stockcast.plans.common import stats
from stockcast.session import new_store_root
from stockcast.sources.tables import read_table
from stockcast.streaming.ledger_stream import start_stock_ledger_stream, write_current_stock


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock after every sale event of each series with the plan at that stock.

    Events that cannot be applied are written to the quarantine of the run's ledger folder.
    """
    events, s = read_table(spark, data_dir, "sale_events"), stats(spark, data_dir, reuse=True)
    lg.ledger_quarantine(events, s).write.parquet(os.path.join(new_store_root(spark, "ledger"), "quarantine"))
    return lg.stock_ledger(events, s)


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ledger stock of every series with history."""
    s = stats(spark, data_dir, reuse=True)
    return lg.current_stock(s, lg.stock_ledger(read_table(spark, data_dir, "sale_events"), s))


def stock_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale events through the incremental ledger and return the current stock table."""
    root = new_store_root(spark, "ledger")
    events = os.path.join(data_dir, "sale_events.parquet*")
    query = start_stock_ledger_stream(spark, events, stats(spark, data_dir), root)
    query.awaitTermination()
    write_current_stock(spark, root, os.path.join(root, "current_stock"))
    return spark.read.parquet(os.path.join(root, "current_stock"))


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale events the ledger cannot apply (no quantity, or a series without sales history), with the reason."""
    return lg.ledger_quarantine(read_table(spark, data_dir, "sale_events"), stats(spark, data_dir)).select(
        "event_id", "ts", "store_id", "item_id", "quantity", "issue"
    )
