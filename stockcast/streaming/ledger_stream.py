"""Incremental stock ledger over a stream of sale events.

Events are read as a file stream with a fixed schema and applied in arrival
order (``received_at``, then ``event_id``).  Each micro-batch runs inside
``foreachBatch`` as ordinary DataFrame work:

1. repeated deliveries inside the batch keep their first arrival, and ids that
   earlier batches saw are dropped.  Deliveries of one event agree in ``ts``, so
   only the ids of the days that the batch's events happened on are read: a
   batch costs the same however long the stream has run;
2. events without a quantity or without a sales history go to a quarantine;
3. each series' stock continues from the previous state snapshot (or opens at
   15 days of mean demand) through the same chunked prefix scan as the batch
   ledger, so a series with a large share of events spreads over many tasks;
4. the ids seen, the quarantine and a new state snapshot are written under
   ``batch_id=<id>``.

A batch only reads state written by earlier batch ids and overwrites its own
partitions, so replaying a batch after a failure or restarting from the
checkpoint gives the same tables: no event is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockcast.config import SERIES_KEYS
from stockcast.functions.numeric import round_even, utc_day
from stockcast.operators.ledger import OPENING_DAYS, in_chunks, ledger_risk_columns, running_stock

K = list(SERIES_KEYS)
EVENT_SCHEMA = "event_id bigint, ts timestamp, store_id bigint, item_id bigint, quantity double, received_at timestamp"
STATE_SCHEMA = (
    "store_id bigint, item_id bigint, stock double, events_applied bigint, last_event_id bigint, "
    "updated_at timestamp"
)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Batch ids that have a committed partition in ``table`` (a listing of folder names only)."""
    jpath, fs = _hadoop_fs(spark, table)
    if not fs.exists(jpath):
        return []
    ids = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            success = st.getPath().toString() + "/_SUCCESS"
            sp, sfs = _hadoop_fs(spark, success)
            if sfs.exists(sp):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={int(batch_id)}"))


class LedgerStore:
    """Folders of the streaming ledger's tables."""

    def __init__(self, root: str):
        self.root = root
        self.stats = os.path.join(root, "demand_stats")
        self.seen = os.path.join(root, "seen_events")
        self.quarantine = os.path.join(root, "quarantine")
        self.state = os.path.join(root, "stock_state")
        self.checkpoint = os.path.join(root, "_checkpoint")


def _previous_state(spark: SparkSession, store: LedgerStore, batch_id: int) -> DataFrame:
    earlier = [b for b in _batch_ids(spark, store.state) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(os.path.join(store.state, f"batch_id={earlier[-1]}"))


def _day() -> Column:
    return F.coalesce(utc_day(F.col("ts")).cast("string"), F.lit("none")).alias("day")


def _seen_before(batch: DataFrame, store: LedgerStore, batch_id: int) -> DataFrame | None:
    """Ids that earlier batches saw for the days on which this batch's events happened."""
    spark = batch.sparkSession
    days = [os.path.join(store.seen, f"day={r.day}") for r in batch.select(_day()).distinct().collect()]
    known = [path for path in days for jpath, fs in [_hadoop_fs(spark, path)] if fs.exists(jpath)]
    if not known:
        return None
    return spark.read.option("basePath", store.seen).parquet(*known).where(F.col("batch_id") < batch_id).select("event_id")


def _remember(events: DataFrame, store: LedgerStore, batch_id: int) -> None:
    """Note the ids of a batch by the day on which they happened; a replayed batch replaces its own notes."""
    events.select("event_id", _day(), F.lit(int(batch_id)).alias("batch_id")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day", "batch_id").parquet(store.seen)


def apply_batch(batch: DataFrame, batch_id: int, store: LedgerStore, chunks: int | None = None) -> None:
    """Apply one micro-batch of events to the stock state (idempotent per batch id)."""
    spark = batch.sparkSession
    first = Window.partitionBy("event_id").orderBy(F.col("received_at").asc(), F.col("ts").asc())
    fresh = batch.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
    seen = _seen_before(fresh, store, batch_id)
    if seen is not None:
        fresh = fresh.join(seen, "event_id", "left_anti")
    stats = spark.read.parquet(store.stats)
    known = fresh.join(stats.select(*K, F.lit(True).alias("_known")), K, "left")
    issue = (
        F.when(F.col("quantity").isNull(), F.lit("missing_quantity"))
        .when(F.col("_known").isNull(), F.lit("unknown_series"))
    )
    tagged = known.withColumn("issue", issue).drop("_known")
    staged = os.path.join(store.root, "_staged", f"batch_id={int(batch_id)}")
    order = ["received_at", "event_id"]
    in_chunks(tagged, order, chunks).write.mode("overwrite").parquet(staged)
    tagged = spark.read.parquet(staged)

    _write_batch(tagged.where(F.col("issue").isNotNull()).drop("_chunk"), store.quarantine, batch_id)
    valid = tagged.where(F.col("issue").isNull()).drop("issue")

    prev = _previous_state(spark, store, batch_id)
    opened = valid.join(stats.select(*K, "avg_daily_demand"), K).join(
        prev.select(*K, F.col("stock").alias("_prev_stock")), K, "left"
    ).withColumn("_opening", F.coalesce(F.col("_prev_stock"), OPENING_DAYS * F.col("avg_daily_demand")))
    run = running_stock(opened, "_opening", order)
    last = run.groupBy(*K).agg(
        F.max_by(F.struct("_stock", "event_id", "ts"), F.struct("received_at", "event_id")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    merged = prev.join(last, K, "full_outer").select(
        *K,
        F.coalesce(F.col("_last._stock"), F.col("stock")).alias("stock"),
        (F.coalesce(F.col("events_applied"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("events_applied"),
        F.coalesce(F.col("_last.event_id"), F.col("last_event_id")).alias("last_event_id"),
        F.coalesce(F.col("_last.ts"), F.col("updated_at")).alias("updated_at"),
    )
    _remember(tagged, store, batch_id)
    _write_batch(merged, store.state, batch_id)


def start_stock_ledger_stream(spark: SparkSession, events_path: str, stats: DataFrame, root: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              chunks: int | None = None) -> StreamingQuery:
    """Start (or resume from ``root``'s checkpoint) the stream that keeps each series' stock current."""
    store = LedgerStore(root)
    jpath, fs = _hadoop_fs(spark, store.stats)
    if not fs.exists(jpath):
        stats.select(*K, "avg_daily_demand", "demand_std", "annual_demand").write.parquet(store.stats)
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    events = reader.parquet(events_path)
    writer = events.writeStream.foreachBatch(lambda df, bid: apply_batch(df, bid, store, chunks)).option(
        "checkpointLocation", store.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_stock_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest state snapshot with risks at the current stock (default policy)."""
    store = LedgerStore(root)
    ids = _batch_ids(spark, store.state)
    if not ids:
        state = spark.createDataFrame([], STATE_SCHEMA)
    else:
        state = spark.read.schema(STATE_SCHEMA).parquet(os.path.join(store.state, f"batch_id={ids[-1]}"))
    stats = spark.read.parquet(store.stats)
    planned = ledger_risk_columns(state.join(stats, K), "stock")
    return planned.select(
        *K,
        round_even(F.col("stock")).alias("current_stock"),
        "events_applied", "last_event_id", "updated_at",
        F.col("_risk").alias("stockout_risk"),
        F.col("_over").alias("overstock_risk"),
    )


def write_current_stock(spark: SparkSession, root: str, path: str) -> None:
    current_stock_table(spark, root).write.mode("overwrite").parquet(path)
