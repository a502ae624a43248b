"""The streaming ledger gives the same stock for any batch split and across a restart."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockcast.operators import ledger as lg
from stockcast.plans.common import stats as demand_stats
from stockcast.sources.tables import read_table
from stockcast.streaming.ledger_stream import current_stock_table, start_stock_ledger_stream


def _split_by_arrival(events, folder, parts):
    """Write the events as ``parts`` files in arrival order (a file per micro-batch)."""
    ranked = events.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "event_id")))
    rows = ranked.collect()
    for p in range(1, parts + 1):
        chunk = [r for r in rows if r["_part"] == p]
        df = events.sparkSession.createDataFrame([tuple(r)[:-1] for r in chunk], events.schema)
        df.coalesce(1).write.parquet(os.path.join(folder, f"part-{p:03d}"))


def _run(spark, events_glob, stats, root, max_files=None):
    q = start_stock_ledger_stream(spark, events_glob, stats, root, max_files_per_trigger=max_files)
    q.awaitTermination()
    return {(r.store_id, r.item_id): r for r in current_stock_table(spark, root).collect()}


@pytest.fixture(scope="module")
def ledger_inputs(spark, mid_dir):
    return read_table(spark, mid_dir, "sale_events"), demand_stats(spark, mid_dir)


def test_any_split_and_restart_give_the_same_stock(spark, ledger_inputs):
    events, stats = ledger_inputs
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(work, "one"))
    events.coalesce(1).write.parquet(os.path.join(work, "one", "all"))
    one = _run(spark, os.path.join(work, "one", "*"), stats, os.path.join(work, "store-one"))

    _split_by_arrival(events, os.path.join(work, "many"), 6)
    parts = sorted(os.listdir(os.path.join(work, "many")))
    # first three files, stop, then resume from the checkpoint with the rest present
    staged = os.path.join(work, "arriving")
    os.makedirs(staged)
    for p in parts[:3]:
        os.symlink(os.path.join(work, "many", p), os.path.join(staged, p))
    root = os.path.join(work, "store-many")
    _run(spark, os.path.join(staged, "*"), stats, root, max_files=1)
    for p in parts[3:]:
        os.symlink(os.path.join(work, "many", p), os.path.join(staged, p))
    many = _run(spark, os.path.join(staged, "*"), stats, root, max_files=1)

    assert one.keys() == many.keys()
    for k in one:
        a, b = one[k], many[k]
        assert a.current_stock == pytest.approx(b.current_stock)
        assert (a.events_applied, a.last_event_id, a.updated_at) == (b.events_applied, b.last_event_id, b.updated_at)


def test_stream_equals_batch_ledger_without_returns(spark, ledger_inputs):
    events, stats = ledger_inputs
    events = events.where(F.col("quantity") >= 0)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_by_arrival(events, os.path.join(work, "in"), 3)
    streamed = _run(spark, os.path.join(work, "in", "*"), stats, os.path.join(work, "store"), max_files=1)
    batch = lg.current_stock(stats, lg.stock_ledger(events, stats)).where("initialized").collect()
    assert len(batch) == len(streamed)
    for r in batch:
        assert streamed[(r.store_id, r.item_id)].current_stock == pytest.approx(r.current_stock, abs=0.011)


def test_a_repeated_bad_event_is_set_aside_once(spark, tmp_path):
    # Events made up for the test: one without quantity and one of an unknown series, each delivered three times.
    series = spark.createDataFrame([(1, 1, 2.0, 1.0, 730.0)], "store_id long, item_id long, avg_daily_demand double, demand_std double, annual_demand double")
    for n in range(3):
        rows = spark.sql(f"""select event_id, timestamp'2024-01-05 10:00:00' as ts, 1L as store_id, item_id, quantity,
            timestamp'2024-01-0{n + 6} 00:00:00' as received_at
            from values (1L, 1L, cast(null as double)), (2L, 9L, 1D), (3L, 1L, 4D) as t(event_id, item_id, quantity)""")
        rows.coalesce(1).write.parquet(str(tmp_path / "in" / f"part-{n}"))
    stock = _run(spark, str(tmp_path / "in" / "*"), series, str(tmp_path / "store"), max_files=1)
    assert (stock[1, 1].current_stock, stock[1, 1].events_applied) == (26.0, 1)
    bad = spark.read.parquet(str(tmp_path / "store" / "quarantine"))
    assert sorted((r.event_id, r.issue) for r in bad.collect()) == [(1, "missing_quantity"), (2, "unknown_series")]
