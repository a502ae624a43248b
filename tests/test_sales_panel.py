"""Deliveries merged into the stored panel, in any order and more than once."""

import datetime as dt
import random

import pytest

from stockcast.operators.clean import clean_sales, copy_groups
from stockcast.sources.panel import merge_delivery, merged_panel, sales_figures

SCHEMA = "date date, store_id long, item_id long, sales double, loaded_at timestamp"


def day(n, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_order_and_repeated_deliveries_give_the_same_panel(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/sales_raw.parquet").where("store_id in (1, 2)")
    names = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    # Four deliveries, each of several files; a late or corrected day is in another one than its month.
    parts = [raw.where(raw.source_file.isin(names[i::4])) for i in range(4)]
    deliveries = [clean_sales(copy_groups(p), raw.columns).cache() for p in parts]
    merge_delivery(clean_sales(copy_groups(raw), raw.columns), str(tmp_path / "at-once"))
    want = rows_of(merged_panel(spark, str(tmp_path / "at-once")))
    figures = rows_of(sales_figures(spark, str(tmp_path / "at-once")))
    assert len(figures) > len(want) > 1000
    order = [*deliveries, deliveries[0], deliveries[2]]
    random.Random(2).shuffle(order)
    for delivery in order:
        merge_delivery(delivery, str(tmp_path / "in-parts"))
    assert rows_of(merged_panel(spark, str(tmp_path / "in-parts"))) == want
    assert rows_of(sales_figures(spark, str(tmp_path / "in-parts"))) == figures


def test_which_figure_is_current(spark, tmp_path):
    d = dt.date(2024, 1, 5)
    root = str(tmp_path / "panel")
    with pytest.raises(ValueError):
        merged_panel(spark, root)
    merge_delivery(spark.createDataFrame([(None, 1, 1, 1.0, day(0)), (d, None, 1, 1.0, day(0))], SCHEMA), root)
    first = [(d, 1, 1, 5.0, day(1)), (d, 1, 2, None, day(1)), (d, 1, 3, 7.0, day(3)), (d, 1, 4, 4.0, day(1))]
    later = [(d, 1, 1, 0.0, day(2)), (d, 1, 2, None, day(2)), (d, 1, 3, 9.0, day(2)), (d, 1, 4, None, day(9)), (d, 1, 4, 6.0, day(1))]
    merge_delivery(spark.createDataFrame(first, SCHEMA), root)
    merge_delivery(spark.createDataFrame(later, SCHEMA), root)
    assert [tuple(r)[2:] for r in merged_panel(spark, root).orderBy("item_id").collect()] == [
        (1, 0.0, day(2)), (2, None, day(2)), (3, 7.0, day(3)), (4, 6.0, day(1))
    ]
    replaced = sales_figures(spark, root).where("not is_current")
    assert {(r.item_id, r.sales) for r in replaced.collect()} == {(1, 5.0), (2, None), (3, 9.0), (4, 4.0), (4, None)}


def test_a_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    root = str(tmp_path / "panel")
    for n in (0, 40, 41):
        merge_delivery(spark.createDataFrame([(day(n).date(), 1, 1, float(n), day(n))], SCHEMA), root)
    months = {p.parent.name: p.name for p in sorted((tmp_path / "panel" / "figures").glob("version=*/month=*"))}
    assert sorted(months.values()) == ["month=2024-01", "month=2024-02", "month=2024-02"]
    assert merged_panel(spark, root).count() == 3
