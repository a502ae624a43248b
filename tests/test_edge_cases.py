"""Cases that once gave wrong answers, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockcast.functions.attach import attach_each
from stockcast.functions.inventory import service_level_z
from stockcast.functions.numeric import parse_number, utc_day
from stockcast.operators.clean import clean_sales, clean_upload, copy_groups
from stockcast.operators.profile import duplicate_count
from stockcast.sources.csv import read_sales_csv
from stockcast.sources.roles import normalize_columns


def test_every_pair_of_a_large_scenario_table(spark):
    assert attach_each(spark.range(2), spark.range(10_001).toDF("n"), "s").count() == 20_002


def test_service_level_between_two_listed_ones(spark):
    levels = [(0.925, 0.9), (0.9625, 0.95), (0.9825, 0.975)]
    got = spark.createDataFrame(levels, "level double, lower double").select(
        service_level_z(F.col("level")).alias("a"), service_level_z(F.col("lower")).alias("b")
    )
    assert all(r.a == r.b for r in got.collect())


def test_numbers_are_decimal(spark):
    texts = ["12d", "7f", "0x1p3", "12", " 12.0 ", "-.5", "1e3", "NaN", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number(F.col("t"))).collect()]
    assert got == [None, None, None, 12.0, 12.0, -0.5, 1000.0, None, None, None]


def test_day_does_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        day = spark.sql("SELECT timestamp_micros(1704067200000000) AS t").select(utc_day(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == dt.date(2024, 1, 1)


def test_cleaned_rows_are_distinct_and_need_no_fences(spark):
    rows = [("2023-01-01", "5", 1), (" 2023-01-01", "5.0", 1), (None, "4", 1), ("  ", "4", 1), ("2023-02-30", "1", 1), ("2023-01-02", "-1", 1)]
    raw = spark.createDataFrame(rows, "date string, sales string, store_id long")
    cleaned = clean_sales(copy_groups(raw), raw.columns)
    assert sorted(map(tuple, cleaned.collect()), key=repr) == [(None, 4.0, 1), (dt.date(2023, 1, 1), 5.0, 1)]
    assert "percentile" not in cleaned._jdf.queryExecution().toString()


def test_overridden_columns_stay(spark):
    df = spark.createDataFrame([("2023-01-01", 1, 2, "3", "4")], "date string, store_id long, item_id long, sales string, units string")
    assert normalize_columns(df, {"sales": "units"}).first().asDict() == {
        "date": "2023-01-01", "store_id": 1, "item_id": 2, "sales": "4", "original_sales": "3"
    }


def test_csv_files_with_other_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text('date,store_id,note\n2023-01-01,1,"two\nlines"\n')
    (tmp_path / "b.csv").write_text("note,date,store_id\nplain,2023-01-02,2\n")
    got = read_sales_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], multi_line=True)
    assert {(r.date, r.store_id, r.note) for r in got.collect()} == {("2023-01-01", "1", "two\nlines"), ("2023-01-02", "2", "plain")}
    (tmp_path / "c.csv").write_text("date,store_id\n2023-01-01,1,surplus\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_sales_csv(spark, str(tmp_path / "c.csv")).collect()


def test_sales_at_different_times_of_a_day_are_no_copies(spark):
    rows = [(dt.datetime(2024, 1, 1), 1, "a", 2.0), (dt.datetime(2024, 1, 1, 0, 15), 1, "a", 2.0), (dt.datetime(2024, 1, 1), 1, "a", 2.0)]
    raw = spark.createDataFrame(rows, "date timestamp, store_id long, item_id string, sales double")
    assert clean_sales(copy_groups(raw), raw.columns).count() == 2
    assert duplicate_count(raw).first()[0] == 1


def test_cleaning_an_upload_alone_gives_the_rows_of_its_copy_groups_with_one_exchange(spark):
    # Made-up lines: copies, other spellings of a number, missing and invalid dates, negative and unreadable sales.
    lines = [
        ("2020-01-01", 1, "12"), ("2020-01-01", 1, "12"), ("2020-01-01", 1, " 12.0"), (" 2020-01-01", 1, "12"), ("2020-01-01", 2, "12"),
        (None, 1, "3"), ("", 1, "3"), ("2020-02-30", 1, "3"), ("2020-01-02", 1, "-1"), ("2020-01-02", 1, "n/a"), ("2020-01-02", 1, None),
    ]
    raw = spark.createDataFrame(lines, "date string, store_id long, sales string")
    eight, nine = dt.datetime(2020, 1, 1, 8), dt.datetime(2020, 1, 1, 9)
    moments = spark.createDataFrame([(eight, 1, "5"), (eight, 1, "5.0"), (nine, 1, "5")], "date timestamp, store_id long, sales string")
    for upload, rows in ((raw, 4), (moments, 2)):
        cleaned, want = clean_upload(upload), clean_sales(copy_groups(upload), upload.columns)
        assert cleaned.dtypes == want.dtypes and cleaned.count() == rows
        assert cleaned.exceptAll(want).isEmpty() and want.exceptAll(cleaned).isEmpty()
        assert cleaned._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
