"""Profiling a raw upload before cleaning: counts, ranges and a quality score.

All profiles are global aggregates.  Partial aggregation runs map-side, so each
is one pass over the table with a tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import QUALITY_WEIGHTS
from stockcast.functions.numeric import round_even
from stockcast.functions.quantiles import exact_quantiles
from stockcast.operators.clean import duplicate_key, is_outlier, outlier_fences, parse_raw


def column_profile(raw: DataFrame) -> DataFrame:
    """One row per column: stored type, NULL count and total rows (blank text is not NULL)."""
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    counts = raw.agg(*aggs)
    entries = ", ".join(
        f"'{f.name.replace(chr(39), chr(39) * 2)}', '{f.dataType.simpleString()}', `_n{i}`" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {entries}) as (column_name, data_type, null_count)", "_total as total_rows"
    ).select("column_name", "data_type", F.col("null_count").cast("long"), F.col("total_rows").cast("long"))


def duplicate_count(raw: DataFrame, sales_col: str = "sales", date_col: str = "date") -> DataFrame:
    """Rows repeating an earlier row (sales and dates compared as parsed, NULLs equal)."""
    key = duplicate_key(raw, sales_col, date_col)
    groups = parse_raw(raw, date_col=date_col, sales_col=sales_col).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def key_cardinality(raw: DataFrame, store_col: str = "store_id", item_col: str = "item_id") -> DataFrame:
    """Distinct non-null stores and items."""
    return raw.agg(
        F.count_distinct(F.col(store_col)).cast("long").alias("unique_stores"),
        F.count_distinct(F.col(item_col)).cast("long").alias("unique_products"),
    )


def date_profile(raw: DataFrame, date_col: str = "date") -> DataFrame:
    """Invalid (non-blank, unparsable) dates and the range of valid ones."""
    p = parse_raw(raw, date_col=date_col, sales_col=None)
    return p.agg(
        F.count_if(F.col("_date_state") == "invalid").cast("long").alias("invalid_dates"),
        F.min("_date").alias("date_start"),
        F.max("_date").alias("date_end"),
    )


def sales_profile(raw: DataFrame, sales_col: str = "sales") -> DataFrame:
    """Negative sales and the share of zeros among readable sales (2 dp, 0 without values)."""
    s = parse_raw(raw, date_col=None, sales_col=sales_col)
    n = F.count("_sales_num")
    zeros = F.count_if(F.col("_sales_num") == 0)
    return s.agg(
        F.count_if(F.col("_sales_num") < 0).cast("long").alias("negative_sales"),
        F.when(n == 0, F.lit(0.0)).otherwise(round_even(100.0 * zeros / n, 2)).alias("zero_sales_percentage"),
    )


def iqr_outlier_count(raw: DataFrame, sales_col: str = "sales", approximate: bool = False) -> DataFrame:
    """q1, q3 and the count of readable sales strictly outside the 1.5 IQR fences."""
    values = parse_raw(raw, date_col=None, sales_col=sales_col).select("_sales_num").where(F.col("_sales_num").isNotNull())
    fences = outlier_fences(values, approximate=approximate)
    return values.crossJoin(F.broadcast(fences)).agg(
        F.first("q1").alias("q1"), F.first("q3").alias("q3"),
        F.count_if(is_outlier(F.col("_sales_num"))).cast("long").alias("outliers"),
    )


def quality_counts(raw: DataFrame, date_col: str = "date", sales_col: str = "sales") -> DataFrame:
    """One row: n and the five counts behind the quality score."""
    p = parse_raw(raw, date_col=date_col, sales_col=sales_col)
    missing = None
    for c in raw.columns:
        if c == sales_col:
            term = F.col("_sales_num").isNull()
        elif c == date_col and dict(raw.dtypes)[c] == "string":
            term = F.col(c).isNull() | (F.trim(F.col(c)) == "")
        else:
            term = F.col(c).isNull()
        term = F.count_if(term)
        missing = term if missing is None else missing + term
    basic = p.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        missing.cast("long").alias("missing_values"),
        F.count_if(F.col("_date_state") == "invalid").cast("long").alias("invalid_dates"),
        F.count_if(F.col("_sales_num") < 0).cast("long").alias("negative_sales"),
    )
    dups = duplicate_count(raw, sales_col)
    outl = iqr_outlier_count(raw, sales_col).select("outliers")
    return basic.crossJoin(dups).crossJoin(outl)


def quality_from_counts(counts: DataFrame) -> DataFrame:
    """Score out of 100 less five weighted shares of problem rows, each to 2 dp, from a counts row."""
    n = F.col("n")
    deductions = []
    for name, weight in QUALITY_WEIGHTS:
        share = F.least(F.col(name) / n, F.lit(1.0))
        deductions.append(F.when(n == 0, F.lit(0.0)).otherwise(round_even(weight * share, 2)).alias(name))
    total = sum((F.col(name) for name, _ in QUALITY_WEIGHTS), F.lit(0.0))
    scored = counts.select("n", *deductions)
    return scored.select(
        F.when(F.col("n") == 0, F.lit(0))
        .otherwise(F.greatest(F.lit(0.0), round_even(100.0 - total, 0)))
        .cast("int")
        .alias("score"),
        *[F.col(name) for name, _ in QUALITY_WEIGHTS],
    )


def quality_score(raw: DataFrame, date_col: str = "date", sales_col: str = "sales") -> DataFrame:
    """Score out of 100 less five weighted shares of problem rows, each to 2 dp."""
    return quality_from_counts(quality_counts(raw, date_col, sales_col))


def profile_from_groups(groups: DataFrame, raw_columns: list[str], date_col: str = "date",
                        sales_col: str = "sales", store_col: str = "store_id", item_col: str = "item_id") -> DataFrame:
    """Every upload profile in one pass over the distinct rows and their copy counts.

    ``groups`` holds one row per distinct raw row with ``_copies`` (as made by
    the cleaning step), so profiles of the raw upload are copy-weighted sums;
    the raw table is not read again.  Quartiles use the copy count as the
    frequency of each value.  Returns one row with ``n``, the five quality
    counts, the valid date range, distinct keys and ``_null_<i>`` per column.
    """
    w = F.col("_copies")
    s = F.col("_sales_num")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    dtypes = dict(groups.dtypes)
    missing = None
    nulls = []
    for i, c in enumerate(raw_columns):
        nulls.append(weighted(F.col(c).isNull()).alias(f"_null_{i}"))
        if c == sales_col:
            term = s.isNull()
        elif c == date_col and dtypes[c] == "string":
            term = F.col(c).isNull() | (F.trim(F.col(c)) == "")
        else:
            term = F.col(c).isNull()
        missing = weighted(term) if missing is None else missing + weighted(term)
    q1, q3 = (F.lit(q).cast("double") for q in exact_quantiles(groups, "_sales_num", [0.25, 0.75], "_copies"))
    # One row for each store and item first: counting distinct keys repeats every row it reads.
    series = groups.withColumns({"q1": q1, "q3": q3}).groupBy(F.col(store_col).alias("_store"), F.col(item_col).alias("_item")).agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("n"),
        missing.cast("long").alias("missing_values"),
        F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("duplicate_rows"),
        weighted(F.col("_date_state") == "invalid").alias("invalid_dates"),
        weighted(s < 0).alias("negative_sales"),
        weighted(s == 0).alias("zero_sales"),
        weighted(s.isNotNull()).alias("readable_sales"),
        weighted(
            (F.col("q3") != F.col("q1"))
            & ((s < F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) | (s > F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
        ).alias("outliers"),
        F.min("_date").alias("date_start"),
        F.max("_date").alias("date_end"),
        *nulls,
    )
    ranges = {"date_start": F.min("date_start"), "date_end": F.max("date_end")}
    return series.agg(
        *(ranges.get(c, F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in series.columns if c not in ("_store", "_item")),
        F.count_distinct("_store").cast("long").alias("n_stores"),
        F.count_distinct("_item").cast("long").alias("n_items"),
    )


def column_profile_from_groups(profile: DataFrame, raw: DataFrame) -> DataFrame:
    """The per-column profile rows out of a ``profile_from_groups`` row."""
    fields = raw.schema.fields
    entries = ", ".join(
        f"'{f.name.replace(chr(39), chr(39) * 2)}', '{f.dataType.simpleString()}', `_null_{i}`"
        for i, f in enumerate(fields)
    )
    return profile.selectExpr(
        f"stack({len(fields)}, {entries}) as (column_name, data_type, null_count)", "n as total_rows"
    ).select("column_name", "data_type", F.col("null_count").cast("long"), F.col("total_rows").cast("long"))
