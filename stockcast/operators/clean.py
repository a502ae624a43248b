"""Cleaning a raw sales upload.

Steps run in order and each sees only what the previous one kept:

1. parse: sales text becomes a number (unreadable text is NULL); date text is
   checked to be a real ``yyyy-MM-dd`` day
2. identical rows (sales compared as parsed numbers) keep one copy
3. rows with an invalid date are removed
4. rows with negative sales are removed
5. NULL sales and interquartile outliers are flagged but kept

Every raw row therefore earns at most one issue, so one tagged frame carries
the cleaned table, the quarantine and the step log.

Copies are collapsed by an aggregation before any row-level shuffle, so a
group of copies that holds a large share of the table is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numeric import finite, iso_date_of_trimmed, number_of_trimmed, utc_day
from stockcast.functions.quantiles import exact_quantiles
from stockcast.session import shared_dir

ISSUE_ORDER = ["duplicate_row", "invalid_date", "missing_sales", "negative_sales", "outlier_sales"]

# Copies of one row are re-expanded in chunks of this size so that a huge
# group of copies does not become one long task.
_COPY_CHUNK = 100_000


def parse_raw(raw: DataFrame, date_col: str | None = "date", sales_col: str | None = "sales") -> DataFrame:
    """Add ``_sales_num``, ``_date`` and ``_date_state`` beside the raw columns.

    Text sales are parsed; numeric sales only lose NaN and infinities.  Text
    dates must be ISO calendar days; a timestamp becomes its UTC calendar day and is never invalid.  Each cast runs once per row: the
    intermediate values are projected first and reused.
    """
    types = dict(raw.dtypes)
    first, second, drop = [], [], []
    if sales_col is not None:
        if types[sales_col] == "string":
            first.append(number_of_trimmed(F.trim(F.col(sales_col))).alias("_v"))
        else:
            first.append(F.col(sales_col).cast("double").alias("_v"))
        second.append(finite(F.col("_v")).alias("_sales_num"))
        drop.append("_v")
    if date_col is not None:
        if types[date_col] == "string":
            first.append(F.trim(F.col(date_col)).alias("_t"))
            second.append(iso_date_of_trimmed(F.col("_t")).alias("_date"))
            drop.append("_t")
        elif types[date_col] == "timestamp":
            second.append(utc_day(F.col(date_col)).alias("_date"))
        else:
            second.append(F.to_date(F.col(date_col)).alias("_date"))
    out = raw.select("*", *first).select("*", *second).drop(*drop)
    if date_col is not None:
        blank = F.col(date_col).isNull()
        if types[date_col] == "string":
            blank = blank | (F.trim(F.col(date_col)) == "")
        state = F.when(blank, F.lit("missing")).when(F.col("_date").isNotNull(), F.lit("valid")).otherwise(F.lit("invalid"))
        out = out.withColumn("_date_state", state)
    return out


def duplicate_key(raw: DataFrame, sales_col: str = "sales", date_col: str = "date") -> list[Column]:
    """What decides whether two rows are copies: all raw columns, sales and valid date texts as parsed.

    An invalid date text counts as written; missing ones are alike.  A
    timestamp counts with its time of day, which its parsed date lacks.
    """
    others = [F.col(f"`{c}`") for c in raw.columns if c not in (sales_col, date_col)]
    if date_col in raw.columns and dict(raw.dtypes)[date_col] != "string":
        return [*others, F.col("_sales_num"), F.col(date_col)]
    return [*others, F.col("_sales_num"), F.col("_date"), F.when(F.col("_date_state") == "invalid", F.col(date_col))]


def copy_groups(raw: DataFrame, sales_col: str = "sales", date_col: str = "date") -> DataFrame:
    """One row per distinct raw row with ``_copies`` and whether it is the kept copy.

    Identical raw rows collapse in a map-side partial aggregation before any
    shuffle, then each distinct row is parsed once.  Rows whose sales differ
    only in spelling (``12`` and `` 12.0``) are copies too; the spelling that
    sorts first (NULL first) is the kept one.
    """
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    parsed = parse_raw(distinct, date_col, sales_col)
    key = duplicate_key(raw, sales_col, date_col)
    variant = Window.partitionBy(*key).orderBy(F.col(sales_col).asc_nulls_first(), F.col(date_col).asc_nulls_first())
    rank = F.row_number().over(variant)
    return parsed.select("*", (rank == 1).alias("_kept")).withColumn(
        "_extra", F.when(F.col("_kept"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    )


def outlier_fences(values: DataFrame, value_col: str = "_sales_num", approximate: bool = False) -> DataFrame:
    """One row: q1, q3 and the 1.5 IQR fences of the non-null values.

    Exact quartiles interpolate linearly between order statistics and are
    computed at once, so every later use reads two numbers; the approximate
    variant returns observed values with bounded rank error in a single pass.
    """
    if approximate:
        quartiles = F.percentile_approx(value_col, [0.25, 0.75], 10000)
        quart = values.where(F.col(value_col).isNotNull()).agg(quartiles.alias("_q"))
    else:
        found = exact_quantiles(values, value_col, [0.25, 0.75])
        quart = values.sparkSession.createDataFrame([(found,)], "_q array<double>")
    return quart.select(
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("q3"),
    ).select(
        "q1", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )


def is_outlier(value: Column) -> Column:
    """Strictly outside the fences, never when the IQR is 0 (needs fence columns in scope)."""
    return (
        (F.col("q3") != F.col("q1"))
        & ((value < F.col("lower_fence")) | (value > F.col("upper_fence")))
    )


def _valid() -> Column:
    """Whether a parsed row has no invalid date and no negative sales."""
    return (F.col("_date_state") != "invalid") & F.coalesce(F.col("_sales_num") >= 0, F.lit(True))


def _survives() -> Column:
    """Whether a distinct row is the kept copy, has no invalid date and no negative sales."""
    return F.col("_kept") & _valid()


def tag_groups(groups: DataFrame) -> DataFrame:
    """Add ``_issue``, the issue of each kept copy (NULL when clean), to ``copy_groups`` rows.

    The outlier fences come from the survivors of steps 2-4 and reach every
    row as a one-row broadcast.
    """
    survivors = groups.where(_survives())
    return _with_issue(groups, outlier_fences(survivors))


def _with_issue(groups: DataFrame, fences: DataFrame) -> DataFrame:
    s = F.col("_sales_num")
    issue = (
        F.when(~F.col("_kept"), F.lit(None).cast("string"))
        .when(F.col("_date_state") == "invalid", F.lit("invalid_date"))
        .when(s.isNull(), F.lit("missing_sales"))
        .when(s < 0, F.lit("negative_sales"))
        .when(is_outlier(s), F.lit("outlier_sales"))
    )
    return groups.crossJoin(F.broadcast(fences)).select(*groups.columns, issue.alias("_issue"))


def tag_issues(raw: DataFrame, date_col: str = "date", sales_col: str = "sales", materialize: bool = True,
               approximate_fences: bool = False) -> DataFrame:
    """Distinct raw rows with their copy counts and the issue of the kept copy.

    Columns: the raw columns, ``_sales_num``, ``_date``, ``_date_state``,
    ``_copies``, ``_kept``, ``_extra`` (copies flagged as duplicates) and
    ``_issue`` (issue of the kept copy, NULL when clean).  With
    ``approximate_fences`` the outlier quartiles come from a fixed-size
    quantile sketch instead of the exact value counts.
    """
    groups = copy_groups(raw, sales_col, date_col)
    if materialize:
        # The distinct rows feed both the outlier fences and the tagging; a
        # checkpoint in the shared folder computes them once and cuts the lineage.
        shared_dir(raw.sparkSession)
        groups = groups.checkpoint(eager=True)
    survivors = groups.where(_survives())
    return _with_issue(groups, outlier_fences(survivors, approximate=approximate_fences))


def clean_sales(tagged: DataFrame, raw_columns: list[str], date_col: str = "date", sales_col: str = "sales") -> DataFrame:
    """Rows surviving steps 2-4: date as a date, sales as a number, other columns as read.

    Takes the rows of ``copy_groups``; outliers stay, so no fences are needed.
    """
    return tagged.where(_survives()).select(*_cleaned_columns(raw_columns, date_col, sales_col))


def _cleaned_columns(raw_columns: list[str], date_col: str, sales_col: str) -> list[Column]:
    parsed = {date_col: "_date", sales_col: "_sales_num"}
    return [F.col(parsed[c]).alias(c) if c in parsed else F.col(c) for c in raw_columns]


def clean_upload(raw: DataFrame, date_col: str = "date", sales_col: str = "sales") -> DataFrame:
    """The rows of ``clean_sales`` straight from an upload, for jobs that need no copy counts or issues.

    Copies have equal cleaned rows, so one aggregation removes them, and rows
    cross the network once.
    """
    valid = parse_raw(raw, date_col, sales_col).where(_valid())
    cleaned = _cleaned_columns(raw.columns, date_col, sales_col)
    if dict(raw.dtypes)[date_col] == "string":
        return valid.select(*cleaned).distinct()
    # Rows of one day are copies only if their time of day is the same.
    return valid.select(*cleaned, F.col(date_col).alias("_moment")).distinct().drop("_moment")


def _expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, in bounded chunks spread over tasks."""
    n = F.col(count_col)
    chunks = df.where(n > 0).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.floor((n - 1) / _COPY_CHUNK).cast("long"))).alias("_chunk"),
    )
    size = F.least(F.lit(_COPY_CHUNK).cast("long"), n - F.col("_chunk") * _COPY_CHUNK)
    return chunks.select("*", F.explode(F.array_repeat(F.lit(1), size.cast("int"))).alias("_one")).drop(
        "_chunk", "_one"
    )


def flagged_rows(tagged: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Quarantine: one row per raw row and issue, raw text kept; reads the tagged rows once."""
    entry = lambda issue, times: F.struct(issue.alias("_flag"), times.cast("long").alias("_times"))
    issues = F.array_compact(F.array(
        F.when(F.col("_extra") > 0, entry(F.lit("duplicate_row"), F.col("_extra"))),
        F.when(F.col("_issue").isNotNull(), entry(F.col("_issue"), F.lit(1))),
    ))
    return _expand_copies(tagged.select(*raw_columns, F.inline(issues)), "_times").select(*raw_columns, F.col("_flag").alias("issue"))


def issue_counts(tagged: DataFrame) -> DataFrame:
    """One row with the number of rows per issue and the cleaned row count."""
    aggs = [F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("duplicate_row")]
    for issue in ISSUE_ORDER[1:]:
        aggs.append(F.count_if(F.col("_issue") == issue).cast("long").alias(issue))
    aggs.append(
        F.count_if(
            F.col("_kept") & ~F.coalesce(F.col("_issue").isin("invalid_date", "negative_sales"), F.lit(False))
        ).cast("long").alias("cleaned_rows")
    )
    return tagged.agg(*aggs)


# (step number, step name, count column, action text)
_LOG_STEPS = [
    (1, "remove_duplicates", "duplicate_row", "Removed extra copies of identical rows"),
    (2, "parse_and_validate_dates", "invalid_date", "Removed rows whose date is not a real yyyy-MM-dd day"),
    (3, "flag_missing_sales", "missing_sales", "Flagged rows with missing or unreadable sales and kept them"),
    (4, "remove_negative_sales", "negative_sales", "Removed rows with negative sales"),
    (5, "flag_outliers_iqr", "outlier_sales", "Flagged sales outside the 1.5 IQR fences and kept them"),
    (6, "chronological_sort", "cleaned_rows", "Sorted the cleaned rows by store, item and date"),
]


def transformation_log(counts: DataFrame) -> DataFrame:
    """Six rows, one per cleaning step, zeros included."""
    rows = ", ".join(
        f"{no}, '{name}', `{col}`, '{action}'" for no, name, col, action in _LOG_STEPS
    )
    return counts.selectExpr(f"stack({len(_LOG_STEPS)}, {rows}) as (step_no, step, count, action)").select(
        F.col("step_no").cast("int"), "step", F.col("count").cast("long"), "action"
    )
