"""Reading raw sales uploads delivered as CSV files."""

from __future__ import annotations

import csv
import os
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCEPTED = (".csv", ".csv.gz", ".txt")


class UnsupportedUploadError(ValueError):
    """The upload is not a CSV file this reader accepts."""


def _reject_other_types(files: list[str]) -> None:
    bad = [f for f in files if not f.lower().endswith(ACCEPTED)]
    if bad:
        raise UnsupportedUploadError(f"not a CSV upload: {', '.join(bad[:5])}")


def _headers(spark: SparkSession, paths: list[str]) -> list[tuple[str, list[str]]]:
    """The column names of every file with a first line, found in one pass over all of them."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value",
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")).orderBy("file").collect()
    return [(r.file, next(csv.reader([r.header.removeprefix("\ufeff")]), [])) for r in first]


def read_sales_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = False, types: dict[str, str] | None = None,
                   file_column: str | None = None) -> DataFrame:
    """The records of all files, values assigned by the names in each file's first line.

    The columns may stand in different orders, and a file may lack some (NULL).
    Values stay text exactly as written; ``types`` names the columns to cast,
    and a value that its type can't hold fails the job.  An empty field is
    NULL, a quoted empty one is empty text.  ``file_column`` adds the name of
    the file.  ``multi_line`` allows line breaks inside quotes, at the price
    that one task reads a file.

    A record with more or fewer fields than its file's header fails the job.
    Other file types, repeated column names and an upload without rows are
    rejected at once.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    _reject_other_types([p for p in paths if os.path.splitext(p)[1] and "*" not in p])
    headers = _headers(spark, paths)
    _reject_other_types([unquote(file) for file, _ in headers])
    names = list(dict.fromkeys(name for _, header in headers for name in header))
    doubled = [file for file, header in headers if len({n.lower() for n in header}) < len(header)]
    if doubled or len({n.lower() for n in names}) < len(names):
        raise UnsupportedUploadError(f"column names differ only in case or repeat: {', '.join(doubled[:5] or names)}")

    # Files with equally many columns are read together, whatever the order.
    widths: dict[int, list[tuple[str, list[str]]]] = {}
    for file, header in headers:
        widths.setdefault(len(header), []).append((file, header))
    reader = spark.read.options(
        header=True, mode="FAILFAST", multiLine=multi_line, escape='"', columnPruning=False,
        # Without a null marker of its own, the reader takes quoted empty text for NULL.
        nullValue=uuid4().hex, emptyValue="",
    )
    parts = []
    for width, files in widths.items():
        if not width:
            continue
        fields = [f"f{i}" for i in range(width)]
        records = reader.schema(", ".join(f"{f} string" for f in fields)).csv([unquote(file) for file, _ in files])
        places = spark.createDataFrame(
            [(file, [header.index(n) + 1 if n in header else None for n in names]) for file, header in files], "file string, places array<int>"
        )
        # One row a file: no larger than the list of files, which is in memory anyway.
        placed = records.select(F.array(*fields).alias("values"), "_metadata.file_path", "_metadata.file_name").join(
            F.broadcast(places), F.col("file_path") == F.col("file")
        )
        columns = [F.element_at("values", F.get("places", F.lit(i))).alias(n) for i, n in enumerate(names)]
        parts.append(placed.select(*columns, *([F.url_decode("file_name").alias(file_column)] if file_column else [])))
    if not parts:
        raise UnsupportedUploadError("the upload has no rows")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if rows.isEmpty():
        raise UnsupportedUploadError("the upload has no rows")
    return rows.withColumns({n: F.col(f"`{n}`").cast(t) for n, t in (types or {}).items()})
