"""A versioned store of cleaned sales datasets on shared storage.

Layout under ``root``::

    cleaned/dataset_id=N/version=V/    cleaned rows, clustered by store, item, date
    flagged/dataset_id=N/version=V/    quarantined raw rows with their issue
    profile/dataset_id=N/version=V/    per-column profile of the upload
    log/dataset_id=N/version=V/        transformation log
    staging/dataset_id=N/version=V/    tagged rows, cut from the lineage once
    manifest/                          one row per finished version (append-only)

A version becomes visible only when its manifest row is appended, which is
the last write of an ingest.  Readers take the newest manifest row of a
dataset, so a failed or half-written ingest is never read and a re-ingest of
the same dataset replaces the earlier version for readers.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.config import QUALITY_WEIGHTS
from stockcast.functions.numeric import round_even
from stockcast.operators import clean as cl
from stockcast.operators import profile as pr
from stockcast.sources.roles import detect_roles, normalize_columns

MANIFEST_SCHEMA = (
    "dataset_id bigint, version string, source_name string, raw_rows bigint, cleaned_rows bigint, "
    "flagged_rows bigint, quality_score int, date_start date, date_end date, n_stores bigint, "
    "n_items bigint, roles map<string,string>, created_at timestamp"
)

PROFILE_SCHEMA = (
    "dataset_id bigint, total_records bigint, "
    "column_profiles array<struct<column_name:string,data_type:string,null_count:bigint>>, duplicate_rows bigint, "
    "unique_stores bigint, unique_products bigint, invalid_dates bigint, date_start date, date_end date, "
    "negative_sales bigint, zero_sales_percentage double, outliers bigint, quality_score int, "
    "deductions struct<missing_values:double,duplicate_rows:double,invalid_dates:double,negative_sales:double,outliers:double>, "
    "transformation_log array<struct<step_no:int,step:string,count:bigint>>"
)
# What staging adds to the columns of an upload.
_STAGED = ("_sales_num", "_date", "_date_state", "_copies", "_kept", "_extra", "dataset_id", "version")


class EmptyUploadError(ValueError):
    """The upload has no rows."""


def _path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def manifests(spark: SparkSession, root: str) -> DataFrame:
    """All manifest rows, or an empty frame before the first ingest."""
    path = _path(root, "manifest")
    if not _exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest manifest row of each dataset."""
    m = manifests(spark, root)
    w = Window.partitionBy("dataset_id").orderBy(F.col("created_at").desc(), F.col("version").desc())
    return m.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dataset_versions(spark: SparkSession, root: str) -> DataFrame:
    """Saved versions with their manifest, newest first (ties to the larger dataset id)."""
    cur = current_versions(spark, root)
    pos = F.row_number().over(Window.orderBy(F.col("created_at").desc(), F.col("dataset_id").desc()))
    return cur.select(
        pos.cast("int").alias("position"), "dataset_id", "source_name", "raw_rows", "cleaned_rows",
        "flagged_rows", "quality_score", "created_at",
    ).orderBy("position")


def _read_partition(spark: SparkSession, base: str, dataset_id: int, version: str) -> DataFrame:
    """Scan only one dataset version's folder, keeping the partition columns.

    Versions of different uploads may have different columns, so the folder is
    read on its own rather than through a scan of every version.
    """
    return spark.read.option("basePath", base).parquet(
        _path(base, f"dataset_id={int(dataset_id)}", f"version={version}")
    )


def _write_partition(df: DataFrame, path: str, dataset_id: int, version: str) -> None:
    (
        df.withColumn("dataset_id", F.lit(int(dataset_id)).cast("long"))
        .withColumn("version", F.lit(version))
        .write.mode("append")
        .partitionBy("dataset_id", "version")
        .parquet(path)
    )


def ingest(spark: SparkSession, raw: DataFrame, root: str, dataset_id: int, source_name: str,
           role_overrides: dict[str, str] | None = None, cluster_partitions: int | None = None) -> DataFrame:
    """Profile, clean and save an upload as a new version of ``dataset_id``; return its manifest row.

    Empty input is rejected before anything is written.
    """
    if raw.limit(1).count() == 0:
        raise EmptyUploadError("the upload has no rows")
    roles = detect_roles(raw.columns, role_overrides)
    bound = normalize_columns(raw, role_overrides)
    version = uuid.uuid4().hex
    created = F.current_timestamp()

    # Read the upload once: collapse copies into distinct rows with their copy
    # counts and cut the lineage by writing them out.  Issues, profiles,
    # cleaned rows, quarantine and log all derive from this table.
    _write_partition(cl.copy_groups(bound), _path(root, "staging"), dataset_id, version)
    staged = _read_partition(spark, _path(root, "staging"), dataset_id, version).drop("dataset_id", "version")
    tagged = cl.tag_groups(staged)

    profile_path = _path(root, "_profile_row", f"version={version}")
    pr.profile_from_groups(tagged, bound.columns).write.parquet(profile_path)
    profile = spark.read.parquet(profile_path)
    _write_partition(pr.column_profile_from_groups(profile, bound), _path(root, "profile"), dataset_id, version)
    quality = pr.quality_from_counts(profile)

    cleaned = cl.clean_sales(tagged, bound.columns)
    n = cluster_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning on the full clustering key splits a series (or a
    # NULL key) holding many rows over several files instead of one task.
    cleaned = cleaned.repartitionByRange(n, "store_id", "item_id", "date").sortWithinPartitions(
        "store_id", "item_id", "date"
    )
    _write_partition(cleaned, _path(root, "cleaned"), dataset_id, version)
    _write_partition(cl.flagged_rows(tagged, bound.columns), _path(root, "flagged"), dataset_id, version)
    counts = cl.issue_counts(tagged)
    _write_partition(cl.transformation_log(counts), _path(root, "log"), dataset_id, version)

    role_map = F.create_map(*[x for role, col in roles.items() for x in (F.lit(role), F.lit(col))])
    flagged_total = sum((F.col(c) for c in cl.ISSUE_ORDER), F.lit(0))
    manifest = (
        profile.select(F.col("n").alias("raw_rows"), "date_start", "date_end", "n_stores", "n_items")
        .crossJoin(counts.select(F.col("cleaned_rows"), flagged_total.cast("long").alias("flagged_rows")))
        .crossJoin(quality.select(F.col("score").alias("quality_score")))
        .select(
            F.lit(int(dataset_id)).cast("long").alias("dataset_id"),
            F.lit(version).alias("version"),
            F.lit(source_name).alias("source_name"),
            "raw_rows", "cleaned_rows", "flagged_rows", "quality_score", "date_start", "date_end",
            "n_stores", "n_items", role_map.alias("roles"), created.alias("created_at"),
        )
    )
    manifest.coalesce(1).write.mode("append").parquet(_path(root, "manifest"))
    return manifests(spark, root).where(F.col("version") == version)


def _current_version(spark: SparkSession, root: str, dataset_id: int) -> str | None:
    row = current_versions(spark, root).where(F.col("dataset_id") == int(dataset_id)).first()
    return row["version"] if row else None


def _version_rows(spark: SparkSession, root: str, table: str, dataset_id: int):
    version = _current_version(spark, root, dataset_id)
    if version is None:
        return None
    return _read_partition(spark, _path(root, table), dataset_id, version).drop("version")


def load_dataset_version(spark: SparkSession, root: str, dataset_id: int) -> DataFrame:
    """Cleaned rows of the current version of ``dataset_id``; no rows for an unknown id.

    Only that version's folder is listed and scanned.
    """
    rows = _version_rows(spark, root, "cleaned", dataset_id)
    if rows is None:
        cleaned = _path(root, "cleaned")
        if not _exists(spark, cleaned):
            return spark.createDataFrame([], "dataset_id bigint")
        rows = spark.read.parquet(cleaned).drop("version").where(F.lit(False))
    cols = [c for c in rows.columns if c != "dataset_id"]
    return rows.select(F.col("dataset_id").cast("long"), *cols)


def load_flagged_rows(spark: SparkSession, root: str, dataset_id: int) -> DataFrame:
    """Quarantined rows of the current version of ``dataset_id`` as received, each with its issue.

    An unknown id, or a version without flagged rows, gives no rows.
    """
    version = _current_version(spark, root, dataset_id)
    flagged, staging = _path(root, "flagged"), _path(root, "staging")
    if version and _exists(spark, _path(flagged, f"dataset_id={int(dataset_id)}", f"version={version}")):
        rows = _read_partition(spark, flagged, dataset_id, version).drop("version")
        return rows.select(F.col("dataset_id").cast("long"), *[c for c in rows.columns if c != "dataset_id"])
    if not _exists(spark, staging):
        return spark.createDataFrame([], "dataset_id bigint, issue string")
    uploads = _read_partition(spark, staging, dataset_id, version) if version else spark.read.parquet(staging)
    columns = [c for c in uploads.columns if c not in _STAGED]
    return uploads.where(F.lit(False)).select(
        F.col("dataset_id").cast("long"), *columns, F.lit(None).cast("string").alias("issue")
    )


def load_profile(spark: SparkSession, root: str, dataset_id: int) -> DataFrame:
    """One row with the profile, quality score and cleaning log saved with the current version of ``dataset_id``.

    Reads only the small tables written at ingest; an unknown id gives no row.
    """
    version = _current_version(spark, root, dataset_id)
    if version is None:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    row = spark.read.parquet(_path(root, "_profile_row", f"version={version}"))
    upload = _read_partition(spark, _path(root, "staging"), dataset_id, version).columns
    place = F.array_position(F.array(*[F.lit(c) for c in upload if c not in _STAGED]), F.col("column_name"))
    columns = _read_partition(spark, _path(root, "profile"), dataset_id, version).agg(
        F.sort_array(F.collect_list(F.struct(place.alias("place"), "column_name", "data_type", "null_count"))).alias("_c")
    ).select(F.transform("_c", lambda c: c.dropFields("place")).alias("column_profiles"))
    steps = _read_partition(spark, _path(root, "log"), dataset_id, version).agg(
        F.sort_array(F.collect_list(F.struct("step_no", "step", "count"))).alias("transformation_log")
    )
    quality = pr.quality_from_counts(row).select(
        F.col("score").alias("quality_score"), F.struct(*[name for name, _ in QUALITY_WEIGHTS]).alias("deductions")
    )
    readable = F.col("readable_sales")
    zeros = F.when(readable == 0, F.lit(0.0)).otherwise(round_even(100.0 * F.col("zero_sales") / readable, 2))
    return row.crossJoin(columns).crossJoin(quality).crossJoin(steps).select(
        F.lit(int(dataset_id)).cast("long").alias("dataset_id"), F.col("n").alias("total_records"), "column_profiles",
        "duplicate_rows", F.col("n_stores").alias("unique_stores"), F.col("n_items").alias("unique_products"),
        "invalid_dates", "date_start", "date_end", "negative_sales", zeros.alias("zero_sales_percentage"), "outliers",
        "quality_score", "deductions", "transformation_log",
    )


def load_transformation_log(spark: SparkSession, root: str, dataset_id: int):
    return _version_rows(spark, root, "log", dataset_id)
