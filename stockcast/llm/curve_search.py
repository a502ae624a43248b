"""Approximate nearest neighbours by cosine, along several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert position of a random projection,
shifted by a random offset so that no cell border stays a border on all curves.
Vectors that point the same way tend to lie near each other on some curve.
Every curve is cut into stretches of equal size; a query looks through its own
stretch and the next ones on both sides, and the finds of all curves are merged
and ranked by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.exact_search import best, usable
from stockcast.llm.hilbert import hilbert_keys
from stockcast.llm.storage import saved

_PROJECTED, _BITS = 8, 7
_MOST_STRETCHES = 4096


def _keys(unit: np.ndarray, curve: int) -> np.ndarray:
    """Positions of unit vectors on one curve."""
    width = unit.shape[1]
    rng = np.random.default_rng([curve, width])
    axes = np.linalg.qr(rng.normal(size=(width, min(width, _PROJECTED))))[0]
    # Projections of unit vectors have a spread of about width ** -0.5; three of them fill half the cells.
    cells = (unit @ axes * math.sqrt(width) + rng.uniform(-0.5, 0.5, axes.shape[1])) / 6 + 0.5
    return hilbert_keys(np.clip(cells * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64), _BITS)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _on_curves(vectors: DataFrame, curves: int) -> DataFrame:
    """Adds ``keys``: the position on every curve.  All vectors of a group of ``width`` have its length."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, widths = batch.column("vector"), batch.column("width").to_numpy()
            keys = np.zeros((len(widths), curves), dtype=np.int64)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                x = _rows(lists.take(pa.array(rows)))
                unit = x / np.linalg.norm(x, axis=1)[:, None]
                keys[rows] = np.stack([_keys(unit, c) for c in range(curves)], axis=1)
            cuts = pa.array(np.arange(0, keys.size + 1, curves), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(cuts, pa.array(keys.ravel()))], [*batch.schema.names, "keys"]
            )

    return vectors.mapInArrow(place, "vec_id long, vector array<double>, width int, content long, keys array<long>")


def nearest_by_curves(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    curves: int = 12,
    reach: float = 0.05,
    stretch_rows: int = 1024,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query about its ``k`` items of largest cosine.

    Both inputs hold ``(vec_id long, vector array<number>)``.  ``reach`` is the
    share of items of its length that a query looks through on each side of each curve:
    vectors without any structure need a fixed share for a fixed recall,
    clustered ones much less.  Ties go to the smaller ``vec_id``; an item with
    the query's own ``vec_id`` is never found.  Only vectors of one length are
    compared; NULL, zero and non-finite ones take no part.

    Equal vectors are searched once and enter the curves with their ``k + 1``
    smallest ids, which is all that any query can return of them, so a vector
    that fills much of the table does not fill a stretch.
    """

    def ready(vectors: DataFrame) -> DataFrame:
        wide = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
        wide = wide.where(F.col("vec_id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
        return wide.select("vec_id", "vector", F.size("vector").alias("width"), F.xxhash64("vector").alias("content"))

    def first_copies(vectors: DataFrame, n: int) -> DataFrame:
        copies = Window.partitionBy("content").orderBy("vec_id")
        return vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= n).drop("_copy")

    asked_rows = ready(queries)
    indexed = saved(_on_curves(first_copies(ready(items), k + 1), curves), "curve-positions")
    asked = saved(_on_curves(first_copies(asked_rows, 1), curves), "curve-queries")

    # Each vector length has curves of its own, cut by the number of its vectors.
    stretches = F.least(F.lit(_MOST_STRETCHES), F.ceil(F.col("count") / stretch_rows)).cast("int")
    sizes = saved(
        indexed.groupBy("width").count().select("width", "count", stretches.alias("stretches")), "vector-lengths"
    ).select("width", "stretches", F.ceil(F.col("count") / F.col("stretches") / 16_384).alias("parts"))
    on_curve = lambda rows: rows.select("vec_id", "vector", "width", "content", F.posexplode("keys").alias("curve", "key"))

    def cuts(n: int) -> Column:
        shares = F.array(*(F.lit(i / n) for i in range(1, n)))
        return F.percentile_approx(F.when(F.col("stretches") == n, F.col("key")), shares, 20_000)

    several = [row[0] for row in sizes.where("stretches > 1").select("stretches").distinct().collect()]
    borders = saved(
        indexed.select("width", F.posexplode("keys").alias("curve", "key")).join(sizes, "width")
        .groupBy("width", "curve", "stretches", "parts")
        .agg(F.coalesce(*map(cuts, several), F.array().cast("array<long>")).alias("cuts")),
        "curve-borders",
    )
    stretch = F.size(F.filter("cuts", lambda c: c < F.col("key")))
    side = F.ceil(reach * F.col("stretches")).cast("int")
    held = on_curve(indexed).join(borders, ["width", "curve"]).select(
        "vec_id", "vector", "width", "curve", stretch.alias("stretch"), F.pmod("content", F.col("parts")).alias("part")
    )
    around = F.explode(F.sequence(F.greatest(stretch - side, F.lit(0)), F.least(stretch + side, F.col("stretches") - 1)))
    seen = on_curve(asked).join(borders, ["width", "curve"]).select(
        "content", "vector", "width", "curve", "parts", around.alias("stretch")
    ).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def search(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"content": [], "vec_id": [], "score": []}
        if len(asked) and len(held):
            held = held.sort_by("vec_id")
            ids, y = held["vec_id"].to_numpy(), _rows(held["vector"].combine_chunks())
            x, contents = _rows(asked["vector"].combine_chunks()), asked["content"].to_numpy()
            size_x, size_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
            for at in range(0, len(x), 1024):
                near = np.round((x[at : at + 1024] / size_x[at : at + 1024, None]) @ (y / size_y[:, None]).T, 12)
                for i, scores in enumerate(near, at):
                    found = best(scores, k + 1)
                    out["content"].append(np.full(len(found), contents[i]))
                    out["vec_id"].append(ids[found])
                    out["score"].append((y[found] * x[i]).sum(axis=1) / (size_y[found] * size_x[i]))
        kinds = {"content": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.empty(0, kinds[c]), *parts]) for c, parts in out.items()})

    stretch_key = ["width", "curve", "stretch", "part"]
    found = seen.groupBy(*stretch_key).cogroup(held.groupBy(*stretch_key)).applyInArrow(
        search, "content long, vec_id long, score double"
    )
    merged = found.groupBy("content", "vec_id").agg(F.max("score").alias("score"))
    by_score = [F.desc("score"), F.asc("vec_id")]
    top = merged.withColumn("_rank", F.row_number().over(Window.partitionBy("content").orderBy(*by_score))).where(F.col("_rank") <= k + 1)
    answers = asked_rows.select(F.col("vec_id").alias("query_id"), "content").distinct().join(top, "content").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
