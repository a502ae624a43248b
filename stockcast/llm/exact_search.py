"""Exact top-k search by integer inner product.

Items are dealt into blocks and each block gets an inverted index: for every
dimension, the rows with a weight there.  A query adds its weighted postings
into one dense score array, dimension by dimension, and keeps the block's best;
the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def integer_weights(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, short rows filled with 0."""
    lists = table[column].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy()
    out = np.zeros((len(lengths), width), dtype=values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def common_width(*tables: pa.Table) -> int:
    return max([0, *(int(n or 0) for t in tables for n in t["vector"].combine_chunks().value_lengths().to_pylist())])


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def exact_top_k(queries: DataFrame, items: DataFrame, k: int = 20, item_rows: int = 4096, query_rows: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` items of highest inner product.

    Both inputs hold ``(vec_id long, vector array<long>)``; a row never finds
    an item with its own ``vec_id``, ties go to the smaller ``vec_id``, fewer
    items than ``k`` are all returned.  Dimensions that one vector lacks count
    as 0; scores must fit 64 bits.  Repeated query rows are answered once,
    repeated item rows each take a rank.  Rows without ``vec_id`` take no part.
    """
    queries = queries.select("vec_id", "vector").where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
    items = items.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    item_blocks = max(1, math.ceil(items.count() / item_rows))
    query_blocks = max(1, math.ceil(queries.count() / query_rows))

    def search(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("vec_id")
        width = common_width(asked, held)
        weights = matrix(held, "vector", width)
        postings = [(rows, weights[rows, t]) for t in range(width) for rows in [np.flatnonzero(weights[:, t])]]
        ids = held["vec_id"].to_numpy()
        out_query, out_item, out_score = [], [], []
        for query, terms in zip(asked["vec_id"].to_numpy(), matrix(asked, "vector", width), strict=True):
            scores = np.zeros(len(ids), dtype=np.int64)
            for t in np.flatnonzero(terms):
                rows, weight = postings[t]
                scores[rows] += terms[t] * weight
            others = np.flatnonzero(ids != query)
            found = others[best(scores[others], k)]
            out_query.append(np.full(len(found), query))
            out_item.append(ids[found])
            out_score.append(scores[found])
        join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
        return pa.table({"query_id": join(out_query), "vec_id": join(out_item), "score": join(out_score)})

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    asked = queries.select("vec_id", "vector", dealt(query_blocks, 1).alias("q"), spread(item_blocks).alias("i"))
    held = items.select("vec_id", "vector", dealt(item_blocks, 2).alias("i"), spread(query_blocks).alias("q"))
    found = asked.groupBy("q", "i").cogroup(held.groupBy("q", "i")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
