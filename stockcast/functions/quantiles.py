"""Exact quantiles of a column of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.scan import global_running_sum


def exact_quantiles(rows: DataFrame, value: str, shares: Sequence[float], weight: str | None = None) -> list[float | None]:
    """The quantiles at ``shares`` of the non-null values, interpolated linearly between neighbours.

    Each row counts ``weight`` times.  Values are counted, ranged over the
    tasks and their counts added up in order; only the few values that stand at
    the wanted ranks reach the driver, and no task holds all distinct values.
    Without values the quantiles are None.
    """
    times = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("_value")).agg(times.alias("_times"))
    ranked = global_running_sum(counts, "_times", [F.col("_value")], "_upto")
    total = ranked.agg(F.max("_upto")).first()[0]
    if not total:
        return [None] * len(shares)
    places = [(total - 1) * share for share in shares]
    ranks = sorted({rank for p in places for rank in (math.floor(p), math.ceil(p))})
    wanted = F.array(*(F.lit(float(r)) for r in ranks))
    held = F.filter(wanted, lambda r: (r >= F.col("_upto") - F.col("_times")) & (r < F.col("_upto")))
    at = {int(r.rank): r._value for r in ranked.select("_value", F.explode(held).alias("rank")).collect()}
    return [at[math.floor(p)] + (at[math.ceil(p)] - at[math.floor(p)]) * (p - math.floor(p)) for p in places]
