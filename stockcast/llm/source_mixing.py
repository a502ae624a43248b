"""Mixing text sources to target weights along a training run.

Every source has a weight that changes over the run.  Its integral is the
source's cumulative demand for words; a document that covers some words of its
source's stream belongs where the demand reaches them.  Inverting the demand
gives each document its position in the run, and sorting by position gives the
training order.  Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.copies import joined_on, one_of_each, with_text_key
from stockcast.llm.storage import saved

SPACE = r"\x20\x09-\x0D"


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``(source, source_size, weight, target)`` from ``sizes (source, source_size)``.

    Sources in the order of their names, NULL last, get ``weights`` in turn.
    The targets share the total by weight, but none exceeds ``most_repeats``
    times its source; what a source can't take goes to the others by weight.
    The level at which this settles is the first, over sources by the weight
    they can bear, that no remaining source is too small for.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    bearing = F.col("limit") / F.col("weight")
    order = Window.orderBy("bearing", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("limit"))
        .withColumn("bearing", bearing)
        .withColumn("place", F.row_number().over(order))
        .withColumn("level", (F.sum("source_size").over(everything) - full) / left)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("bearing"), F.struct("place", "level"))).over(everything)["level"])
        .select(
            "source", "source_size", "weight",
            F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _time_of_demand(share: Column, drift: Column) -> Column:
    """When a weight of 1 - drift + 2 * drift * t has used up ``share`` of its demand."""
    back = F.sqrt((1 - drift) * (1 - drift) + 4 * drift * share)
    return F.when(drift == 0, share).otherwise(F.abs(back - (1 - drift)) / F.abs(2 * drift))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    drifts: Sequence[float] = (-0.5, 0.0, 0.5),
    most_repeats: int = 3,
    rows_per_stretch: int = 20_000,
) -> DataFrame:
    """What the mix takes of each row of ``docs (doc_id, text, source)``, in training order.

    Returns ``doc_id, source, text_key, size, source_size, target, taken, takes,
    position``.  ``takes`` has one position for each time the run reads the
    document, always as a whole; positions run from 0 to 1.  ``drifts`` says,
    by place in ``weights``, how a source's weight moves: -0.5 falls from 1.5
    to 0.5 of its mean, 0 stays, 0.5 rises.

    Within a source documents stand in the order of a hash of their id and
    text, so runs agree.  The stream repeats until it reaches the target; the
    document that crosses it is taken if the source then ends nearer the target
    than without it, or as near.  Texts without words (NULL and empty too) have
    size 0 and are never taken.  A source's order is split into stretches of
    about ``rows_per_stretch`` rows, totalled and joined again, so no task holds
    a whole source.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = saved(
        docs.select(
            "doc_id", "source", F.xxhash64(F.col("text").cast("string")).alias("text_key"), F.xxhash64("doc_id", text).alias("order_key"),
            F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long").alias("size"),
        ),
        "sized-documents",
    )
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "source-targets")

    # The leading bits of the order key cut each source into stretches.
    bits = max(4, (sized.count() // rows_per_stretch).bit_length())
    placed = sized.withColumn("stretch", F.shiftright("order_key", 64 - bits))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source", "stretch").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("stretch").alias("_stretch"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"),
    )
    before = Window.partitionBy("source", "stretch").orderBy("order_key", "doc_id", "text_key", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    streamed = (
        placed.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("stretch") == F.col("_stretch")))
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("_source", "_stretch", "offset")
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    )
    demand = F.round("target").cast("long")
    drift = F.element_at(
        F.array(*(F.lit(float(d)) for d in drifts)), F.array_position(F.array(*map(F.lit, weights)), F.col("weight")).cast("int")
    )

    def take(epoch: int) -> Column:
        start = F.col("start") + F.col("source_size") * epoch
        nearer = (F.col("size") > 0) & (2 * start + F.col("size") <= 2 * demand)
        return F.when(nearer, _time_of_demand(F.try_divide(start, demand), drift))

    takes = F.array_compact(F.array(*(take(e) for e in range(most_repeats))))
    return (
        streamed.withColumn("takes", takes)
        .select(
            "doc_id", "source", "text_key", "size", "source_size", "target",
            (F.size("takes") * F.col("size")).alias("taken"), "takes", F.get("takes", F.lit(0)).alias("position"),
        )
        .orderBy(F.col("position").asc_nulls_last(), "text_key", "doc_id")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the run reads them: once for each take, sorted by position.

    Texts stay whole.  All columns of ``docs`` stay and no other is added.  Of
    rows that agree in id, source and text, one stands for all.
    """
    keys = ["doc_id", "source", "text_key"]
    plan = mix_sources(docs, **options).where("taken > 0")
    takes = saved(plan.select(*keys, F.explode("takes").alias("take")), "document-takes")
    rows = one_of_each(with_text_key(docs, "doc_id", "source"), keys)
    return joined_on(rows, takes, keys, "inner").orderBy("take", "text_key").select("doc.*")
