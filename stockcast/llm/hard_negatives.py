"""Mining hard negatives by exact integer inner products.

A hard negative looks much like its anchor, yet less so than the anchor's true
partners, and bears another label.  Scores come from packed products: one
component of thousands of candidates, shifted to be positive, lies in separate
fields of a single wide integer.  Multiplying that integer by the anchor's
component multiplies all fields at once; after one product for each component,
the sum's fields are the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.exact_search import best, common_width, matrix
from stockcast.llm.storage import saved

_PAIRS = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class PackedItems:
    """Vectors of equal length (the rows of ``vectors``), packed for products with one anchor at a time."""

    def __init__(self, vectors: np.ndarray, largest: int) -> None:
        """``vectors``: int64, one row each; ``largest``: no component of an anchor exceeds it in size."""
        self.count, length = vectors.shape
        self.shift = -int(vectors.min(initial=0))
        # A field holds any sum in its lower half; an offset of half a field then keeps negative sums positive.
        most = length * (int(vectors.max(initial=0)) + self.shift) * largest
        self.width = next(w for w in (4, 8, 16, 32) if most < 1 << (8 * w - 1))
        self.word = "<u4" if self.width == 4 else "<u8"
        fields = np.zeros((length, self.count, self.width // int(self.word[-1])), self.word)
        fields[:, :, 0] = (vectors.view(np.uint64) + np.uint64(self.shift)).T
        self.packed = [int.from_bytes(component.tobytes(), "little") for component in fields]
        self.half = 1 << (8 * self.width - 1)
        self.offset = int.from_bytes(self.half.to_bytes(self.width, "little") * self.count, "little")

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """The inner product of every vector with ``anchor``, exact where it fits 64 bits."""
        total, components = self.offset, anchor.tolist()
        for component, packed in zip(components, self.packed, strict=True):
            total += component * packed
        fields = np.frombuffer(total.to_bytes(self.width * self.count, "little"), self.word).reshape(self.count, -1)
        # Offset and shift come off again, modulo 2 ** 64.
        extra = (self.half + self.shift * sum(components)) % (1 << 64)
        sums = fields[:, 0].astype(np.uint64) - np.uint64(extra)
        return sums.view(np.int64)


def _blockwise(anchors: DataFrame, items: DataFrame, pick: Callable, item_rows: int, anchor_rows: int) -> DataFrame:
    """Meet every block of anchors with every block of items, and keep what ``pick`` returns for each anchor.

    ``pick(anchor row, ids, labels, scores)`` gives tuples of ``_PAIRS`` without the anchor; ids are ascending.
    """
    item_blocks = max(1, math.ceil(items.count() / item_rows))
    anchor_blocks = max(1, math.ceil(anchors.count() / anchor_rows))

    def meet(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("vec_id")
        ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        length = common_width(asked, held)
        vectors = matrix(asked, "vector", length)
        out = []
        if len(ids) and len(vectors):
            packed = PackedItems(matrix(held, "vector", length), max(-int(vectors.min(initial=0)), int(vectors.max(initial=0))))
            for anchor, vector in zip(asked.drop_columns(["vector"]).to_pylist(), vectors, strict=True):
                out += [(anchor["vec_id"], *found) for found in pick(anchor, ids, labels, packed.scores(vector))]
        names = [c.split()[0] for c in _PAIRS.split(", ")]
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(names)})

    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select("*", dealt(anchor_blocks, 1).alias("a"), spread(item_blocks).alias("i"))
    held = items.select("*", dealt(item_blocks, 2).alias("i"), spread(anchor_blocks).alias("a"))
    return asked.groupBy("a", "i").cogroup(held.groupBy("a", "i")).applyInArrow(meet, _PAIRS)


def hard_negatives(
    anchors: DataFrame, items: DataFrame, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
    item_rows: int = 8192, anchor_rows: int = 4096,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs hold ``(vec_id long, label long, vector array<long>)``.  An
    anchor's positives are its ``positives`` highest-scoring other rows of the
    same label.  For each of them, the negatives are the ``negatives``
    highest-scoring rows of other labels whose score is between ``band``
    percent of the positive's.  Ties go to the smaller ``vec_id``; a pair
    without a row in the band is absent, so negative positives have none.

    Scores must fit 64 bits; components that one vector lacks count as 0.  Rows
    with a NULL id, label, vector or component take no part.  A repeated
    anchor counts once, repeated items each take a rank.  Other columns are
    not read.  No task holds more than ``item_rows`` items and ``anchor_rows``
    anchors or so, whatever the labels' shares.
    """
    low, high = band
    whole = "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"
    wanted = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")]
    items = items.where(whole).select(*wanted)
    anchors = anchors.where(whole).select(*wanted).dropDuplicates(["vec_id"])

    def partners(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        others = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        return [(None, None, int(ids[i]), int(scores[i])) for i in others[best(scores[others], positives)]]

    def rivals(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        others = np.flatnonzero(labels != anchor["label"])
        others = others[np.argsort(-scores[others], kind="stable")]
        falling = -scores[others]
        found = []
        for positive in anchor["partners"]:
            score = positive["score"]
            # The band's whole numbers: 100 * negative between low * score and high * score.
            first = np.searchsorted(falling, -(high * score // 100), "left")
            last = np.searchsorted(falling, low * score // -100, "right")
            found += [(positive["vec_id"], score, int(ids[i]), int(scores[i])) for i in others[first : min(last, first + negatives)]]
        return found

    def ranked(found: DataFrame, by: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    pairs = ranked(_blockwise(anchors, items, partners, item_rows, anchor_rows), ["anchor_id"], positives)
    # A repeated partner would find the same negatives again.
    own = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("vec_id", "score")).alias("partners"))
    paired = saved(anchors.join(own, "vec_id"), "anchors-with-partners")
    found = _blockwise(paired, items, rivals, item_rows, anchor_rows)
    return ranked(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
