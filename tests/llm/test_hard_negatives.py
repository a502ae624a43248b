"""Hard negatives against plain loops over all pairs."""

import numpy as np

from stockcast.llm.hard_negatives import PackedItems, hard_negatives

SCHEMA = "vec_id long, label long, vector array<long>, score int"


def plain(anchors, items, positives, negatives):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, vector, _ in anchors:
        scored = sorted((-dot(vector, v), j, other) for j, other, v, _ in items if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            rivals = [(n, k) for n, k, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(rivals, 1)]
    return sorted(out)


def test_equals_all_pairs_with_many_ties_and_one_large_label(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2])), rng.integers(-4, 9, 5).tolist(), 1) for i in range(300)]
    anchors, items = spark.createDataFrame(rows[::10], SCHEMA), spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(anchors, items, positives=3, negatives=4, item_rows=70, anchor_rows=11)
    want = plain(rows[::10], rows, 3, 4)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100


def test_packed_products_are_exact_at_every_size():
    rng = np.random.default_rng(4)
    for largest, width in ((3, 4), (40_000, 8), (1 << 30, 16)):
        vectors = rng.integers(-largest, largest, (50, 6), endpoint=True)
        anchor = rng.integers(-largest, largest, 6, endpoint=True)
        packed = PackedItems(vectors, largest)
        assert packed.width == width
        assert packed.scores(anchor).tolist() == [sum(a * b for a, b in zip(v, anchor.tolist())) for v in vectors.tolist()]
    ends = np.array([[np.iinfo(np.int64).min, 0], [np.iinfo(np.int64).max, 0]])
    assert PackedItems(ends, 1).scores(np.array([1, 0])).tolist() == ends[:, 0].tolist()


def test_odd_rows(spark):
    rows = [
        (1, 0, [10, 0], 0), (1, 0, [10, 0], 0), (2, 0, [10, 1], 0), (2, 0, [10, 1], 0), (3, 1, [5], 0), (3, 1, [5], 0),
        (4, None, [5, 5], 0), (5, 1, None, 0), (6, 1, [5, None], 0), (None, 1, [5, 0], 0), (7, 1, [], 0), (8, 1, [-5, 0], 0),
    ]
    items = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(items.where("vec_id = 1"), items, positives=5, negatives=5)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 3, 100, 50), (1, 2, 2, 3, 100, 50)]
    assert hard_negatives(items.limit(0), items).count() == 0
    assert hard_negatives(items, items.limit(0)).count() == 0
