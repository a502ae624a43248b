"""Near-duplicate components against a comparison of every pair, on rows made up for the test."""

import random
import re

from corpus_pipeline import without_near_duplicates
from stockcast.llm.components import connected_components
from stockcast.llm.jaccard_join import _maybe_wanted, similar_documents


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(5, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if find(j) == find(i) and rows[j][0] is not None]
        out.append((doc_id, len(sets[i]), min(ids) if ids else None))
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    passage = [word() for _ in range(30)]
    rows = []
    for base in range(12):
        words = [word() for _ in range(rng.choice([6, 12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.4:
                copy[len(copy) // 2 : len(copy) // 2] = passage
            rows.append((len(rows) * 7 % 101, rng.choice([" ", "\n", " \t"]).join(copy)))
    rows += [(500, None), (501, ""), (502, " \n"), (503, "One"), (504, "one"), (505, "one two"), (506, " "), (None, "one"),
             (507, "a b c d e"), (507, "a b c d e"), (507, "other words stand in this text"), (None, None),
             (508, "x" * 600_000 + " y"), (509, "X" * 600_000 + "\ny")]
    return rows


def test_components_match_a_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, class int, prefix string")
    got = [tuple(r) for r in similar_documents(docs).collect()]
    assert sorted(got, key=repr) == brute_force(rows)


def test_order_of_shingles_does_not_matter(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in similar_documents(docs, frequent_from=2, frequent_keys=3).collect()]
    assert sorted(got, key=repr) == brute_force(rows)


def test_long_index_lists_are_compared_in_place(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(90)]
    rows = []
    for i in range(60):  # copies with so many changes that some link and some don't
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = f"v{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy * (2 if i % 7 == 0 else 1))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for long_list in (2, 1000):
        got = [tuple(r) for r in similar_documents(docs, long_list=long_list).collect()]
        assert sorted(got, key=repr) == brute_force(rows)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, j) for j in range(200, 260)] + [(3, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(101, 161)} | {j: 7 for j in range(200, 260)}


def test_filter_before_the_shuffle_keeps_every_wanted_key(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("xxhash64(id) as key", "id")
    wanted = rows.where("id % 40 = 0").select("key")
    passed = {r.id for r in _maybe_wanted(rows, wanted, "key").collect()}
    assert {i for i in range(-20_000, 20_000) if i % 40 == 0} <= passed
    assert len(passed) < 6_000
    assert _maybe_wanted(rows, wanted.limit(0), "key").count() == 0


def test_one_text_of_each_group_stays_whatever_its_id(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, words("a")), (2, words("a") + " more"), (2, words("b")), (3, words("c")), (3, words("c") + " more"),
            (None, words("d")), (None, words("d") + " more"), (4, words("e")), (4, words("e")), (5, ""), (6, None)]
    got = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    texts = [r.text for r in got]
    assert sorted((t or "").split(" ")[0] for t in texts) == ["", "", "a0", "b0", "c0", "d0", "e0"]
    assert {(1, words("a")), (2, words("b")), (4, words("e")), (5, ""), (6, None)} <= {tuple(r) for r in got}
