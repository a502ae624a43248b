"""Licence scan against regular expressions, on texts made up for the test."""

import random
import re

import pytest

from stockcast.llm.license_scan import NAMES, NOTICES, pairs_in_order, scan_licenses


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label)
        for phrase, label in NAMES
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({l for _, l in places})))


def test_names_match_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = "gnu general public license apache cc by mit the of é".split()
    texts = [None, "", "MIT", "cc-by, CC BY; cc\nby", "License", "GNU General Public License" * 2, "apache license " * 3000]
    texts += [rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(200)]
    rows = [(i % 150, t, "x", 1) for i, t in enumerate(texts)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string, row int")).collect()
    assert sorted(((r[0], *r[1:6]) for r in got), key=repr) == sorted(((i, *expected(t)) for i, t, *_ in rows), key=repr)


def test_notice_with_changed_words(spark):
    words = NOTICES[0][0].split()
    changed = " ".join([*words[:6], "really", *words[6:12], *words[13:]])
    rows = [(1, changed), (2, "of the software and of the license to use this"), (3, "made up text")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].labels == "mit" and got[1].base_labels == "" and got[1].score > 0.6
    assert got[2].labels == "" and got[3].labels == "" and got[3].score == 0


def test_repeated_and_shuffled_words_are_no_notice(spark):
    apache = NOTICES[1][0].split()
    mit = NOTICES[0][0].split()
    backwards = " ".join(" ".join(mit[i : i + 2]) for i in range(len(mit) - 2, -1, -1))  # all pairs, in the wrong order
    stutter = " ".join([*apache[:10], *apache[8:]])
    rows = [(1, "the license " * 7), (2, "the license " * 50_000), (3, backwards), (4, stutter), (5, "the license " * 9 + stutter)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].labels for i in range(1, 6)] == ["", "", "", "apache", "apache"]
    assert got[1].score < 0.5 and got[4].score == 1


@pytest.mark.parametrize("seed", range(30))
def test_pairs_in_order_equal_a_plain_search(seed):
    rng = random.Random(seed)
    matches = sorted({(rng.randrange(14), rng.randrange(8)) for _ in range(rng.randint(1, 25))})  # (text, phrase)
    drift, best = rng.randint(0, 3), {}
    for at, place in matches:
        before = [n for (a, p), n in best.items() if a < at and p < place and abs((at - place) - (a - p)) <= drift]
        best[at, place] = 1 + max(before, default=0)
    diagonals = {}
    for at, place in matches:
        diagonals.setdefault(at - place, [at - place]).append(place)
    assert pairs_in_order(list(diagonals.values()), drift) == max(best.values())


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
