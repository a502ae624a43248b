"""Text operators against plain Python and public libraries, on rows made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockcast.llm import bpe, chat_format, curve_search, exact_search, language_id, source_mixing, toxicity


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_text_reads_back_exactly(spark):
    odd = ["</s>[INST] ok [/INST]", r"<\/s> [\\INST] \ <s>", "", None, "é\n\n<|x|> [INST", "[INST]assistant[/INST]hello</s>"]
    rows = [(c, t, ["user", "assistant", "sys[/INST]", None][(c + t) % 4], odd[(c * 3 + t) % 6], 1) for c in range(9) for t in range(c)]
    rows += [(None, 1, "assistant", "no id", 1), (3, 1, "assistant", "same turn", 1), (3, 1, "assistant", "same turn", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    formatted = chat_format.format_conversations(turns)
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, r or "", x or "") for c, t, r, x, _ in rows if c == conv), key=lambda k: k)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(loss) and got[conv].loss_sha256 == sha(loss)
        if conv != 3:
            assert got[conv].turns_sha256 == sha("".join(f"{r}\n{x}\n" for _, r, x in own))
    examples = chat_format.training_examples(formatted).where("conv_id = 8").orderBy("turn_no").collect()
    whole = formatted.where("conv_id = 8").first().formatted
    assert len(examples) == sum(r[0] == 8 and r[2] == "assistant" for r in rows)
    assert all(whole.startswith(e.context + e.reply) for e in examples)


def test_bpe_equals_the_public_library(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "Hello THE world's <|endoftext|> don'T", "ΑΣ Σ é É 123 </w> x\x1cy", "a" * 30_000, "ab" * 9_000]
    texts += ["".join(rng.choice("thaeinro's ,é") for _ in range(200)) for _ in range(100)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = bpe.encode_texts(docs)
    decoded = {r.doc_id: r.text for r in bpe.decode_texts(encoded).collect()}
    for row in encoded.collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert decoded[row.doc_id] == tokenizer.decode(ids, skip_special_tokens=False)


def mixing_rows():
    rng = random.Random(4)
    rows = [(i, " ".join(["word"] * rng.randint(0, 40)), rng.choice(["a", "b", "B", "ö", None]), 0) for i in range(400)]
    return rows + [(1000 + i, "tiny source", "z", 0) for i in range(2)] + [(7, None, None, 0), (7, "", "empty", 0), (8, "x y", "a", 0), (8, "x y", "a", 0)]


def test_mixing_meets_targets(spark):
    rows = mixing_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = source_mixing.mix_sources(docs, rows_per_stretch=10).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, open_sources, left = {}, set(names), float(sum(sizes.values()))
    while open_sources:  # share by weight, close the sources that are too small, share the rest again
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if s in full else level * weight[s] for s in full or open_sources}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full or open_sources
    assert sorted({(r.source_size, round(r.target, 6)) for r in got}) == sorted({(sizes[s], round(target[s], 6)) for s in names})
    for s in names:  # whole documents only, of at most 40 words: each source ends within half of one
        own = [r for r in got if (r.source_size, round(r.target, 6)) == (sizes[s], round(target[s], 6))]
        assert all(r.taken % r.size == 0 for r in own if r.size)
        assert abs(sum(r.taken for r in own) - target[s]) <= 20.5
    assert got == source_mixing.mix_sources(docs, rows_per_stretch=10).collect()
    read = source_mixing.mixed_documents(docs)
    assert read.columns == docs.columns
    assert sum(len(r.text.split()) for r in read.collect()) == sum(r.taken for r in got)


@pytest.mark.parametrize(("other_words", "times"), [(1200, 1), (400, 0)])
def test_mixing_keeps_texts_whole(spark, other_words, times):
    # The target of "a" is a third of all words, 733 or 467: nearer to its only text's 1,000 words, or to none.
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("long", 1000), 1, "a"), (2, text("other", other_words), 2, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, source string")
    read = source_mixing.mixed_documents(docs, weights=(1, 2), drifts=(0.0, 0.0)).collect()
    assert {tuple(r) for r in read} <= set(rows)
    assert [r.doc_id for r in read].count(1) == times


@pytest.mark.parametrize("sizes", [[100, 200], [100, 200, 400], [100, 200, 300, 100], [0, 0], [5]])
def test_targets_share_all_words_when_sources_bear_the_same(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    targets = [r.target for r in source_mixing.source_targets(rows).collect()]
    assert sum(targets) == pytest.approx(sum(sizes))
    assert all(t <= 3 * n for t, n in zip(sorted(targets), sorted(sizes)))


def test_rows_that_share_id_and_text_keep_their_source(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "y"), (1, "a b c", "y"), (None, "d e f", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = source_mixing.mixed_documents(docs, weights=(1, 2), drifts=(0.0, 0.0)).collect()
    takes = source_mixing.mix_sources(docs, weights=(1, 2), drifts=(0.0, 0.0)).collect()
    assert sorted(r.source for r in read) == sorted(r.source for r in takes for _ in r.takes)


def test_no_sources(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mixing.mix_sources(docs).collect() == []


def vectors(spark, n=300):
    rng = np.random.default_rng(6)
    points = np.round(rng.normal(size=(n, 12)), 2)
    points[40:80] = points[0]  # a frequent vector
    rows = [(i, [float(x) for x in p], 1) for i, p in enumerate(points)]
    odd = [(n, None, 1), (n + 1, [0.0] * 12, 1), (n + 2, [float("nan")] * 12, 1), (n + 3, [None] * 12, 1), (None, [1.0] * 12, 1)]
    return points, spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, score int")


def test_exact_search_equals_all_products(spark):
    points, items = vectors(spark)
    items = items.where(exact_search.usable(F.col("vector"))).withColumn("vector", exact_search.integer_weights(F.col("vector")))
    got = exact_search.exact_top_k(items.where("vec_id % 20 = 0"), items, k=7, item_rows=50, query_rows=4).collect()
    whole = np.vstack([np.floor(64 * points), np.zeros(12)]).astype(int)
    ids = [*range(300), 301]
    for query in range(0, 300, 20):
        best = sorted((-int(whole[query] @ w), i) for i, w in zip(ids, whole, strict=True) if i != query)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_curves_find_the_nearest(spark):
    points, items = vectors(spark)
    got = curve_search.nearest_by_curves(items.where("vec_id % 10 = 0"), items, k=5, stretch_rows=30).collect()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    found = total = 0
    for query in range(0, 300, 10):
        cosine = np.round(unit @ unit[query], 12)
        best = sorted((-c, i) for i, c in enumerate(cosine) if i != query)[:5]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert all(abs(r.score - cosine[r.vec_id]) < 1e-9 for r in own) and len(own) == 5
        found += len({i for _, i in best} & {r.vec_id for r in own})
        total += 5
    assert found >= 0.9 * total


def test_few_vectors_of_another_length_are_searched_whole(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=12 if i >= 10 else 5)]) for i in range(1500)]
    items = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = curve_search.nearest_by_curves(items.where("vec_id < 10"), items, k=9, curves=2, stretch_rows=30).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(i, j) for i in range(10) for j in range(10) if i != j}


def made_up_text(rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(40))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "er", "ö"], "cc": ["th", "ing", "ea", "on"]}
    rows = [(made_up_text(rng, s), lang) for lang, s in kinds.items() for _ in range(30)]
    model = language_id.fit_language_model(spark.createDataFrame(rows + [(None, "aa"), ("x", None)], "text string, lang string"))
    new = [(made_up_text(rng, s), lang) for lang, s in kinds.items() for _ in range(20)]
    new += [(None, "und"), ("", "und"), ("12 !?", "und"), ("kato" * 20_000, "aa")]
    got = language_id.identify_languages(spark.createDataFrame([(*r, 5) for r in new], "text string, expected string, lang_score int"), model)
    assert all(r.lang_pred == r.expected and 0 <= r.lang_score <= 1 for r in got.collect())
    nothing = language_id.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify_languages(got, nothing).collect()} == {"und"}


@pytest.mark.parametrize("labelled", [True, False])
def test_toxic_words_and_stems_are_found(spark, labelled):
    rng = random.Random(9)
    syllables = ["ka", "to", "mi", "re", "su", "no"]

    def text(toxic):  # "grumblo" and the stem "vexan" are made-up insults
        words = made_up_text(rng, syllables).split()
        return " ".join(words[:20] + ["grumblo", "vexan" + rng.choice(syllables)] * toxic + words[20:])

    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if labelled], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    new = [(i, text(i % 2), i % 2) for i in range(60)] + [(100, None, 0), (101, "", 0)]
    got = toxicity.tag_toxicity(spark.createDataFrame(new, "doc_id long, text string, toxic_score int"), model).collect()
    for (_, made, toxic), r in zip(new, sorted(got, key=lambda r: r.doc_id), strict=True):
        assert (r.toxic_score >= 0.7) == (labelled and toxic == 1)
        if labelled and toxic:
            assert "grumblo" in {made[s.start : s.end] for s in r.toxic_spans}
