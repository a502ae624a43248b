"""Exact round trip of token shards, on texts made up for the test."""

import base64
import os

import numpy as np
import pytest

from stockcast.llm.training_shards import permuted, read_slots, stored_shards, training_shards, write_shards
from stockcast.session import new_store_root


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1000, 4097])
def test_permutation_is_one_to_one(n):
    out = permuted(np.arange(n), n, 7)
    assert sorted(out) == list(range(n))
    assert n < 1000 or (out != permuted(np.arange(n), n, 8)).mean() > 0.9


def test_shards_hold_every_text_in_full(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        pieces = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    texts = [None, "", " ", "é 日本 \n\n x", "word " * 5000, "z" * 50_000] + [f"made up text number {i} " * (i % 9) for i in range(120)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    shards = training_shards(spark.createDataFrame(rows, "doc_id long, text string, slot int"), length=16, shard_sequences=50)
    found, slots = {}, []
    for s in shards.collect():
        data = np.frombuffer(s.data, "<u2").reshape(s.n_sequences, 16)
        slots += range(s.first_slot, s.first_slot + s.n_sequences)
        assert s.first_slot == s.shard * 50 and s.stride == 32
        for ids, doc_id, part, n in zip(data, s.doc_ids, s.parts, s.lengths, strict=True):
            assert (ids[n:] == 50_256).all()
            found.setdefault(doc_id, {})[part] = b"".join(pieces[i] for i in ids[:n])
    assert sorted(slots) == list(range(len(slots)))
    assert {i: b"".join(p[k] for k in sorted(p)).decode() for i, p in found.items()} == {i: t for i, t, _ in rows if t}


def test_reading_on_from_a_slot(spark):
    rows = [(i, f"text {i}") for i in range(30)]
    shards = training_shards(spark.createDataFrame(rows, "doc_id long, text string"), length=8, shard_sequences=7)
    assert [r.slot for r in read_slots(shards, 5, 16).collect()] == list(range(5, 17))
    assert all(len(r.record) == 16 for r in read_slots(shards, 5, 16).collect())


def test_stored_shards_do_not_depend_on_the_input_splits(spark):
    # texts made up for the test; ids repeat, with equal and with other texts, and are missing
    rows = [(i % 40 or None, f"made up text {i % 90} " * (i % 7)) for i in range(400)] + [(7, "the same row again")] * 100
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stored = []
    for split in (docs.repartition(1), docs.repartition(7, "text"), docs.orderBy("text")):
        folder = new_store_root(spark, "shards")
        write_shards(split, folder, length=8, shard_sequences=64)
        shards = stored_shards(spark, folder)
        stored.append(sorted(map(tuple, shards.collect())))
        assert [r.slot for r in read_slots(shards, 60, 130).collect()] == list(range(60, 131))
    assert stored[0] == stored[1] == stored[2] and len(stored[0]) > 5


def test_no_documents(spark):
    assert training_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
