"""Token sequences written in training order, as shards of fixed-stride records.

Every sequence has a number from 0 to n - 1, its rank by document id, text and
part, so a rerun gives the same numbers however Spark splits the input.  A keyed Feistel network permutes
the numbers without any table: a result outside the range goes through the
network again until it falls inside, which keeps the mapping one-to-one.  The
permuted number is the sequence's slot in the training order.  A trainer reads
slots one after another, and after a stop goes on at any slot: its shard and
its offset there follow from the number alone.  Shards are stored in ranges of
slots, so reading on opens only the files from that slot onwards.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.functions.scan import in_ranges
from stockcast.llm.storage import saved
from stockcast.llm.word_hashing import mix

# How this vocabulary's makers split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROUNDS = 6
SHARD = "shard long, first_slot long, n_sequences long, stride long, data binary, doc_ids array<long>, parts array<int>, lengths array<int>"

_loaded: dict[str, tiktoken.Encoding] = {}


def load_ranks(name: str) -> tiktoken.Encoding:
    """The rank file that was shipped to this executor, read once by each Python worker."""
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        _loaded[name] = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _loaded[name]


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed one-to-one mapping of 0 .. n - 1 onto itself."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    salts = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for salt in salts:
            left, right = right, left ^ (mix(right + salt) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _sequences(docs: DataFrame, name: str, length: int) -> DataFrame:
    """Each text's tokens in pieces of ``length``, with ``range`` and ``index``, their place by document id, text and part.

    Copies of a row are alike, so any order among them gives the same shards;
    a number of their own lets many copies spread over several ranges.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, index = load_ranks(name), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, parts, tokens = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = np.array(encoding.encode_ordinary(text.as_py() or ""), dtype="<u2")
                for part, at in enumerate(range(0, len(found), length)):
                    ids.append(doc_id), parts.append(part), tokens.append(found[at : at + length].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(tokens, pa.binary()),
                    pa.array(np.full(len(ids), task, dtype=np.int32)), pa.array(np.arange(index, index + len(ids))),
                ],
                ["doc_id", "part", "tokens", "range", "index"],
            )
            index += len(ids)

    text = F.col("text").cast("string")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
        F.monotonically_increasing_id().alias("copy"), text.alias("text"),
    )
    order = ["doc_id", "text_key", "copy"]
    ranged = in_ranges(texts, [F.col(c) for c in order], "range").sortWithinPartitions(*order)
    return ranged.select("doc_id", "text").mapInArrow(cut, "doc_id long, part int, tokens binary, range int, index long")


def training_shards(
    docs: DataFrame,
    ranks: str | None = None,
    length: int = 512,
    shard_sequences: int = 1024,
    key: int = 2024,
    padding: int = 50_256,
) -> DataFrame:
    """All texts of ``docs (doc_id, text)`` as shards in training order.

    ``ranks`` is a byte-level rank file of at most 65,535 tokens (default:
    ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``).  Returns one row per
    shard: ``shard``; ``first_slot``; ``n_sequences``, ``shard_sequences`` in
    all but the last; ``stride``, the bytes of a record; ``data``, the records:
    ``length`` little-endian 16-bit ids each, filled up with ``padding``; and
    in the order of records ``doc_ids``, ``parts`` (which piece of the text)
    and ``lengths`` (tokens before the padding).

    NULL and empty texts have no sequences.  Rows that repeat are all written.
    The order depends on the rows and on ``key`` alone.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs.sparkSession.sparkContext.addFile(path)
    sequences = saved(_sequences(docs, os.path.basename(path), length), "token-sequences")
    ranges = sequences.groupBy("range").agg(F.count("*").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(ranges.select("range", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "sequence-offsets")
    total = offsets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, key))

    def write(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("slot")
        data = np.full((len(table), length), padding, dtype="<u2")
        lengths = []
        for row, tokens in enumerate(table["tokens"]):
            ids = np.frombuffer(tokens.as_buffer(), dtype="<u2")
            data[row, : len(ids)] = ids
            lengths.append(len(ids))
        return pa.table({
            "shard": [group[0].as_py()], "first_slot": [table["slot"][0].as_py()], "n_sequences": [len(table)],
            "stride": [2 * length], "data": [data.tobytes()], "doc_ids": [table["doc_id"].to_pylist()],
            "parts": pa.array([table["part"].to_pylist()], pa.list_(pa.int32())), "lengths": pa.array([lengths], pa.list_(pa.int32())),
        })

    placed = (
        sequences.join(F.broadcast(offsets.drop("n")), "range")  # one row for each range
        .select("doc_id", "part", "tokens", slot(F.col("offset") + F.col("index")).alias("slot"))
        .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    )
    return placed.repartitionByRange("shard").groupBy("shard").applyInArrow(write, SHARD)


def write_shards(docs: DataFrame, folder: str, **options) -> None:
    """Store the shards of ``docs`` in a new ``folder``, in files of neighbouring slots; see :func:`training_shards`."""
    training_shards(docs, **options).write.parquet(folder)


def stored_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards that :func:`write_shards` stored."""
    return spark.read.schema(SHARD).parquet(folder)


def read_slots(shards: DataFrame, first: int, last: int) -> DataFrame:
    """``(slot, record)`` of the slots from ``first`` to ``last``, without reading the data of other shards.

    Conditions on ``first_slot`` alone let the scan of stored shards skip files.
    """
    size = shards.agg(F.max("n_sequences")).first()[0] or 0
    inside = shards.where(F.col("first_slot").between(first - size + 1, last))
    place = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_sequences") - 1))
    return (
        inside.select("first_slot", "stride", "data", place.alias("i"))
        .select((F.col("first_slot") + F.col("i")).alias("slot"), F.substring("data", F.col("i") * F.col("stride") + 1, F.col("stride")).alias("record"))
        .where(F.col("slot").between(first, last))
        .orderBy("slot")
    )
