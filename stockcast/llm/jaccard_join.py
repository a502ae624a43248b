"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard
similarity of at least 80 percent.  Every such pair shares a shingle among the
first ``n - ceil(0.8 n) + 1`` of each set under any common order of shingles;
this prefix is what gets indexed.

1. Count shingles over all documents; order each set rarest first, so that
   boilerplate shared by many documents stays out of the prefixes.
2. Collapse documents with the same prefix and set size into one group and
   index groups by prefix shingle.
3. Join each group with its neighbours in every index list, expand to members
   and verify them exactly; connect what links.
4. For index lists that still hold several components, verify the pairs
   across components, first one for each document, then what is still apart.  Pairs inside a component can't change the result, so a
   large group of near copies costs about its size, not its square, and no
   link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.components import connected_components
from stockcast.llm.storage import saved
from stockcast.llm.word_hashing import distinct, mix, shingle_set

_FLUSH = 1 << 21

# Cells of the filter that goes to every task: 16 for each wanted key, at most 128 MB in all.
_CELLS_PER_KEY = 16
_MOST_CELLS = 1 << 30


def _bucket_bits(df: DataFrame) -> int:
    """Buckets for packed values: at least four for each shuffle partition, so they grow with the input."""
    return max(4, int(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in lists.chunks]).to_numpy()


def _long(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _shingle_counts(texts: DataFrame, width: int, bits: int, at_least: int) -> DataFrame:
    """``(key, df)``: shingle keys found in at least so many documents.

    Keys travel as arrays, one row for each bucket and block of texts, with
    repeats inside a block already summed.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held) >> np.uint64(32 - bits))
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            counts = np.diff(np.append(first, len(keys)))
            keys = keys[first]
            buckets = (keys >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
            ends = np.append(cuts, len(keys))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(buckets[cuts].astype(np.int32)),
                    _lists((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), ends, pa.int32()),
                    _lists(counts.astype(np.int32), ends, pa.int32()),
                ],
                ["bucket", "keys", "counts"],
            )

        for batch in batches:
            for text in batch.column(0):
                found = shingle_set(text.as_py(), width)
                if len(found):
                    held.append(found)
                    size += len(found)
                if size >= _FLUSH:
                    yield block()
                    held, size = [], 0
        if size:
            yield block()

    def count(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = _flat(table["keys"]).view(np.uint32), _flat(table["counts"])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        totals = np.add.reduceat(counts.astype(np.int64), first)
        kept = totals >= at_least
        full = (np.int64(key[0].as_py()) << np.int64(32)) | keys[first][kept].astype(np.int64)
        return pa.table({"key": full, "df": totals[kept]})

    packed = texts.select("text").mapInArrow(pack, "bucket int, keys array<int>, counts array<int>")
    return packed.groupBy("bucket").applyInArrow(count, "key long, df long")


def _bitmap(shingles: np.ndarray) -> bytes:
    """Parity of the set's size in each of 2^k >= n hash cells, at least 64.

    Two bitmaps differ in at most as many bits as the sets differ in elements.
    """
    cells = 1 << max(6, int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound on the number of elements in exactly one of two sets."""
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    n, m = 8 * len(a), 8 * len(b)
    while n > m:
        n //= 2
        x = (x >> n) ^ (x & ((1 << n) - 1))
    while m > n:
        m //= 2
        y = (y >> m) ^ (y & ((1 << m) - 1))
    return (x ^ y).bit_count()


_PROFILE = (
    "doc_id long, text_key long, n_shingles long, class long, prefix_group long, bitmap binary, prefix array<long>"
)


def _profiles(texts: DataFrame, frequent: tuple[np.ndarray, np.ndarray], width: int, percent: int, bits: int) -> DataFrame:
    """One row per document: size, content class, prefix group, parity bitmap and prefix shingles.

    The class is a hash of the whole set: copies share it.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, dfs = known.value
        for batch in batches:
            sizes, classes, groups, bitmaps, prefixes = [], [], [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), width)
                n = len(s)
                sizes.append(n)
                if not n:
                    classes.append(None), groups.append(None), bitmaps.append(None), prefixes.append([])
                    continue
                short = (s >> np.uint64(32 - bits)).view(np.int64)
                at = np.minimum(np.searchsorted(keys, short), max(len(keys) - 1, 0))
                df = np.where(keys[at] == short, dfs[at], 0) if len(keys) else np.zeros(n, np.int64)
                prefix = s[np.argsort(df, kind="stable")[: n - -(-percent * n // 100) + 1]]
                salt = np.uint64(n) * np.uint64(0x9E3779B97F4A7C15)
                classes.append(int(_long(mix(np.array([mix(s).sum() + salt])))[0]))
                groups.append(int(_long(mix(np.array([mix(prefix).sum() + salt + np.uint64(1)])))[0]))
                bitmaps.append(_bitmap(s))
                prefixes.append(_long(prefix))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.int64()), pa.array(groups, pa.int64()), pa.array(bitmaps, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "class", "prefix_group", "bitmap", "prefix"],
            )

    return texts.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(profile, _PROFILE)


def _index(profiles: DataFrame, bits: int) -> DataFrame:
    """``(token, grp, n, before, n_before)``: the index lists that hold two groups or more.

    Lists are ordered by set size; ``before`` is the group just before in the list.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            lengths = np.diff(lists.offsets.to_numpy())
            tokens = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(tokens):
                continue
            groups = np.repeat(batch.column("prefix_group").fill_null(0).to_numpy(zero_copy_only=False), lengths)
            sizes = np.repeat(batch.column("n_shingles").to_numpy(zero_copy_only=False), lengths)
            order = np.lexsort((groups, tokens))
            tokens, groups, sizes = tokens[order], groups[order], sizes[order]
            once = np.append(True, (tokens[1:] != tokens[:-1]) | (groups[1:] != groups[:-1]))
            tokens, groups, sizes = tokens[once], groups[once], sizes[once]
            buckets = (tokens >> np.uint64(64 - bits)).astype(np.int32)
            cuts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
            ends = np.append(cuts, len(tokens))
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets[cuts])] + [_lists(x, ends, pa.int64()) for x in (tokens.view(np.int64), groups, sizes)],
                ["bucket", "tokens", "groups", "sizes"],
            )

    def shared(table: pa.Table) -> pa.Table:
        tokens, groups, sizes = (_flat(table[c]) for c in ("tokens", "groups", "sizes"))
        order = np.lexsort((groups, sizes, tokens))
        tokens, groups, sizes = tokens[order], groups[order], sizes[order]
        once = np.append(True, (tokens[1:] != tokens[:-1]) | (groups[1:] != groups[:-1]))
        tokens, groups, sizes = tokens[once], groups[once], sizes[once]
        follows = np.append(False, tokens[1:] == tokens[:-1])
        keep = follows | np.append(follows[1:], False)
        before, n_before = np.roll(groups, 1), np.roll(sizes, 1)
        first = ~follows[keep]
        return pa.table({
            "token": tokens[keep], "grp": groups[keep], "n": sizes[keep],
            "before": pa.array(before[keep], mask=first), "n_before": pa.array(n_before[keep], mask=first),
        })

    packed = profiles.select("prefix", "prefix_group", "n_shingles").mapInArrow(
        pack, "bucket int, tokens array<long>, groups array<long>, sizes array<long>"
    )
    return packed.groupBy("bucket").applyInArrow(shared, "token long, grp long, n long, before long, n_before long")


def _side(table: DataFrame, name: str) -> DataFrame:
    """``class`` as ``name`` and every other column with ``_name`` added."""
    return table.select(F.col("class").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in table.columns if c != "class"))


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes that their bitmaps don't rule out."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                (100 + percent) * _least_difference(x.as_py(), y.as_py()) <= (100 - percent) * (n.as_py() + m.as_py())
                for x, y, n, m in zip(*(batch.column(c) for c in ("bitmap_a", "bitmap_b", "n_a", "n_b")), strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sketches = classes.select("class", "n", "bitmap")
    return pairs.join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b").mapInArrow(close, "a long, b long")


def _verified(likely: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets reach the similarity, read again from their texts and compared in full."""

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    likely = saved(likely, "likely-pairs")
    ends = likely.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    wanted = saved(classes.join(ends, "class", "left_semi").select("class", "text_key", F.col("doc_id").alias("_id")), "likely-classes")
    sets = saved(_sets(texts, wanted, width).select("class", F.col("shingles").alias("set")), "shingle-sets")
    return likely.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").mapInArrow(same, "a long, b long")


def _sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(class, shingles)`` of the wanted classes, read again from one text of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_long(shingle_set(t.as_py(), width)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), pa.array(found, pa.list_(pa.int64()))], ["class", "shingles"]
            )

    keyed = _maybe_wanted(texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), wanted, "text_key")
    one = keyed.join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("_id")))
    return one.select("class", "text").dropDuplicates(["class"]).mapInArrow(read, "class long, shingles array<long>")


def _maybe_wanted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may be among those of ``wanted``: all that are, and few others.

    A bitmap of hashed keys drops most other rows before they are shuffled.
    Its size has a fixed limit; with very many keys it lets more rows pass.
    """
    cells = min(_MOST_CELLS, _CELLS_PER_KEY * max(1, wanted.count()))
    cell = F.pmod(F.col(key), F.lit(cells)) + 1
    bitmaps = wanted.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )
    place = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(
        F.broadcast(bitmaps),
        (F.bitmap_bucket_number(cell) == F.col("part")) & (F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1),
        "left_semi",
    )


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links."""
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))


def _across(index: DataFrame, classes: DataFrame, roots: DataFrame, percent: int, long_list: int) -> DataFrame:
    """Likely pairs of classes in one index list that lie in different components and have compatible sizes.

    Short lists are joined with themselves.  A list of more than ``long_list``
    classes is compared inside its task, which returns only likely pairs.
    """
    members = classes.join(roots, classes["class"] == roots["node"], "left").select(
        "class", "n", "prefix_group", F.coalesce("root", "class").alias("comp")
    )
    lists = index.select("token", F.col("grp").alias("prefix_group")).join(members, "prefix_group")
    inside = members.select(F.col("prefix_group").alias("token"), "class", "n", "comp")
    items = lists.select("token", "class", "n", "comp").union(inside)
    kinds = items.groupBy("token").agg(F.count("*").alias("k"), F.min("comp").alias("low"), F.max("comp").alias("high"))
    mixed = saved(items.join(kinds.where("low <> high").select("token", "k"), "token"), "mixed-lists")

    short = mixed.where(F.col("k") <= long_list).drop("k")
    others = short.toDF("token", *(f"{c}2" for c in short.columns[1:]))
    pairs = (
        short.join(others, "token")
        .where(f"class < class2 and comp <> comp2 and 100 * least(n, n2) >= {percent} * greatest(n, n2)")
        .select(F.col("class").alias("a"), F.col("class2").alias("b"))
        .distinct()
    )

    long = mixed.where(F.col("k") > long_list).drop("k")
    tokens = long.groupBy("class").agg(F.collect_list("token").alias("tokens"))
    listed = (
        long.join(tokens, "class").join(classes.select("class", "bitmap"), "class")
        .select("token", "class", "n", "comp", "bitmap", F.filter("tokens", lambda t: t < F.col("token")).alias("earlier"))
    )
    found = listed.groupBy("token").applyInArrow(lambda table: _compare_list(table, percent), "a long, b long")
    return _likely(pairs, classes, percent).union(found)


def _compare_list(table: pa.Table, percent: int, tile: int = 256) -> pa.Table:
    """Likely pairs of one list that no earlier list has as well, compared tile by tile."""
    classes, sizes, comps = (table[c].to_numpy() for c in ("class", "n", "comp"))
    earlier = table["earlier"].combine_chunks()
    kinds, kind = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
    met = np.zeros((len(classes), max(1, len(kinds))), dtype=np.float32)
    met[np.repeat(np.arange(len(classes)), earlier.value_lengths().to_numpy()), kind] = 1
    bitmaps = [np.frombuffer(b.as_buffer(), np.uint64) for b in table["bitmap"].combine_chunks()]
    words = np.array([len(b) for b in bitmaps])
    out = [np.empty((2, 0), np.int64)]
    for width in np.unique(words):  # compatible sets have bitmaps of one size, or one twice the other
        rows = np.flatnonzero((words == width) | (words == 2 * width))
        bits = np.stack([bitmaps[r] if words[r] == width else _halved(bitmaps[r]) for r in rows])
        for i in range(0, len(rows), tile):
            for j in range(i, len(rows), tile):
                x, y = rows[i : i + tile, None], rows[None, j : j + tile]
                apart = np.zeros((x.size, y.size), dtype=np.int64)
                for word in range(width):
                    apart += np.bitwise_count(bits[i : i + tile, word, None] ^ bits[None, j : j + tile, word])
                near = (100 + percent) * apart <= (100 - percent) * (sizes[x] + sizes[y])
                near &= (comps[x] != comps[y]) & ((words[x] == width) | (words[y] == width))
                near &= (met[rows[i : i + tile]] @ met[rows[j : j + tile]].T == 0) & ((i != j) | (x < y))
                a, b = np.nonzero(near)
                out.append(np.stack([classes[rows[i + a]], classes[rows[j + b]]]))
    a, b = np.concatenate(out, axis=1)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _halved(bitmap: np.ndarray) -> np.ndarray:
    half = len(bitmap) // 2
    return bitmap[:half] ^ bitmap[half:]


def similar_documents(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``; see :func:`similar_texts`."""
    return similar_texts(docs, **options).select("doc_id", "n_shingles", "component_id")


def similar_texts(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    frequent_from: int = 4,
    frequent_keys: int = 1_000_000,
    long_list: int = 64,
) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, is_first)`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words (NULL and empty ones too) have no shingles and link with
    nothing; shorter texts than ``width`` words count as one shingle.  Rows
    that repeat, or share a ``doc_id``, are joined like any others; a NULL
    ``doc_id`` never names a component unless nothing else can.  Other columns
    of ``docs`` are not read.

    ``text_key`` is the ``xxhash64`` of the text.  ``is_first`` holds for one
    ``(doc_id, text_key)`` of each component, the smallest with NULL ids last,
    and for every text without words.

    ``frequent_keys`` bounds the table of most frequent shingles that reaches
    every task (16 bytes each).  It only orders the shingles: any order finds
    all links, a better one finds them with fewer comparisons.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bits = _bucket_bits(docs)
    top = _shingle_counts(texts, width, bits, frequent_from).orderBy(F.desc("df"), "key").limit(frequent_keys).toArrow()
    keys, dfs = top["key"].to_numpy(), top["df"].to_numpy()
    order = np.argsort(keys)
    profiles = saved(_profiles(texts, (keys[order], dfs[order]), width, percent, bits), "shingle-profiles")
    index = saved(_index(profiles, bits), "prefix-index")

    classes = saved(
        profiles.where("n_shingles > 0").groupBy("class").agg(
            F.min(F.struct("text_key", "doc_id")).alias("one"), F.first("n_shingles").alias("n"),
            F.first("prefix_group").alias("prefix_group"), F.first("bitmap").alias("bitmap"),
        ).select("class", "one.*", "n", "prefix_group", "bitmap"),
        "shingle-classes",
    )
    groups = classes.groupBy("prefix_group").agg(F.min("class").alias("head"), F.count("*").alias("members"))
    heads = groups.select("prefix_group", "head")
    near = index.where(f"before is not null and 100 * n_before >= {percent} * n").select("grp", "before").distinct()
    between = near.join(heads.toDF("grp", "a"), "grp").join(heads.toDF("before", "b"), "before").select("a", "b")
    within = classes.join(groups.where("members > 1"), "prefix_group").where("class <> head").select(
        F.col("class").alias("a"), F.col("head").alias("b")
    )
    near_pairs = _likely(between.union(within), classes, percent)
    roots = connected_components(_verified(near_pairs, classes, texts, width, percent))
    across = saved(_across(index, classes, roots, percent, long_list).distinct(), "pairs-across")
    # One partner for each class connects most of what links; the other pairs matter only where it didn't.
    first = across.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    roots = _joined(roots, _verified(first, classes, texts, width, percent))
    ends = roots.select("node", "root")
    left = (
        across.join(ends.toDF("a", "root_a"), "a", "left").join(ends.toDF("b", "root_b"), "b", "left")
        .where("coalesce(root_a, a) <> coalesce(root_b, b)").select("a", "b").exceptAll(first)
    )
    roots = _joined(roots, _verified(left, classes, texts, width, percent))

    labelled = profiles.select("doc_id", "text_key", "n_shingles", "class").join(
        roots.select(F.col("node").alias("class"), "root"), "class", "left"
    ).select("doc_id", "text_key", "n_shingles", F.coalesce("root", "class").alias("comp"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    least = labelled.where("comp is not null").groupBy("comp").agg(F.min(row).alias("least"))
    alone = F.col("comp").isNull()
    return labelled.join(least, "comp", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        (alone | row.eqNullSafe(F.col("least"))).alias("is_first"),
    )
