"""Aligning the tokens that two tokenizers cut from the same text.

Both tokenizers' tokens end at growing byte offsets, so aligning them is a
merge of two sorted lists.  A text's merge is divided into pieces of equal
work: the point where a piece begins is found by binary search along a diagonal
of the merge grid, without merging what comes before.  Pieces are rows that
Spark deals out; each reports the overlaps it meets, and the groups of tokens
that span a border are stitched together from the pieces on both sides.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.bpe import byte_characters
from stockcast.llm.storage import saved

# No token of either vocabulary spans a space between two words, so long texts are encoded in stretches.
_SPLIT = regex.compile(r"(?<=[\p{L}\p{N}.,])(?= \p{L})")
_STRETCH = 1 << 16
# How the byte-level vocabulary splits a text into words, and characters that libraries of any age classify alike.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEWER = regex.compile("[^\u0000-\u024F]")
# Both vocabularies have fewer than 2 ** 16 ids.
_ID = np.dtype("<u2")
_NO_TOKENS = np.empty(0, _ID)

_PIECE = "row long, doc_id long, piece int, pieces int, block long, a binary, b binary, a_own int, b_own int, a_start long, b_start long"
_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class TokenBytes:
    """What each token id of a vocabulary stands for, in bytes."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.length = np.array([len(p) for p in pieces])
        self.offset = np.cumsum(self.length) - self.length
        self.blob = np.frombuffer(b"".join(pieces), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        lengths = self.length[ids]
        shift = self.offset[ids] - (np.cumsum(lengths) - lengths)
        return self.blob[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)].tobytes()


class TokenizerPair:
    """The byte-level tokenizer A and the sentence-piece tokenizer B, as plain text encoders."""

    def __init__(self, a_file: str, b_file: str) -> None:
        self.a = tokenizers.Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        byte = {c: i for i, c in enumerate(byte_characters())}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size(with_added_tokens=True))]
        self.a_bytes = TokenBytes([bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names])
        b = self.b
        # The same vocabulary in a library that is several times faster, but knows newer letters.
        ranks = {bytes(byte[c] for c in t): i for t, i in self.a.get_vocab(with_added_tokens=False).items() if all(c in byte for c in t)}
        self.fast_a = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b_bytes = TokenBytes(
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.vocab_size())]
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B for a space and ``text``; none if either doesn't give back just these bytes."""
        if not text:
            return _NO_TOKENS, _NO_TOKENS
        cuts = [0]
        if len(text) > _STRETCH:
            for m in _SPLIT.finditer(text):
                if m.start() - cuts[-1] >= _STRETCH:
                    cuts.append(m.start())
        a, b = [], []
        for start, end in zip(cuts, [*cuts[1:], len(text)], strict=True):
            # B puts the space before a stretch itself.
            stretch = text[start + (start > 0) : end]
            spaced = " " + stretch
            ids = self.a.encode(spaced, add_special_tokens=False).ids if _NEWER.search(stretch) else self.fast_a.encode_ordinary(spaced)
            a.append(np.array(ids, _ID))
            b.append(np.array(self.b.encode(stretch), _ID))
        a, b = np.concatenate(a), np.concatenate(b)
        whole = (" " + text).encode()
        same = self.a_bytes.joined(a) == whole and self.b_bytes.joined(b) == whole
        return (a, b) if same else (_NO_TOKENS, _NO_TOKENS)


_loaded: dict[tuple[str, str], TokenizerPair] = {}


def _load(names: tuple[str, str]) -> TokenizerPair:
    """The tokenizers whose files were shipped to this executor, read once by each Python worker."""
    if names not in _loaded:
        _loaded[names] = TokenizerPair(*map(SparkFiles.get, names))
    return _loaded[names]


def merge_borders(a_ends: np.ndarray, b_ends: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of A and of B lie before each piece's border, for pieces of ``work`` ends.

    All diagonals are searched at once.  Equal ends stay in one piece.
    """
    total = len(a_ends) + len(b_ends)
    diagonal = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(0, diagonal - len(b_ends)), np.minimum(diagonal, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # Does A's end at the middle come before the last end that B would give?
        before = a_ends[np.minimum(middle, len(a_ends) - 1)] <= b_ends[np.maximum(diagonal - middle - 1, 0)]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    from_b = diagonal - low
    split = (low > 0) & (from_b < len(b_ends))
    split &= a_ends[np.maximum(low - 1, 0)] == b_ends[np.minimum(from_b, len(b_ends) - 1)]
    return low, from_b + split


class Piece:
    """A stretch of a text's merge: the ends it owns and one more token of each side, which may reach into it."""

    def __init__(self, row: dict, tokens: TokenizerPair) -> None:
        self.a, self.b = np.frombuffer(row["a"], _ID), np.frombuffer(row["b"], _ID)
        a_ends = row["a_start"] + np.cumsum(tokens.a_bytes.length[self.a])
        b_ends = row["b_start"] + np.cumsum(tokens.b_bytes.length[self.b])
        self.a_ends, self.b_ends = a_ends[: row["a_own"]], b_ends[: row["b_own"]]

    def links(self) -> np.ndarray:
        """Every overlap of an A and a B token that ends here, as ``a id * 2 ** 16 + b id``."""
        ends = np.union1d(self.a_ends, self.b_ends)
        a, b = self.a[np.searchsorted(self.a_ends, ends)], self.b[np.searchsorted(self.b_ends, ends)]
        return a.astype(np.int64) << 16 | b

    def groups(self) -> tuple[int, list[bytes]]:
        """The number of groups that close here, and their text in parts for ``stitched``."""
        shared = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, self.a_ends), np.searchsorted(shared, self.b_ends)
        a, b = self.a[: len(a_group)], self.b[: len(b_group)]
        count = len(shared)
        part = lambda ids, group, which: _listed(ids[group == which], b",")
        if not count:
            return 0, [part(a, a_group, 0), part(b, b_group, 0)]
        inner_a, inner_b = (a_group > 0) & (a_group < count), (b_group > 0) & (b_group < count)
        return count, [
            part(a, a_group, 0), part(b, b_group, 0),
            _written(a[inner_a], a_group[inner_a], b[inner_b], b_group[inner_b]),
            part(a, a_group, count), part(b, b_group, count),
        ]


_DIGITS = np.array([list(str(i).encode().rjust(5, b"\0")) for i in range(1 << 16)], np.uint8)


def _listed(ids: np.ndarray, separators: bytes | np.ndarray) -> bytes:
    """Decimal ids, each followed by its separator, without the last one."""
    text = np.empty((len(ids), 6), np.uint8)
    text[:, :5] = _DIGITS[ids]
    text[:, 5] = separators[0] if isinstance(separators, bytes) else separators
    return text[text != 0].tobytes()[:-1]


def _written(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> bytes:
    """Whole groups as ``a1,a2|b1;a3|b2,b3``."""
    side = np.concatenate([a_group * 2, b_group * 2 + 1])
    order = np.argsort(side, kind="stable")
    side = side[order]
    last = np.append(side[1:] != side[:-1], True)
    separators = np.where(last, np.where(side % 2 == 0, ord("|"), ord(";")), ord(",")).astype(np.uint8)
    return _listed(np.concatenate([a, b])[order], separators)


def stitched(pieces: list[list[bytes]]) -> str:
    """SHA-256 of a text's groups from the parts of its pieces, in order."""
    digest, started = hashlib.sha256(), False
    open_a, open_b = [], []
    for part in pieces:
        open_a.append(part[0])
        open_b.append(part[1])
        if len(part) == 2:
            continue
        group = b",".join(filter(None, open_a)) + b"|" + b",".join(filter(None, open_b))
        digest.update(b";" + group if started else group)
        if part[2]:
            digest.update(b";" + part[2])
        open_a, open_b, started = [part[3]], [part[4]], True
    return digest.hexdigest() if started else ""


def _cut(text: str, tokens: TokenizerPair, work: int) -> list[dict]:
    """A text's tokens as rows of equal work for ``Piece``; a text without tokens is one empty row."""
    a, b = tokens.encode(text)
    if not len(a):
        return [{"piece": 0, "pieces": 1, "a": b"", "b": b"", "a_own": 0, "b_own": 0, "a_start": 0, "b_start": 0}]
    a_ends, b_ends = np.cumsum(tokens.a_bytes.length[a]), np.cumsum(tokens.b_bytes.length[b])
    in_a, in_b = merge_borders(a_ends, b_ends, work)
    return [
        {
            "piece": k, "pieces": len(in_a) - 1, "a": a[i : i_end + 1].tobytes(), "b": b[j : j_end + 1].tobytes(), "a_own": i_end - i, "b_own": j_end - j,
            "a_start": a_ends[i - 1] if i else 0, "b_start": b_ends[j - 1] if j else 0,
        }
        for k, (i, i_end, j, j_end) in enumerate(zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:], strict=True))
    ]


def _table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.table({f.name: pa.array([r[f.name] for r in rows], f.type) for f in schema}, schema)


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None, work: int = 1 << 16, block: int = 1 << 21) -> DataFrame:
    """How the tokens of two tokenizers overlap in every row of ``docs (doc_id, text)``.

    A encodes a space and the text with ``a_file`` (byte-level; default
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``), B the text with ``b_file``
    (``piece_bpe_32k.model``), which puts the space itself.  Special tokens
    written in a text are plain text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.  Offsets where tokens of A and B both end close a group.
    A link is an A and a B token that share bytes; its count is the number of
    links between the same two ids in all rows.  ``n_best`` counts links whose
    count is the highest for their B id, ties included; ``count_sum`` adds up
    the counts.  The digest is of all groups, as ``a1,a2|b1;a3|b2``.

    A text that is NULL or empty, or that the tokens don't give back byte for
    byte, has zeros and an empty digest.  Repeated rows each count and are
    returned; other columns are not read.

    Tokens are stored once, in pieces of ``work`` ends and blocks of about
    ``block`` ends.  Counts come to a block as the list of its own pairs, so no
    task holds all pairs or a whole long text's links.
    """
    spark = docs.sparkSession
    files = [a_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
             b_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")]
    for file in files:
        spark.sparkContext.addFile(file)
    names = tuple(map(os.path.basename, files))
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    piece_schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in _PIECE.split(", ")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number, held = _load(names), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            out = []
            for row, doc_id, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                for piece in _cut(text.as_py() or "", tokens, work):
                    out.append(piece | {"row": row.as_py(), "doc_id": doc_id.as_py(), "block": number})
                    held += piece["a_own"] + piece["b_own"]
                    if held >= block:
                        yield from _table(out, piece_schema).to_batches()
                        out, number, held = [], number + 1, 0
            yield from _table(out, piece_schema).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _load(names)

        def counted(number: int, links: list[np.ndarray]) -> pa.RecordBatch:
            pairs, times = np.unique(np.concatenate([np.empty(0, np.int64), *links]), return_counts=True)
            return pa.record_batch({"block": np.full(len(pairs), number), "link": pairs, "n": times})

        number, links, held = -1, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if links and (row["block"] != number or held >= block):
                    yield counted(number, links)
                    links, held = [], 0
                number = row["block"]
                links.append(Piece(row, tokens).links())
                held += len(links[-1])
        yield counted(number, links)

    def measure(pieces: pa.Table, pairs: pa.Table) -> pa.Table:
        tokens = _load(names)
        pairs = pairs.sort_by("link")
        known, total, is_best = (pairs[c].to_numpy() for c in ("link", "count", "is_best"))
        out = []
        for row in pieces.to_pylist():
            piece = Piece(row, tokens)
            at = np.searchsorted(known, piece.links())
            groups, parts = piece.groups()
            whole = row["pieces"] == 1
            out.append({
                "row": row["row"], "doc_id": row["doc_id"], "piece": row["piece"], "pieces": row["pieces"], "n_a": row["a_own"], "n_b": row["b_own"],
                "n_groups": groups, "n_links": len(at), "n_best": int(is_best[at].sum()), "count_sum": int(total[at].sum()),
                "parts": None if whole else parts, "groups_sha256": stitched([parts]) if whole else None,
            })
        long_columns = ["row", "doc_id", "piece", "pieces", *_COUNTS]
        return _table(out, pa.schema([*((c, pa.int64()) for c in long_columns), ("parts", pa.list_(pa.binary())), ("groups_sha256", pa.string())]))

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [stitched([p["parts"] for p in pieces.as_py()]) for pieces in batch["pieces"]]
            yield batch.drop_columns(["pieces"]).append_column("groups_sha256", pa.array(digests, pa.string()))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = saved(texts.mapInArrow(cut, _PIECE), "token-pieces")
    met = saved(pieces.where("a_own + b_own > 0").mapInArrow(count, "block long, link long, n long"), "token-pairs")
    totals = saved(met.groupBy("link").agg(F.sum("n").alias("count")), "token-pair-counts")
    b_id = F.col("link").bitwiseAND(0xFFFF)
    # One row for each id of B's vocabulary.
    highest = F.broadcast(totals.groupBy(b_id.alias("b")).agg(F.max("count").alias("highest")))
    totals = totals.join(highest, b_id == F.col("b")).select("link", "count", (F.col("count") == F.col("highest")).cast("int").alias("is_best"))
    known = met.select("block", "link").join(totals, "link")

    long_columns = ", ".join(f"{c} long" for c in ["row", "doc_id", "piece", "pieces", *_COUNTS])
    measured = pieces.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        measure, f"{long_columns}, parts array<binary>, groups_sha256 string"
    )
    measured = saved(measured, "token-alignments")
    result = ["doc_id", *_COUNTS, "groups_sha256"]
    long_texts = measured.where("pieces > 1").groupBy("row", "doc_id").agg(
        *(F.sum(c).alias(c) for c in _COUNTS), F.sort_array(F.collect_list(F.struct("piece", "parts"))).alias("pieces")
    )
    joined = long_texts.select("doc_id", *_COUNTS, "pieces").mapInArrow(
        stitch, ", ".join(f"{c} long" for c in ["doc_id", *_COUNTS]) + ", groups_sha256 string"
    )
    return measured.where("pieces = 1").select(*result).unionByName(joined)
