"""Byte-pair encoding of whole texts with a public word-end vocabulary, and decoding.

A word's tokens are found by taking the longest vocabulary token at each
position and stepping back when it can't stand next to the token before it.
Two tokens can neighbour each other only if no earlier merge would have joined
characters across their boundary; the sequence that passes this test is the one
that applying all merges in order gives, found in time linear in the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END = "\x00"
_CACHED, _CACHED_LENGTH = 300_000, 100
_SEPARATOR_SYMBOLS = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + i) for i in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


class WordEndBpe:
    """Tables of one vocabulary: encoder of words, offset table for decoding."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        model, suffix = data["model"], data["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or data["decoder"] is not None:
            raise ValueError("the tokenizer file must hold a BPE model with word ends and no decoder")
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.word_pattern = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.byte_character = byte_characters()

        # Tokens are numbered in the order in which merging can make them: single characters first.
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        made = {a + b for a, b in merges}
        names = [t for t in vocabulary if t not in made and t not in self.special]
        self.singles = len(names)
        number = {t: i for i, t in enumerate(names)}
        self.halves: list[tuple[int, int]] = [(-1, -1)] * self.singles
        self.merged: dict[tuple[int, int], int] = {}
        for a, b in merges:
            pair = (number[a], number[b])
            self.merged[pair] = number[a + b] = len(names)
            names.append(a + b)
            self.halves.append(pair)
        self.ids = [vocabulary[t].to_bytes(4, "little") for t in names]

        spelled = [t[: -len(suffix)] + _END if t.endswith(suffix) and t != suffix else t for t in names]
        self.length = [len(t) for t in spelled]
        self.matches = ahocorasick.Automaton()
        for i, t in enumerate(spelled):
            self.matches.add_word(t, i)
        known = {t: i for i, t in enumerate(spelled)}
        self.shorter = [next((known[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in known), -1) for t in spelled]
        self.matches.make_automaton()

        by_id = {**vocabulary, **self.special}
        pieces = [b""] * (max(by_id.values()) + 1)
        for token, i in by_id.items():
            pieces[i] = token.encode() + b" "
        self.blob = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.piece_length = np.array([len(p) for p in pieces])
        self.offset = np.cumsum(self.piece_length) - self.piece_length
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

    def _neighbours(self, a: int, b: int) -> bool:
        """Whether merging leaves the boundary between these neighbours alone."""
        before = len(self.halves)
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            # Undo the later of the two tokens' last merges and look at the boundary as it was then.
            if a > b:
                if a < self.singles:
                    return True
                before, a = a, self.halves[a][1]
            else:
                if b < self.singles:
                    return True
                before, b = b + 1, self.halves[b][0]

    def _encode_word(self, word: str) -> bytes:
        text = "".join([self.byte_character[b] for b in word.encode()]) + _END
        longest = [-1] * (len(text) + 1)
        for last, token in self.matches.iter(text):
            longest[last + 1 - self.length[token]] = token
        open_ends = bytearray(b"\x01") * (len(text) + 1)
        compatible = self.compatible
        found: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0:
                end = at + self.length[token]
                if open_ends[end]:
                    if not found:
                        break
                    pair = (found[-1], token)
                    fits = compatible.get(pair)
                    if fits is None:
                        fits = compatible[pair] = self._neighbours(*pair)
                    if fits:
                        break
                token = self.shorter[token]
            if token >= 0:
                found.append(token)
                at, token = end, longest[end]
            else:
                open_ends[at] = 0
                token = found.pop()
                at -= self.length[token]
        return b"".join([self.ids[t] for t in found])

    def _encode_chunk(self, chunk: str) -> bytes:
        out = []
        for word in [chunk] if chunk.isascii() and chunk.isalpha() else self.word_pattern.findall(chunk):
            ids = self.words.get(word)
            if ids is None:
                ids = self._encode_word(word)
                if len(word) < _CACHED_LENGTH:
                    self.words[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written out in it count as such."""
        for table in (self.words, self.chunks, self.compatible):
            if len(table) > _CACHED:
                table.clear()
        out = []
        chunks = self.chunks
        special = any(t in text for t in self.special)
        for part in self.special_pattern.split(text) if special else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            if not part.isascii():
                # Lower-casing one character at a time knows no final sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # No word spans white space.  Unlike split(), the vocabulary's pattern counts U+001C to U+001F as symbols.
            for chunk in [part] if _SEPARATOR_SYMBOLS.search(part) else part.split():
                ids = chunks.get(chunk)
                if ids is None:
                    ids = self._encode_chunk(chunk)
                    if len(chunk) < _CACHED_LENGTH:
                        chunks[chunk] = ids
                out.append(ids)
        return np.frombuffer(b"".join(out), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of token ids: their pieces, read at the table's offsets, with a space between."""
        if not len(ids):
            return b""
        lengths = self.piece_length[ids]
        shift = self.offset[ids] - (np.cumsum(lengths) - lengths)
        return self.blob[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)][:-1].tobytes()


_loaded: dict[str, WordEndBpe] = {}


def load_bpe(name: str) -> WordEndBpe:
    """The vocabulary file that was shipped to this executor, read once by each Python worker."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _loaded[name] = WordEndBpe(f.read())
    return _loaded[name]


def ship_vocabulary(df: DataFrame, path: str | None) -> str:
    """Send the vocabulary file (default: ``word_bpe_49k.json`` in ``TOKENIZER_DIR``) to all executors."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs (doc_id, text)``: the token ids of the whole text.

    A NULL text counts as empty and has no tokens; other columns are not read.
    """
    name = ship_vocabulary(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(name)
        for batch in batches:
            ids = [bpe.encode(t.as_py() or "") for t in batch.column("text")]
            cuts = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat))], ["doc_id", "ids"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, text)`` from ``encoded (doc_id, ids)``; NULL ids give an empty text."""
    name = ship_vocabulary(encoded, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(name)
        for batch in batches:
            texts = [bpe.decode(i.values.to_numpy()).decode() if i.is_valid else "" for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Length and SHA-256 of each document's ids (little-endian, 32 bits each) and of the text decoded from them."""
    name = ship_vocabulary(encoded, vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(name)
        for batch in batches:
            arrays = [i.values.to_numpy() for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(a) for a in arrays], pa.int64()),
                    pa.array([hashlib.sha256(a.astype("<i4").tobytes()).hexdigest() for a in arrays], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(a)).hexdigest() for a in arrays], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
