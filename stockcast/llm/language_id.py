"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum, over all ways to cut it into pieces, of the
product of their probabilities; a forward pass over its characters computes it.
The language that makes the whole text likeliest wins.  Probabilities are
learned by expectation maximisation: expected piece counts over the
segmentations of labelled texts, normalised.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.storage import saved
from stockcast.llm.word_hashing import LETTERS, utf8, words_of

UNKNOWN = "und"
_LONGEST_WORD = 36  # longer runs of letters are scored in parts of so many bytes, whole letters of 1 to 4 bytes
_SCALE = 1e4  # for each byte, keeps products of small probabilities within the range of a double
_BATCH_BYTES = 1 << 22
_FILTER = 1 << 21
_POWERS = np.multiply.accumulate(np.array([1] + [0x9E3779B97F4A7C15] * _LONGEST_WORD, dtype=np.uint64))
_INVERSE = np.multiply.accumulate(np.array([1] + [pow(0x9E3779B97F4A7C15, -1, 1 << 64)] * _LONGEST_WORD, dtype=np.uint64))


class Pieces:
    """The vocabulary's pieces of letters, findable by hash."""

    def __init__(self, pieces: list[bytes]) -> None:
        hashes = np.array([self.hashes(np.frombuffer(p, np.uint8)[None])[0, -1] for p in pieces], dtype=np.uint64)
        order = np.argsort(hashes)
        self.sorted = hashes[order]
        self.number = order
        self.maybe = np.zeros(_FILTER, dtype=bool)
        self.maybe[self._cell(hashes)] = True
        self.count = len(pieces)
        self.longest = max(map(len, pieces), default=0)
        self.scale = _SCALE ** np.array([len(p) for p in pieces], dtype=float)

    @staticmethod
    def hashes(rows: np.ndarray) -> np.ndarray:
        """Running sums from which the hash of any stretch of a row follows."""
        return np.cumsum(LETTERS[rows] * _POWERS[: rows.shape[1]], axis=1, dtype=np.uint64)

    @staticmethod
    def _cell(hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(32))) & np.uint64(_FILTER - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold a piece, and its number."""
        rows = np.flatnonzero(self.maybe[self._cell(hashes)])
        at = np.minimum(np.searchsorted(self.sorted, hashes[rows]), self.count - 1)
        same = self.sorted[at] == hashes[rows]
        return rows[same], self.number[at[same]]


def read_pieces(path: str | None = None) -> list[bytes]:
    """Lower-case letter pieces of a rank file (default: ``byte_bpe_multi_50k.tiktoken`` in ``TOKENIZER_DIR``) and all bytes."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        tokens = {base64.b64decode(line.split()[0]).strip(b" ") for line in f}
    words = {t for t in tokens if 1 < len(t) <= _LONGEST_WORD and t == t.lower() and (LETTERS[np.frombuffer(t, np.uint8)] != 0).all()}
    single = {bytes([b]) for b in range(256) if LETTERS[b] and not 65 <= b <= 90}
    return sorted(words | single)


@dataclass
class LanguageModel:
    """Languages, the vocabulary's pieces, and their probabilities ``(piece, language)``."""

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray


def _word_batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct words of blocks of texts: letters, lengths; and of each occurrence the text and the word."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= _BATCH_BYTES):
            size += len(texts[last]) + 1
            last += 1
        data = np.frombuffer(b"\n".join(texts[first:last]), dtype=np.uint8)
        starts, ends, hashes = words_of(data, LETTERS)
        if len(ends) and (ends - starts).max() > _LONGEST_WORD:
            parts = -(-(ends - starts) // _LONGEST_WORD)
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + part * _LONGEST_WORD
            ends = np.minimum(starts + _LONGEST_WORD, np.repeat(ends, parts))
            hashes = np.repeat(hashes, parts) + part.astype(np.uint64)
        borders = np.cumsum([len(t) + 1 for t in texts[first:last]])
        owner = np.searchsorted(borders, starts, side="right") + first
        order = np.argsort(hashes, kind="stable")
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
        word = np.empty(len(order), dtype=np.int64)
        word[order] = np.cumsum(new) - 1
        begin, length = starts[order[new]], (ends - starts)[order[new]]
        letters = data[np.minimum(begin[:, None] + np.arange(_LONGEST_WORD), max(len(data) - 1, 0))] if len(begin) else np.zeros((0, _LONGEST_WORD), np.uint8)
        yield letters, length, owner, word, np.bincount(word, minlength=len(begin))
        first = last


def _by_length(length: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    low = 0
    for high in (4, 8, 12, 20, _LONGEST_WORD):
        rows = np.flatnonzero((length > low) & (length <= high))
        if len(rows):
            yield rows, high
        low = high


def _steps(pieces: Pieces, letters: np.ndarray, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All pieces in all words: end, start, the words that have one there, and its number."""
    sums = np.zeros((len(letters), width + 1), dtype=np.uint64)
    sums[:, 1:] = Pieces.hashes(letters[:, :width])
    for end in range(1, width + 1):
        for start in range(max(0, end - pieces.longest), end):
            rows, found = pieces.find((sums[:, end] - sums[:, start]) * _INVERSE[start])
            if len(rows):
                yield end, start, rows, found


def _log_likelihood(pieces: Pieces, probabilities: np.ndarray, letters: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    out = np.zeros((len(length), probabilities.shape[1]))
    scaled = probabilities * pieces.scale[:, None]
    for rows, width in _by_length(length):
        forward = np.zeros((width + 1, len(rows), probabilities.shape[1]))
        forward[0] = 1
        for end, start, at, piece in _steps(pieces, letters[rows], width):
            forward[end, at] += forward[start, at] * scaled[piece]
        out[rows] = np.log(forward[length[rows], np.arange(len(rows))]) - length[rows, None] * np.log(_SCALE)
    return out


def _expected(pieces: Pieces, probability: np.ndarray, letters: np.ndarray, length: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece over all segmentations of the words."""
    counts, scaled = np.zeros(pieces.count), probability * pieces.scale
    for rows, width in _by_length(length):
        n, own = len(rows), length[rows]
        steps = list(_steps(pieces, letters[rows], width))
        forward, backward = np.zeros((width + 1, n)), np.zeros((width + 1, n))
        forward[0] = 1
        for end, start, at, piece in steps:
            forward[end, at] += forward[start, at] * scaled[piece]
        backward[own, np.arange(n)] = times[rows] / forward[own, np.arange(n)]
        for end, start, at, piece in reversed(steps):
            uses = scaled[piece] * backward[end, at]
            counts += np.bincount(piece, forward[start, at] * uses, pieces.count)
            backward[start, at] += uses
    return counts


def fit_language_model(
    labelled: DataFrame, ranks: str | None = None, texts_per_language: int = 2000, rounds: int = 3, smoothing: float = 0.01
) -> LanguageModel:
    """Learn from rows ``(text, lang)``; rows without either are left out.

    About ``texts_per_language`` texts of each language, chosen by a hash of
    the text, are read whole; languages with fewer use all.  What reaches the
    driver is one number for each language and piece.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count()
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("count") < F.lit(texts_per_language) * (1 << 20)
    sample = saved(rows.join(F.broadcast(sizes), "lang").where(share).select("lang", "text"), "language-sample")
    languages = sorted(r[0] for r in sizes.select("lang").collect())
    names = read_pieces(ranks)
    probabilities = np.full((len(names), len(languages)), 1 / len(names))
    for _ in range(rounds if languages else 0):
        known = labelled.sparkSession.sparkContext.broadcast(probabilities)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, totals = Pieces(names), np.zeros((len(languages), len(names)))
            for batch in batches:
                langs = np.array(batch.column("lang").to_pylist())
                for i, lang in enumerate(languages):
                    texts = [utf8(t.as_py()) for t in batch.column("text").filter(pa.array(langs == lang))]
                    for letters, length, _, _, times in _word_batches(texts):
                        totals[i] += _expected(pieces, known.value[:, i], _lower(letters), length, times)
            lang, piece = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.int32()), pa.array(piece, pa.int32()), pa.array(totals[lang, piece])], ["lang", "piece", "uses"]
            )

        uses = sample.mapInArrow(expect, "lang int, piece int, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses"))
        found = uses.toArrow()
        counts = np.full(probabilities.shape, smoothing)
        counts[found["piece"].to_numpy(), found["lang"].to_numpy()] += found["uses"].to_numpy()
        probabilities = counts / counts.sum(axis=0)
    return LanguageModel(languages, names, probabilities)


def _lower(letters: np.ndarray) -> np.ndarray:
    return np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` added; only ``text`` is read.

    ``lang_score`` is the probability of the language given the text, all
    languages being equally frequent.  Texts that are NULL or have no letter
    are ``und`` with score 0, and so is everything if the model knows no
    language.  Columns of these two names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        pieces = Pieces(model.pieces)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            fits = np.zeros((len(texts), max(1, len(model.languages))))
            for letters, length, owner, word, _ in _word_batches([utf8(t) for t in texts] if model.languages else []):
                likelihood = _log_likelihood(pieces, model.probabilities, _lower(letters), length)
                for i in range(fits.shape[1]):
                    fits[:, i] += np.bincount(owner, likelihood[word, i], len(texts))
            best = fits.argmax(axis=1)
            score = 1 / np.exp(fits - fits.max(axis=1, keepdims=True)).sum(axis=1)
            lettered = [bool(model.languages) and any(map(str.isalpha, t or "")) for t in texts]
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0), pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"],
            )

    return kept.mapInArrow(identify, schema)
