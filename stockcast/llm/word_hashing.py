"""Fast word and shingle hashes of whole texts, for use inside Spark tasks.

Words are runs of bytes that are not separators.  A word's 64-bit hash is a
polynomial over per-byte random values, read off a running sum, so the cost is
a few vector operations per text whatever its number of words.  Long texts are
hashed in blocks cut between words, which bounds the working memory.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, _BLOCK)
_INVERSE_POW = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def byte_values(separators: bytes) -> np.ndarray:
    """The hash value of each byte: 0 for separators; A-Z count as a-z."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[np.frombuffer(separators, dtype=np.uint8)] = 0
    return values


# ASCII white space: every other byte belongs to a word.
WHITE_SPACE = byte_values(b"\x20\x09\x0a\x0b\x0c\x0d")
# ASCII letters, digits and all non-ASCII characters belong to a word.
PUNCTUATION = byte_values(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


# ASCII letters and all non-ASCII characters belong to a word.
LETTERS = byte_values(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits; one-to-one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _block(values: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    inside = np.zeros(len(values) + 2, dtype=np.int8)
    inside[1:-1] = values != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(values) > _BLOCK:  # one word longer than a block
        powers, inverse = _powers(_BASE, len(values)), _powers(pow(_BASE, -1, 1 << 64), len(values))
    else:
        powers, inverse = _POW, _INVERSE_POW
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    shift, before = inverse[starts], sums[starts]
    cut = [mix((sums[np.minimum(starts + k, ends)] - before) * shift) for k in prefixes]
    return starts, ends, mix((sums[ends] - before) * shift), *cut


def words_of(data: np.ndarray, values: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Start, end and hash of every word in an array of UTF-8 bytes.

    For each length in ``prefixes`` an array follows with the hash of each
    word's first so many bytes.
    """
    if len(data) <= _BLOCK:
        return _block(values[data], prefixes)
    parts, at = [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):
            gaps = np.flatnonzero(values[data[at:end]] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data) and values[data[end]] != 0:
                    end += 1
        starts, ends, *hashes = _block(values[data[at:end]], prefixes)
        parts.append((starts + at, ends + at, *hashes))
        at = end
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(text: str | None, values: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """The hash of every word of ``text``, in order; NULL is an empty text."""
    return words_of(np.frombuffer(utf8(text), dtype=np.uint8), values)[2]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words; none when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    out = words[:n].copy()
    for i in range(1, width):
        out = out * _STEP + words[i : i + n]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; a shorter text counts whole as one shingle."""
    words = word_hashes(text)
    return distinct(shingle_hashes(words, min(width, len(words)))) if len(words) else words
