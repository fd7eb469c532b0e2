"""Hashed words and word shingles of Arrow text columns, vectorised over many texts.

Words are maximal runs of characters other than space and the control characters
tab to carriage return, with A-Z lower-cased. Words and shingles are represented by 64-bit
hashes, so sets of them compare as sorted integer arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in runs of about this many bytes, to bound a worker's memory.
RUN_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, 2 * RUN_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def runs(bounds: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts holding about ``size`` bytes, or one longer text."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of the text that holds it, in text order."""
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = _WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", _BASE, n), out=sums[1:])
    words = (sums[end] - sums[begin]) * _power("down", pow(_BASE, -1, 1 << 64), n)[begin]
    return mix(words), np.searchsorted(bounds, begin, "right") - 1


def hashed_shingles(words: np.ndarray, texts: np.ndarray, n_texts: int, size: int) -> list[np.ndarray]:
    """For each text the hashes of its ``size``-word shingles in order.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.bincount(texts, minlength=n_texts)
    starts = np.concatenate([[0], np.cumsum(counts)])

    def chain(at: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(at), length, np.uint64)
        for k in range(length):
            out = out * np.uint64(_BASE) + words[at + k]
        return mix(out)

    full = chain(np.arange(max(0, len(words) - size + 1)), size)
    out = [full[a : max(a, b - size + 1)] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        for i, h in zip(short, chain(starts[short], length), strict=True):
            out[i] = np.array([h], np.uint64)
    return out


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def text_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The ordered shingle hashes of each text of a column."""
    data, bounds = utf8(texts)
    for i, j in runs(bounds):
        yield from hashed_shingles(*hashed_words(data, bounds[i : j + 1]), j - i, size)
