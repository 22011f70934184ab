"""Texts as flat byte arrays: words, word shingles and rolling hashes in numpy.

Spark hands tasks Arrow batches; the functions here work on the string column's
own buffers, many documents at once, without a Python loop over words. Word
rules are the same for every operator of this package: ``A-Z`` is lower-cased
where an operator says so, and words are runs of bytes other than space, tab,
newline, vertical tab, form feed and carriage return. Null text is empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
IS_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, up to exponent n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1024)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = np.uint64(pow(_BASE, -1, 1 << 64))
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


class RollingHash:
    """Hashes of any substring of a byte array from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_table(len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Content hashes of the substrings [start, end)."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of the substrings of one length, at every start."""
        n = max(len(self._sums) - length, 0)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its n + 1 document offsets; null is empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [i, j) of documents holding about ``limit`` bytes together.

    Every document lies in exactly one range; one larger than the limit has a
    range of its own.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each document's first word number.

    ``offsets`` count from the start of ``data``; words never cross documents.
    ``apart`` tells for each byte value whether it lies between words.
    """
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(apart[data], out=word[1:-1])
    begins = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = word[1:-1][inner]
    ends[inner - 1] = word[1:-1][inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray,
             size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's word shingles, in text order, and their offsets.

    ``A-Z`` is lower-cased. A document with fewer than ``size`` words has its
    whole word sequence as its one shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    n = len(starts)
    words = np.zeros(n + size, dtype=np.uint64)
    words[:n] = RollingHash(data).of(starts, ends)
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    at = np.arange(n)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        factor = np.uint64((_BASE * (2 * j + 3) | 1) % (1 << 64))
        total += np.where(at + j < last, words[j:n + j], np.uint64(0)) * factor
    keep = (at + size <= last) | ((at == np.repeat(first[:-1], counts)))
    bounds = np.concatenate(([0], np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))))
    return mix(total[keep]), bounds


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each document's distinct shingle hashes, sorted."""
    data, offsets = flat_bytes(column)
    for i, j in slices(offsets):
        part = offsets[i:j + 1]
        hashes, bounds = shingles(data[part[0]:part[-1]], part - part[0], size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield distinct(hashes[a:b])
