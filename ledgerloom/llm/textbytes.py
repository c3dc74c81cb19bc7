"""Texts as NumPy arrays of UTF-8 bytes: words, hashes of byte ranges, sets of shingles.

A chunk of documents lies in one byte array with an offset for each document,
as Arrow stores it, so each step runs over many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays of a chunk stay in the processor's cache.
CHUNK_BYTES = 256 << 10
# Texts whose results are sent on together. What is found in them takes a few times their room.
SLICE_BYTES = 6 << 20

_U = np.uint64
_LOW = _U(0xFFFFFFFF)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# A random 64-bit value for each byte value, the same in every process.
_BYTE_VALUE = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A"):ord("Z") + 1] += 32


def chunks(batches: Iterable[pa.RecordBatch], text: str,
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``size`` bytes of text, or one document."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry: the end)."""
    whole = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = whole.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[whole.offset:whole.offset + len(whole) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(whole) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    both = np.empty((2, n + 1), dtype=np.uint64)
    both[:, 0], both[0, 1:], both[1, 1:] = 1, _BASE, _BASE_INVERSE
    np.cumprod(both, axis=1, out=both)
    return both[0], both[1]


class RangeHasher:
    """Hashes any ranges of an array in constant time each, by prefix sums of a polynomial.

    ``values`` has a random 64-bit value for each entry that ``data`` may have.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUE):
        n = len(data)
        power, self._inverse = _powers(1 << max(18, n.bit_length()))
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[data] * power[:n], out=self._sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every range of ``length`` entries, by start."""
        if len(self._sums) <= length:
            return np.zeros(0, dtype=np.uint64)
        return mixed((self._sums[length:] - self._sums[:-length]) * self._inverse[:len(self._sums) - length])


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest hash in every window of ``width`` hashes; of equal ones the last."""
    least = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    step = 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:-(width - step)], least[width - step:])
    return (_LOW - (least & _LOW)).astype(np.int64)


def words(data: np.ndarray, offsets: np.ndarray,
          separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every maximal run without separator bytes."""
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, side="right") - 1


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text: hashes, and where each text's begin.

    A-Z count as a-z. A text of fewer words has one shingle, the whole
    sequence; a text without words has none. Hashes are sorted within a text.
    """
    data, offsets = text_bytes(texts)
    data = TO_LOWER[data]
    start, end, doc = words(data, offsets)
    word = RangeHasher(data).ranges(start, end)
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    count = np.diff(first)
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | _U(1)
    inner = max(0, len(word) - size + 1)
    grams = np.zeros(inner, dtype=np.uint64)
    for k in range(size):
        grams += word[k:k + inner] * weights[k]
    whole = doc[:inner] == doc[size - 1:] if inner else np.zeros(0, dtype=bool)
    grams, owner = grams[whole], doc[:inner][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        sums = np.full(len(short), 0, dtype=np.uint64) + count[short].astype(np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            sums[has] += word[first[short[has]] + k] * weights[k]
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        grams, owner = np.concatenate([grams, sums])[order], owner[order]
    grams = mixed(grams)
    at = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(at[:-1], at[1:], strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))
