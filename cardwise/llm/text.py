"""Words and word shingles of whole Arrow text columns, as NumPy hashes.

A word is a run of ASCII letters, digits and non-ASCII characters in the
lower-cased text. Hashes are exact polynomials over the bytes of a word, so they
depend on the word alone. All work is vectorised over many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # text worked on at once; the arrays of its letters and words take about 60 times as much
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_WORD = np.zeros(256, bool)
_WORD[np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)] = True
_WORD[128:] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, part) of a text column, each part with about ``most`` bytes or one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(column):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield start, column.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the lower-cased texts and the offset of each text; null is empty."""
    texts = pc.utf8_lower(pc.fill_null(column, "")).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


class Words:
    """Words of a text column: start and stop bytes, and the first word of each text."""

    def __init__(self, column: pa.Array):
        data, offsets = utf8(column)
        is_word = _WORD[data]
        opens, closes = is_word.copy(), is_word.copy()
        if len(data):
            opens[1:] &= ~is_word[:-1]
            closes[:-1] &= ~is_word[1:]
            inner = offsets[(offsets > 0) & (offsets < len(data))]  # words never run from text to text
            opens[inner], closes[inner - 1] = is_word[inner], is_word[inner - 1]
        self.starts = np.flatnonzero(opens)
        self.stops = np.flatnonzero(closes) + 1
        self.offsets = np.searchsorted(self.starts, offsets)
        n = len(data)
        if len(_powers[0]) <= n:
            for i, base in enumerate((BASE, BASE_INVERSE)):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTER[data] * _powers[0][:n], out=self._sums[1:])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first bytes."""
        stops = self.stops if prefix is None else np.minimum(self.stops, self.starts + prefix)
        return mix((self._sums[stops] - self._sums[self.starts]) * _powers[1][self.starts])


def shingles(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first run of each text.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(offsets)
    last = np.repeat(offsets[1:], counts)
    first = np.repeat(offsets[:-1], counts)
    at = np.arange(len(words))
    out = np.zeros(len(words), np.uint64)
    for j in range(size):
        factor = np.uint64(pow(int(BASE), j + 1, 1 << 64))
        there = np.flatnonzero(at + j < last)
        out[there] += words[there + j] * factor
    kept = np.flatnonzero((at + size <= last) | (at == first))
    return mix(out[kept]), np.searchsorted(kept, offsets)
