"""Words and 64-bit hashes of Arrow text batches, computed for a whole batch at once.

A text is its UTF-8 bytes. Words are runs of bytes other than the ASCII white space
characters 0x20 and 0x09-0x0D. Hashes are polynomials modulo 2**64, so the hash of any
byte range comes from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), (0x20, *range(0x09, 0x0E)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_PLAIN = np.where([b > 127 or chr(b).isalnum() for b in range(256)], _LOWER, 0x20).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(max(count, 1), base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)[:count]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row boundaries in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets, data = column.buffers()[1:3]
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or of one row."""
    for batch in batches:
        _, bounds = text_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


class RangeHashes:
    """Hash of any range of one buffer of bytes, or of 64-bit hashes of words."""

    def __init__(self, data: np.ndarray):
        terms = (_VALUES[data] if data.dtype == np.uint8 else data) * powers(_BASE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._scale = powers(_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._scale[start])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the word boundaries of the rows."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def located_words(column: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, ...]:
    """Hashes of the words of all rows, A-Z lower-cased, the word boundaries of the rows, and
    the first byte and the end of each word in its row.

    Without ``punctuation`` every ASCII character but letters and digits parts words.
    """
    data, bounds = text_bytes(column)
    data = lower_ascii(data) if punctuation else _PLAIN[data]
    starts, ends, rows = words(data, bounds)
    before = np.repeat(bounds[:-1], np.diff(rows))
    return RangeHashes(data)(starts, ends), rows, starts - before, ends - before


def word_hashes(column: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows and the word boundaries of the rows."""
    return located_words(column, punctuation)[:2]


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring word hashes."""
    count = max(0, len(hashes) - width + 1)
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = mix(total) + hashes[k:k + count]
    return mix(total)
