"""Vectorised hashing of words, word runs and byte runs over Arrow batches of texts.

A batch is cut into slices of whole documents of about two megabytes, so that working memory does
not grow with the batch.  Every function works on the UTF-8 bytes of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from ecoweave.llm.wordcache import release_memory

SLICE_BYTES = 1 << 21
#: Bytes of text whose hashes are held at once where a batch is taken up in portions.
PORTION_BYTES = 1 << 22
#: Bytes hashed with one table of powers (a power of two).
_SPAN_BITS = 21
#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base, and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        x = np.ones(1 << bits, dtype=np.uint64)
        for k in range(bits):
            x[1 << k : 2 << k] = x[: 1 << k] * np.uint64(pow(base, 1 << k, 1 << 64))
        out.append(x)
    return out[0], out[1]


@cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_SPAN_BITS)


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut the second column (texts; null counts as empty) into slices of whole documents.

    Yields first row, end row, the slice's bytes and the offsets of its documents in them.
    """
    texts = batch.column(1).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size; only a text that is longer by itself exceeds it.

    Memory that this and earlier tasks no longer need is given back before the first and after the last.
    """
    release_memory()
    for batch in batches:
        for row, end, *_ in slices(batch, PORTION_BYTES):
            yield batch.slice(row, end - row)
    release_memory()


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each document's first word."""
    gap = SEPARATOR[data]
    filled = offsets[:-1] < offsets[1:]
    first, last = ~gap, ~gap
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    for edge, at in ((first, offsets[:-1][filled]), (last, offsets[1:][filled] - 1)):
        edge[at] = ~gap[at]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes, given in the order of their starts; place and length don't matter."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # Stretches that begin in half a table's span, and usually end in the other half.
        first = int(starts[at])
        stop = int(np.searchsorted(starts, first + (1 << (_SPAN_BITS - 1))))
        size = int(ends[at:stop].max()) - first
        power, inverse = _usual_powers() if size < 1 << _SPAN_BITS else _powers(size.bit_length())
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_LETTER[data[first : first + size]] * power[:size], out=total[1:])
        lo, hi = starts[at:stop] - first, ends[at:stop] - first
        out[at:stop] = (total[hi] - total[lo]) * inverse[lo]
        at = stop
    return mix(out)


def runs_of(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values, by doubling."""
    out, done, size, run = None, 0, 1, values
    while True:
        if width & size:
            n = len(values) - done - size + 1
            if n <= 0:
                return np.empty(0, np.uint64)
            out = run[:n].copy() if out is None else mix(out[:n] * _LEFT + run[done : done + n])
            done += size
        if done == width:
            return out
        if len(run) <= size:
            return np.empty(0, np.uint64)
        run = run[:-size] * _LEFT + run[size:] * _RIGHT
        run ^= run >> np.uint64(29)
        size *= 2


def smallest(grams: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` consecutive gram hashes, the first of equals.

    The choice depends on the window alone, so equal windows choose the same place in themselves.
    Places are in ascending order.
    """
    if len(grams) < width:
        return np.empty(0, np.int64)
    place = np.uint64((1 << 31) - 1)
    best, size = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), 1
    while size * 2 <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    rest = width - size
    if rest:
        best = np.minimum(best[:-rest], best[rest:])
    return (best & place).astype(np.int64)


def changes(values: np.ndarray) -> np.ndarray:
    """Indices at which a value differs from the one before it, the first one included."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def inside(offsets: np.ndarray, width: int) -> np.ndarray:
    """For each window start up to the last full window, whether it ends in its own document."""
    n = int(offsets[-1]) - width + 1
    if n <= 0:
        return np.empty(0, bool)
    good = np.zeros(int(offsets[-1]) + 1, np.int32)
    stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    np.add.at(good, offsets[:-1], 1)
    np.add.at(good, stops, -1)
    return np.cumsum(good)[:n] > 0
