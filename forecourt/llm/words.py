"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a run of characters other than the blank and the five control
characters tab to carriage return, so words can be cut on the UTF-8 bytes. All
functions work on a batch of documents at once; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Word positions in the joined bytes of a batch; ``first[i]`` to
    ``first[i + 1]`` are the words of document i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Joined UTF-8 bytes of a text column and the offsets of its values."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(column: pa.Array) -> Words:
    """All words of a text column."""
    data, bounds = text_bytes(column)
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def spaced_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A text column cut after each word, so that blanks stay before the next word or
    alone at the end; parts ``first[i]`` to ``first[i + 1]`` make up document i."""
    data, bounds = text_bytes(column)
    blank = _BLANK[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = blank[1:] & ~blank[:-1]
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    return parts, np.searchsorted(cuts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64) -> np.ndarray:
    steps = np.full(_SPAN, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_SPAN = 1 << 16
_POWERS, _INVERSES = _powers(_BASE), _powers(_BASE_INVERSE)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes only.

    The hash is a polynomial in the word's bytes modulo 2^64, taken from
    running sums over the whole batch. Positions count modulo ``_SPAN``; a word
    that crosses such a border gets the sum of its parts, shifted together.
    """
    n = len(words.data)
    place = np.resize(_POWERS, n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((words.data + np.uint64(1)) * place, out=sums[1:])
    shift = words.start % _SPAN
    value = (sums[words.end] - sums[words.start]) * _INVERSES[shift]
    for i in np.flatnonzero(shift + words.end - words.start > _SPAN):
        value[i] = _long_word(words.data[words.start[i] : words.end[i]])
    return mix(value)


def _long_word(data: np.ndarray) -> np.uint64:
    total, factor = 0, 1
    for at in range(0, len(data), _SPAN):
        part = data[at : at + _SPAN]
        total += factor * int(np.sum((part + np.uint64(1)) * _POWERS[: len(part)], dtype=np.uint64))
        factor = factor * int(_POWERS[-1]) * int(_BASE) % (1 << 64)
    return np.uint64(total % (1 << 64))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words, one per first word."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i : i + count]
    return mix(total)


def portions(batch: pa.RecordBatch, column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` bytes of text, or one row."""
    bounds = text_bytes(batch.column(column))[1]
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
