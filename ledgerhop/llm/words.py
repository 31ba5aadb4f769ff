"""Words of a batch of texts as flat numpy arrays, without a Python object per word.

A word is a maximal run of bytes other than ASCII white space (space and
0x09 to 0x0D); A-Z count as a-z.  Each word gets a 64-bit key: a polynomial
of its bytes, scrambled so that any of its bits can serve as a bucket number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import compute

SLICE_BYTES = 1 << 19   # text handled at once; a longer single text is a slice of its own
KEPT_POWERS = 1 << 20   # powers that a worker keeps; those for longer texts are made anew

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Words:
    """The words of several texts, in order."""

    key: np.ndarray      # uint64
    text: np.ndarray     # index of the word's text
    length: np.ndarray   # bytes
    first: np.ndarray    # first byte, as written
    last: np.ndarray     # last byte
    per_text: np.ndarray  # words of each text


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; a null is empty."""
    column = pa.array(column).fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part take about ``size`` bytes."""
    for batch in batches:
        lengths = compute.binary_length(batch[column].fill_null("")).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers, at least ``size`` of them, of the base and of its inverse."""
    return _kept_powers() if size <= KEPT_POWERS else _first_powers(size)


def _first_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.full(size, base)) for base in (_BASE, _BASE_INVERSE))


@cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _first_powers(KEPT_POWERS)


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values in which each input bit moves about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(column: pa.Array) -> Words:
    """All words of a text column."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    key = scramble((total[stop] - total[start]) * down[start])
    per_text = np.diff(np.searchsorted(start, offsets))
    return Words(key, np.repeat(np.arange(n), per_text), stop - start, data[start], data[stop - 1], per_text)
