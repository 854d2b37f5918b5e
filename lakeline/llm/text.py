"""Words and their hashes for whole Arrow batches of text, without a Python loop over words.

A word is a run of bytes other than space and the control characters 0x09-0x0D.  Its hash is a
64-bit polynomial over its UTF-8 bytes, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2^64, kept for the next batch."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit of the input reaches every bit of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch: byte positions in ``data``, and hashes; text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text of the array (null: no words); ``lower`` folds A-Z before hashing."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and len(texts) else np.empty(0, np.uint8)
    bounds = bounds - bounds[0] if len(texts) else np.zeros(1, np.int64)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    edges = bounds[1:-1]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    begins[edges] |= inside[edges + 1]
    ends[edges] |= inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(_INVERSE, len(data) + 1)[start])
    return Words(data, start, end, hashes, np.searchsorted(start, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = batch.column(column)
        sizes = np.asarray(pc.binary_length(sizes).fill_null(0)).astype(np.int64)
        groups = np.cumsum(sizes) // limit
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(sizes)]]) if len(sizes) else [0, 0]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)
