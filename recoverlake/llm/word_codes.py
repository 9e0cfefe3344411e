"""Words of UTF-8 texts as 64-bit codes, found and hashed by numpy.

A code is a polynomial hash of the word's bytes modulo 2^64, so texts are never cut
into Python strings. Equal words have equal codes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recoverlake.llm.minhash import mix

_BYTE_VALUES = mix(mix(np.arange(1, 257, dtype=np.uint64)))
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of text that are hashed at once.
_STEP = 1 << 21


def byte_set(members: bytes) -> np.ndarray:
    """Table that says for each byte whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def word_spans(data: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of ``data`` without a byte of the table ``gaps``."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word ``data[start:end]``."""
    codes = np.empty(len(starts), np.uint64)
    sizes = ends - starts
    powers = np.full(int(sizes.max(initial=0)) + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _STEP, "right")))
        size = sizes[first:last]
        at = np.cumsum(size) - size  # places of the words when the gaps are left out
        inner = np.arange(at[-1] + size[-1]) - np.repeat(at, size)
        value = _BYTE_VALUES[data[np.repeat(starts[first:last], size) + inner]] * powers[inner]
        codes[first:last] = np.add.reduceat(value, at)
        first = last
    return mix(codes)


def parts_by_size(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices whose binary ``column`` holds up to ``size`` bytes; a longer value stands alone."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
