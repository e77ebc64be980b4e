"""Vectorised word hashing of Arrow text columns, used inside Spark tasks.

Words are maximal runs of bytes other than space and the control characters 0x09-0x0D,
so they are found on UTF-8 bytes without decoding.  Each word gets a 64-bit polynomial hash from
one running sum over the bytes of many documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_VALUES = np.random.default_rng(20240304).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, grown as needed and kept per worker."""
    global _powers, _inverse_powers
    if len(_powers) < size:
        inverse = pow(BASE, -1, 2**64)
        tables = []
        for base in (BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverse_powers = tables
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def hash_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Row number and 64-bit hash of every word, in text order.  ``lower`` folds A-Z only."""
    data, offsets = text_bytes(column)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    rows, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, last in row_slices(offsets):
        begin, end = offsets[first], offsets[last]
        part = data[begin:end]
        if not len(part):
            continue
        word = np.zeros(len(part) + 1, bool)
        word[:-1] = _IS_WORD[part]
        bounds = offsets[first:last] - begin
        before = np.concatenate(([False], word[:-1]))
        before[bounds] = False
        starts = np.flatnonzero(word & ~before)
        after = word.copy()
        after[bounds] = False
        ends = np.flatnonzero(word[:-1] & ~after[1:]) + 1
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers[:len(part)], out=sums[1:])
        rows.append(np.searchsorted(bounds, starts, side="right") - 1 + first)
        hashes.append(mix((sums[ends] - sums[starts]) * inverses[starts]))
    return np.concatenate(rows), np.concatenate(hashes)


def hash_windows(rows: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word's position and hash of every run of ``width`` consecutive words of one row."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    rolled = np.zeros(count, np.uint64)
    for step in range(width):
        rolled = rolled * np.uint64(BASE) + hashes[step:step + count]
    starts = np.flatnonzero(rows[:count] == rows[width - 1:])
    return starts, mix(rolled[starts])
