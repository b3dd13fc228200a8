"""Vectorised word hashing over Arrow string columns.

Words are runs of bytes other than ASCII white space. Every step works on whole
Arrow buffers in segments of bounded size, so neither one very long text nor a
batch of many texts needs more than a few times a segment's memory besides the
8 bytes kept per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2^64
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: similar inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE to the power i, and its inverse, for i up to n at least."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SEGMENT_BYTES * 2)
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
        del _powers[:-2]
    return _powers[0], _powers[1]


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets, starting at 0; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(ends[-1] - ends[0])
    if data is None or not size:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _break_after(data: np.ndarray, at: int) -> int:
    """The first white space at or after ``at``, or the end."""
    while at < len(data):
        found = np.flatnonzero(_IS_SPACE[data[at : at + 4096]])
        if len(found):
            return at + int(found[0])
        at += 4096
    return len(data)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all rows, and the index of each row's first word.

    ``first`` has one entry more than there are rows, like Arrow's offsets.
    """
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    hashes, starts_at = [], []
    begin = 0
    while begin < len(data):
        end = _break_after(data, min(begin + SEGMENT_BYTES, len(data)))
        part = data[begin:end]
        power, inverse = _power_tables(len(part) + 1)
        solid = ~_IS_SPACE[part]
        edge = np.zeros(len(part) + 1, dtype=bool)  # a new row begins here
        rows = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        edge[rows] = True
        starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate(([False], solid[:-1]))))
        ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate((solid[1:], [False])))) + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * power[: len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)))
        starts_at.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def shingle_sets(column: pa.Array, width: int, fold_case: bool = True) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words, first = word_hashes(*string_buffers(column), fold_case)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        row = words[a:b]
        n = max(1, len(row) - width + 1) if len(row) else 0
        size = min(width, len(row))
        total = np.full(n, size, dtype=np.uint64)
        for k in range(size):
            total = mix(total * np.uint64(_BASE) + row[k : k + n])
        total.sort()
        yield total[np.concatenate(([True], total[1:] != total[:-1]))] if n else total


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = string_buffers(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
