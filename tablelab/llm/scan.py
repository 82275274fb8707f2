"""Vectorised reading of whole texts inside Spark tasks.

Texts reach a task as Arrow batches. The helpers here view a batch's bytes as
numpy arrays, find words and hash them without a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTES = (0x20, *range(0x09, 0x0E))
SLICE_BYTES = 1 << 20

_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_C1, _C2, _C3 = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _C2
    x = (x ^ (x >> np.uint64(27))) * _C3
    return x ^ (x >> np.uint64(31))


def word_table(separators, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it belongs to a word, and the byte it is read as."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    read_as = np.arange(256, dtype=np.uint8)
    if lower:
        read_as[65:91] += 32
    return inside, read_as


SPACED = word_table(SPACE_BYTES, lower=False)
SPACED_LOWER = word_table(SPACE_BYTES, lower=True)
# Letters, digits and every non-ASCII character make up a word.
ALPHANUMERIC_LOWER = word_table([b for b in range(128) if not chr(b).isalnum()], lower=True)


def slices(batches: Iterator[pa.RecordBatch], text_column: int = 1,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, and always whole rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_offsets(batch.column(text_column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_offsets(column: pa.Array) -> np.ndarray:
    """Byte positions in the column's buffer where its rows start, and where the last ends."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffer = column.buffers()[1]
    return np.frombuffer(buffer, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


class Words:
    """The words of every row of a text column; a null row has none.

    ``data`` holds the bytes, ``starts`` and ``ends`` each word's place in it,
    ``rows`` the number of the first word of each row, and one past the last.
    """

    def __init__(self, column: pa.Array, table: tuple[np.ndarray, np.ndarray]):
        inside, read_as = table
        if column.null_count:
            column = column.fill_null("")
        offsets = text_offsets(column)
        low, high = int(offsets[0]), int(offsets[-1])
        raw = column.buffers()[2]
        size = high - low
        self.data = np.zeros(size + 8, dtype=np.uint8)
        if size:
            self.data[:size] = read_as[np.frombuffer(raw, dtype=np.uint8)[low:high]]
        self.offsets = offsets - low
        word = inside[self.data[:size]]
        first = np.zeros(size + 1, dtype=bool)
        first[self.offsets] = True
        begins = word.copy()
        begins[1:] &= ~word[:-1] | first[1:size]
        stops = word.copy()
        stops[:-1] &= ~word[1:] | first[1:size]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.rows = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        loads = np.ndarray(shape=(len(self.data) - 7,), dtype="<u8", buffer=self.data, strides=(1,))
        left = self.ends - self.starts
        out = mix(left.astype(np.uint64) * _C1 ^ (loads[self.starts] & _LOW_BYTES[np.minimum(left, 8)]))
        more, at = np.flatnonzero(left > 8), 8
        while len(more):
            rest = left[more] - at
            part = loads[self.starts[more] + at] & _LOW_BYTES[np.minimum(rest, 8)]
            out[more] = mix(out[more] * _C1 ^ part)
            more, at = more[rest > 8], at + 8
        return out


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, in order; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(n, np.uint64(size), dtype=np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + n]) * _C1
        out ^= out >> np.uint64(29)
    return mix(out)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for hashes, sorting is several times faster than numpy's own ``unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]
