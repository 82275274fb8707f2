"""Streaming over sorted groups of rows inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], key_columns: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows that agree in the first ``key_columns`` columns of sorted batches.

    Only the run being read is held in memory.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(key_columns)]
        new = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
        new[0] = last is None or any(key[0] != x for key, x in zip(keys, last, strict=True))
        cuts = np.flatnonzero(new)
        if len(cuts) and held:
            if cuts[0]:
                held.append(batch.slice(0, int(cuts[0])))
            yield joined(held)
            held = []
        elif not len(cuts):
            held.append(batch)
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(int(start), int(stop - start))
        if len(cuts):
            held = [batch.slice(int(cuts[-1]))]
        last = [key[-1] for key in keys]
    if held:
        yield joined(held)


def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One batch with the rows of all parts."""
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
