"""Groups of consecutive rows for functions that read a partition as a stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 1 << 19  # texts of about this size in all are taken at a time


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about half a megabyte in all; a longer one is alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
        for first, end in zip([0, *cuts], [*cuts, len(batch)]):
            if first < end:
                yield batch.slice(first, end - first)


def consecutive_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal keys as one table; only one run is held at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key)
        starts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for first, end in zip(starts, starts[1:]):
            part = batch.slice(first, end - first)
            if held and held[-1].column(key)[0] != part.column(key)[0]:
                yield pa.Table.from_batches(held)
                held = []
            if len(part):
                held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of about one batch each that never part rows with equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key)
        if held and held[-1].column(key)[0] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = len(batch) - 1
        while last and keys[last - 1] == keys[-1]:
            last -= 1
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
