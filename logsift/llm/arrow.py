"""Small helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows turned into Python objects at once, which bounds a task's memory.
SLICE_ROWS = 256


def row_slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The named columns of each batch as lists, ``SLICE_ROWS`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield tuple(part.column(c).to_pylist() for c in columns)
