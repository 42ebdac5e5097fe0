"""Bounded portions of Arrow batches for work that holds many Python objects per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 4 << 20


def portions(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``text`` column holds about ``size`` bytes; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + size, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
