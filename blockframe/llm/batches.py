"""Bounded portions of Arrow batches for operators that work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from blockframe.functions.portions import portions


__all__ = ["groups", "portions"]


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` as tables that hold every row of the keys in them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))  # where the batch's last key starts
        if last or (held and held[-1].column(key)[-1].as_py() != keys[-1]):
            held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
