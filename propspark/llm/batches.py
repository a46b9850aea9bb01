"""Record batches cut by the size of their texts, so that long texts don't add up in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts in ``column`` have about ``size`` bytes together; a longer text comes alone."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64) + 64
        part = np.cumsum(lengths) // size
        ends = np.flatnonzero(np.r_[part[1:] != part[:-1], True]) + 1 if len(part) else []
        start = 0
        for end in map(int, ends):
            yield batch.slice(start, end - start)
            start = end
