"""Arrow batches of texts, cut so that numpy work on them stays small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def blocks(batches: Iterable[pa.RecordBatch], text: str, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of ``text``; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False))
        first, before = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            first, before = last, int(ends[last - 1])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column without nulls, and the offsets of its values."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]
