"""Reading document texts from Arrow batches in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at a time by one Python worker. NumPy temporaries take tens of bytes a text byte, so
# this bounds a worker's memory; one longer document is handled alone.
PIECE_BYTES = 1 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one UTF-8 byte array and the offsets of its rows (one more than rows);
    null rows are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, in batches whose ``column`` holds about ``PIECE_BYTES`` and which
    have ``rows`` rows at most, if given."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows, start + (rows or batch.num_rows))
            yield batch.slice(start, stop - start)
            start = stop
