"""Utilities for processing Arrow text batches in chunks, so task memory scales with chunk size, not batch size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_SIZE = 1 << 20


def iter_chunks(sizes: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to at most ``chunk_size`` plus the size of one row."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_size
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    ):
        yield slice(start, stop)


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about 1 MiB each, without splitting any text."""
    return iter_chunks(pc.binary_length(texts))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``len(values) + 1`` offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Invert :func:`to_byte_buffer` without copying. ``dtype`` must be the large string or large binary type."""
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``values``."""
    lookup_table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def prefix_sum(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals
