"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_ROW_OVERHEAD_BYTES = 16


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, end to end, and the bounds between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, with bounds counted in elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def slice_by_bytes(values: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive rows that hold at most ``size`` bytes together, or one row that holds more."""
    return slice_by_weight(
        np.diff(flatten_bytes(values)[1]) + _ROW_OVERHEAD_BYTES, size
    )


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive items that weigh at most ``size`` together, or one item that weighs more."""
    bounds, start = bounds_of(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, followed by where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, followed by where the last ends."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    return changes.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. For hashes, this is quicker than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_bounds(ordered)[:-1]]


def group_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """The batches of each run of rows that agree on a numeric column, without holding a run."""
    parts = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_bounds(batch[column].to_numpy()))
    )
    return (run for _, run in groupby(parts, lambda part: part[column][0]))


def combine_hashes(seed: int, *hashes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per position from several, in which their order and the seed matter."""
    result = np.full(len(hashes[0]), seed, np.uint64) * GOLDEN_RATIO_64
    for part in hashes:
        result ^= part
        result *= GOLDEN_RATIO_64
        result ^= result >> np.uint64(32)
    return result
