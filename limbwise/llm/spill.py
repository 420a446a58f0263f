"""Arrays, buffers and a priority queue that spill to disk, for tasks whose data may exceed memory.

As in Spark, spill files are written to the executor's local directories and scoped to one task.
They are anonymous temporary files, deleted with their arrays, so a retried task recreates them.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

from limbwise.llm.arrays import bounds_of, concat_ranges

# A columnar batch of integer records, with one array per field.
Records = Sequence[np.ndarray]


@dataclass(frozen=True)
class MemoryLimits:
    """Per-task limits on in-memory array length and the number of items processed per block."""

    resident_items: int = 2**22
    block_items: int = 2**16

    def zeros(
        self, length: int, dtype: DTypeLike, num_rows: int | None = None
    ) -> np.ndarray:
        """Allocate a zeroed 1-D or 2-D array, memory-mapped if ``length`` exceeds the limit."""
        shape = (length,) if num_rows is None else (num_rows, length)
        if length <= self.resident_items:
            return np.zeros(shape, dtype)
        with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def regrouped(self, blocks: Iterable[Records], length: int) -> Iterable[Records]:
        """Order records for locality when their first field indexes an array of this length.

        If the array fits in memory, any order works. Otherwise, the records are range-partitioned
        through a ``PartitionedSpillBuffer``.
        """
        if length <= self.resident_items:
            return blocks
        spill_buffer = PartitionedSpillBuffer(length, self)
        for records in blocks:
            spill_buffer.add(records)
        return spill_buffer

    def blocks(self, length: int) -> list[slice]:
        """Split ``length`` items into slices of at most one block each."""
        step = self.block_items
        return [
            slice(start, min(start + step, length)) for start in range(0, length, step)
        ]

    def bounds_of(self, lengths: np.ndarray) -> np.ndarray:
        """Return the start offsets of consecutive segments of these lengths, then the final end."""
        bounds = self.zeros(len(lengths) + 1, np.int64)
        for block in self.blocks(len(lengths)):
            bounds[1:][block] = bounds[block.start] + lengths[block].cumsum()
        return bounds


class PartitionedSpillBuffer:
    """A read-once buffer of records, range-partitioned by the array index in their first field.

    Each partition covers a range of the array that fits in memory, so readers scan it sequentially
    and avoid random I/O. Records are spilled in sorted runs, and each partition of a run is read
    in one piece.
    """

    def __init__(self, length: int, memory: MemoryLimits) -> None:
        self._memory = memory
        self._stretches = length // memory.resident_items + 1
        self._file = tempfile.SpooledTemporaryFile(
            memory.resident_items, dir=_get_spill_dir()
        )
        self._buffer: list[np.ndarray] = []
        self._runs: list[np.ndarray] = []
        self._fields = 0

    def __bool__(self) -> bool:
        return bool(self._buffer or self._runs)

    def __iter__(self) -> Iterator[Records]:
        self._spill()
        with self._file as file:
            read_buffer = bytearray()
            for partition_id in range(self._stretches):
                for offsets in self._runs:
                    file.seek(offsets[partition_id])
                    read_buffer += file.read(
                        offsets[partition_id + 1] - offsets[partition_id]
                    )
                    if len(read_buffer) >= 8 * self._memory.block_items:
                        yield self._records(read_buffer)
                        read_buffer = bytearray()
            if read_buffer:
                yield self._records(read_buffer)
        self._runs.clear()

    def add(self, records: Records) -> None:
        """Append a batch of records. All batches must have the same number of fields."""
        if len(records[0]):
            self._fields = len(records)
            self._buffer.append(np.stack(records, axis=1, dtype=np.int64))
            if (
                sum(batch.size for batch in self._buffer)
                > self._memory.resident_items // 4
            ):
                self._spill()

    def _records(self, data: bytearray) -> Records:
        return np.frombuffer(data, np.int64).reshape(-1, self._fields).T

    def _spill(self) -> None:
        if not self._buffer:
            return
        records, self._buffer = np.concatenate(self._buffer), []
        partition_ids = records[:, 0] // self._memory.resident_items
        partition_bytes = (
            np.bincount(partition_ids, minlength=self._stretches) * records.strides[0]
        )
        self._runs.append(self._file.tell() + bounds_of(partition_bytes))
        self._file.write(
            records.take(stable_argsort(partition_ids, self._stretches), axis=0)
        )


class SpillingQueue:
    """A disk-backed monotone priority queue, FIFO within each priority.

    An item is a column of ``width`` 64-bit integers. The item count per priority is given up front,
    so an item's dequeue position is known when it is pushed. Positions are split into pages. Only
    the current page is kept in order; items for later pages are buffered, appended to their page's
    range of ``items``, and read back in one piece. Once the queue is drained, ``items`` holds all
    items in dequeue order.
    """

    def __init__(self, sizes: np.ndarray, memory: MemoryLimits, width: int = 1) -> None:
        self._next_turn = memory.bounds_of(sizes)
        self.total = int(self._next_turn[-1])
        self.served = 0
        self.items = memory.zeros(self.total, np.int64, width)
        self._page_size = memory.block_items
        self._page_start = 0
        self._present = np.zeros(self._page_size + 1, bool)
        self._buffer: list[tuple[np.ndarray, np.ndarray]] = []
        self._buffered = 0
        self._spilled_places = memory.zeros(self.total, np.int32)
        self._spill_ends = np.arange(0, self.total + 1, self._page_size)

    def push(
        self, priorities: np.ndarray, counts: np.ndarray, items: np.ndarray
    ) -> None:
        """Enqueue items grouped by distinct ascending priorities, with group sizes ``counts``."""
        positions = concat_ranges(self._next_turn[priorities], counts)
        self._next_turn[priorities] += counts
        num_in_page = positions.searchsorted(self._page_start + self._page_size)
        self._place(positions[:num_in_page] - self._page_start, items[:, :num_in_page])
        if num_in_page < len(positions):
            self._buffer.append((positions[num_in_page:], items[:, num_in_page:]))
            self._buffered += len(positions)
            if self._buffered >= self._page_size // 2:
                self._spill()

    def front(self) -> np.ndarray:
        """Peek at the leading items that no later push can precede."""
        count = self._present[self.served - self._page_start :].argmin()
        return self.items[:, self.served : self.served + count]

    def advance(self, count: int) -> None:
        """Dequeue the first ``count`` items returned by ``front``."""
        self.served += count
        if self.served == self._page_start + self._page_size:
            self._spill()
            self._page_start = self.served
            self._present[:] = False
            spilled = slice(
                self.served, self._spill_ends[self.served // self._page_size]
            )
            self._place(
                self._spilled_places[spilled].astype(np.intp),
                self.items[:, spilled].copy(),
            )

    def priorities(self, positions: slice) -> np.ndarray:
        """Return the priorities of a slice of ``items``. All items must have been pushed."""
        low, high = self._next_turn.searchsorted(
            [positions.start, positions.stop - 1], "right"
        )
        ends = np.minimum(self._next_turn[low : high + 1], positions.stop)
        return np.arange(low, high + 1).repeat(np.diff(ends, prepend=positions.start))

    def _place(self, page_offsets: np.ndarray, items: np.ndarray) -> None:
        for row, values in zip(self.items[:, self._page_start :], items):
            row[page_offsets] = values
        self._present[page_offsets] = True

    def _spill(self) -> None:
        if not self._buffer:
            return
        positions, items = map(np.hstack, zip(*self._buffer))
        page_ids = positions // self._page_size
        page_offsets = positions - page_ids * self._page_size
        if len(self._buffer) > 1:
            order = stable_argsort(page_ids, len(self._spill_ends))
            items = items.take(order, axis=1)
            page_offsets = page_offsets[order]
        self._buffer, self._buffered = [], 0
        counts = np.bincount(page_ids, minlength=len(self._spill_ends))
        targets = concat_ranges(self._spill_ends, counts)
        for row, values in zip(
            [*self.items, self._spilled_places], [*items, page_offsets]
        ):
            row[targets] = values
        self._spill_ends += counts


def stable_argsort(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return a stable ``argsort`` of keys below ``limit``, using the fastest NumPy method."""
    if limit <= 2**16:
        return keys.astype(np.min_scalar_type(limit - 1)).argsort(kind="stable")
    shift = len(keys).bit_length()
    packed = keys.astype(np.int64) << shift | np.arange(len(keys))
    packed.sort()
    return packed & (1 << shift) - 1


def _get_spill_dir() -> str | None:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return local_dirs[os.getpid() % len(local_dirs)] or None
