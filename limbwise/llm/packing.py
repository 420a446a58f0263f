"""Pack documents into training sequences using best-fit decreasing bin packing.

Concatenating documents and splitting at fixed lengths needs no padding but fragments most of them.
Here only documents longer than the window are split, into full windows and a remainder. The chunks
are placed longest first, each into the open window with the least remaining capacity that fits it.

Texts are randomly partitioned into groups of thousands, which is enough for best fit to leave
almost no padding. Each group is tokenised and packed in one task, so token ids are never shuffled.

Each text is tokenised in full within one task, regardless of length. Other columns are ignored,
whatever their names, and empty input produces no chunks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.llm.arrays import (
    to_binary_array,
    bounds_of,
    concat_ranges,
    slice_by_bytes,
)
from limbwise.llm.byte_pairs import HuggingFaceEncoder
from limbwise.llm.frames import (
    limit_arrow_batches,
    cache_per_worker,
    get_num_partitions,
    text_or_empty,
)
from limbwise.llm.segments import CACHE_BYTES, SLICE_BYTES, TOKEN_ID, SegmentEncoder
from limbwise.settings import require_positive

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    window: int,
    end_id: int,
    group_bytes: int = 16 * 2**20,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and pack into sequences of up to ``window`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` within the document's ``doc_tokens``
    tokens, its ``length``, its ``ids`` as little-endian 32-bit integers, a unique but
    non-consecutive ``sequence_id``, and its ``offset`` in that sequence. Chunks in a sequence are
    contiguous. Only ``doc_id`` and ``text`` are read.

    A null or empty text yields only ``end_id``. Duplicate rows are each packed, and chunks of equal
    length are placed in ``doc_id`` order. Each task receives about ``group_bytes`` of text, or more
    once ``MAX_TASKS`` is reached, and buffers at most about that many tokens. Each Python worker
    caches ``cache_bytes`` of encoded words, even while idle; lower values trade speed for memory.
    """
    require_positive(window=window, group_bytes=group_bytes)
    limit_arrow_batches(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_factory = partial(
        HuggingFaceEncoder, tokenizer_json, cache_bytes=cache_bytes
    )
    slice_bytes = min(SLICE_BYTES, cache_bytes // 32)
    get_encoder = cache_per_worker(docs.sparkSession, encoder_factory)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _tokenise_and_split(batch[row_slice], get_encoder(), window, end_id)
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], slice_bytes)
        )
        next_sequence_id = TaskContext.get().partitionId() << 32
        for group in _batch_by_tokens(chunks, group_bytes):
            windows, offsets = best_fit_decreasing(group["length"].to_numpy(), window)
            packed = group.append_column(
                "sequence_id", pa.array(next_sequence_id + windows)
            )
            yield from packed.append_column("offset", pa.array(offsets)).to_batches()
            next_sequence_id += int(windows.max()) + 1
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text") + 1)).first()
    num_partitions = get_num_partitions(
        docs.sparkSession, (total_bytes or 0) // group_bytes + 1
    )
    # Salt with the input partition id to spread duplicate ids. Sort so retries are deterministic.
    return (
        texts.withColumn("origin", F.spark_partition_id())
        .repartition(num_partitions, "doc_id", "origin")
        .drop("origin")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, f"doc_id {texts.dtypes[0][1]}, {_PIECE_SCHEMA}")
    )


def assemble_sequences(chunks: DataFrame, *, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its ``ids``, unpadded ``length`` and ``documents``.

    Sequences are padded to ``window``, unless their length is already a power of two.
    ``documents`` lists the ``offset`` and ``doc_id`` of each chunk, for attention masks.
    """
    length, parts = F.col("length"), F.col("parts")
    pad_length = (
        F.when(F.bit_count(length) == 1, 0).otherwise(window - length).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            ),
        )
        .select(
            "sequence_id",
            F.concat(token_ids, padding).alias("ids"),
            length,
            F.transform(parts, lambda part: part.dropFields("ids")).alias("documents"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based window index and offset for each chunk of 1 to ``capacity`` tokens."""
    windows = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_windows = _CapacitySegmentTree(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        windows[chunk], offsets[chunk] = window, capacity - remaining
        if remaining > length:
            open_windows.put(window, remaining - length)
    return windows, offsets


class _CapacitySegmentTree:
    """A max segment tree that indexes open windows by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def put(self, window: int, remaining: int) -> None:
        """Add a window with the given remaining capacity."""
        self._by_room.setdefault(remaining, []).append(window)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window and its remaining capacity, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        window = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._set_leaf(remaining, 0)
        return window, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _tokenise_and_split(
    docs: pa.RecordBatch, encoder: SegmentEncoder, window: int, end_id: int
) -> pa.RecordBatch:
    ids, bounds = encoder.encode(docs["text"])
    ids = np.insert(ids, bounds[1:], end_id)
    doc_tokens = np.diff(bounds) + 1
    chunk_counts = -(-doc_tokens // window)
    doc_indices = np.arange(len(docs)).repeat(chunk_counts)
    starts = window * concat_ranges(0, chunk_counts)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, bounds_of(lengths)).cast(pa.binary()),
        }
    )


def _batch_by_tokens(
    chunks: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    """Yield tables of at most about ``target_tokens`` tokens, regardless of partition size."""
    buffer, num_tokens = [], 0
    for batch in chunks:
        buffer.append(batch)
        num_tokens += batch["length"].to_numpy().sum()
        if num_tokens >= target_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
