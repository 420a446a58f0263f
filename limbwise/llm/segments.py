"""Fast corpus tokenisation that encodes each distinct word only once.

With both vocabulary types, a text has boundaries that no token can cross. Splitting there gives
short *segments*, most of which recur in a corpus. Arrow deduplicates each batch's segments, they
are looked up in a bounded cache, and only the cache misses are encoded.
"""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from limbwise.llm.arrays import to_binary_array, flatten_bytes, slice_by_bytes

TOKEN_ID = np.dtype("<u4")
SLICE_BYTES = 2**21
CACHE_BYTES = 96 * 2**20

_ENTRY_OVERHEAD_BYTES = 130
_ENCODE_BYTES = 2**15


class SegmentEncoder(ABC):
    """Base tokenizer. Subclasses define where text can be split and how to encode a segment."""

    def __init__(self, cache_bytes: int = CACHE_BYTES) -> None:
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0
        self._cache_limit = cache_bytes

    @abstractmethod
    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs whose two sides can be encoded independently."""

    @abstractmethod
    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """Return each segment's token ids as packed ``TOKEN_ID`` values."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut(data)
        is_boundary[text_offsets] = True
        segment_offsets = is_boundary.nonzero()[0]
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(TOKEN_ID),
            id_offsets[segment_offsets.searchsorted(text_offsets)] // TOKEN_ID.itemsize,
        )

    def _look_up(self, distinct_segments: pa.Array) -> pa.Array:
        keys = distinct_segments.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._cache.get, keys), object, len(keys))
        miss_indices = np.equal(encoded, None).nonzero()[0]
        uncached = distinct_segments.take(miss_indices)
        for batch in slice_by_bytes(uncached, _ENCODE_BYTES):
            indices = miss_indices[batch]
            ids = self.encode_segments(
                [key.decode(errors="replace") for key in keys[indices]]
            )
            encoded[indices] = np.array(ids, object)
            if self._cached_bytes > self._cache_limit:
                self._cache, self._cached_bytes = {}, 0
            self._cache.update(zip(keys[indices], ids))
            self._cached_bytes += (
                uncached[batch].nbytes
                + sum(map(len, ids))
                + _ENTRY_OVERHEAD_BYTES * len(ids)
            )
        return pa.array(encoded, pa.large_binary())
