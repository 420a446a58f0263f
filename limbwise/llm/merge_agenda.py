"""Byte-pair encoding (BPE) merges of characters into vocabulary pieces, in score order.

A segment's merge candidates are the adjacent symbol pairs that form a piece. The highest-scoring
pair (leftmost on a tie) is merged and the two resulting pairs are added, until none remain.
Word-sized segments store their candidates as the rows of one array, for vectorized processing.
Scanning a row takes linear time, so longer segments use a heap instead.
"""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pandas as pd

from limbwise.llm.arrays import to_binary_array, bounds_of
from limbwise.llm.segments import TOKEN_ID

_MAX_ROW_WIDTH = 32
_NO_SYMBOL = -1


class BpeMerger:
    """BPE encoder built from per-piece ``ids`` and ``scores``, plus byte-fallback ids."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ) -> None:
        self._ids, self._byte_ids = ids, byte_ids
        self._costs = {piece: -score for piece, score in scores.items()}
        characters = [piece for piece in ids if len(piece) == 1]
        self._character_ids = np.full(0x110000, _NO_SYMBOL, np.int32)
        self._character_ids[list(map(ord, characters))] = [
            ids[piece] for piece in characters
        ]
        pairs = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: piece
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # A trailing sentinel entry covers all pairs that do not form a piece.
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ids = np.array([*map(ids.get, pairs.values()), _NO_SYMBOL])
        self._pair_costs = np.array(
            [*map(self._costs.get, pairs.values()), np.inf], np.float32
        )

    def encode(self, segments: list[str]) -> list[bytes]:
        """Return the token ids of each segment as packed ``TOKEN_ID`` values."""
        lengths = np.fromiter(map(len, segments), np.intp, len(segments))
        # Pad every row with a trailing empty slot so that no pair spans two rows.
        width = min(lengths.max(initial=0), _MAX_ROW_WIDTH) + 1
        code_points = np.array(segments, f"U{width}").view(np.uint32).reshape(-1, width)
        symbols = self._character_ids[code_points].astype(np.int64)
        symbols[np.arange(width) >= lengths[:, None]] = _NO_SYMBOL
        needs_heap = (lengths >= width) | (
            (symbols != _NO_SYMBOL).sum(axis=1) < lengths
        )
        symbols[needs_heap] = _NO_SYMBOL

        self._merge_rows(symbols)
        is_token = symbols != _NO_SYMBOL
        ids = to_binary_array(
            symbols[is_token].astype(TOKEN_ID), bounds_of(is_token.sum(axis=1))
        )
        encoded = ids.to_numpy(zero_copy_only=False).tolist()
        for row in needs_heap.nonzero()[0]:
            encoded[row] = self._spelled(self._merge_by_heap(segments[row]))
        return encoded

    def _merge_rows(self, table: np.ndarray) -> None:
        """Merge the ids in each row in place. A merged symbol keeps its first character's index."""
        symbols, width = table.ravel(), table.shape[1]
        prev_idx, next_idx = (
            np.roll(np.arange(table.size), shift) for shift in (1, -1)
        )
        cost_matrix = np.full(table.shape, np.inf, np.float32)
        costs = cost_matrix.ravel()
        merged = np.empty_like(symbols)
        active_rows = np.arange(len(table))
        changed = (symbols != _NO_SYMBOL).nonzero()[0]
        while len(active_rows):
            pair_idx = self._pairs.get_indexer(
                symbols[changed] << 32 | symbols[next_idx[changed]]
            )
            costs[changed], merged[changed] = (
                self._pair_costs[pair_idx],
                self._pair_ids[pair_idx],
            )
            best_idx = active_rows * width + cost_matrix[active_rows].argmin(axis=1)
            can_merge = costs[best_idx] < np.inf
            active_rows = active_rows[can_merge]
            left = best_idx[can_merge]
            right = next_idx[left]
            symbols[left], symbols[right], costs[right] = (
                merged[left],
                _NO_SYMBOL,
                np.inf,
            )
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            changed = np.concatenate((prev_idx[left], left))

    def _merge_by_heap(self, segment: str) -> list[str]:
        """Return a segment's merged symbols. Supports any length and unknown characters."""
        costs, size = self._costs, len(segment)
        symbols = [*segment, ""]
        pairs = enumerate(map(add, segment, segment[1:]))
        heap = [(costs[pair], left, pair) for left, pair in pairs if pair in costs]
        heapify(heap)
        while heap:
            _, left, merged = heappop(heap)
            right = left + len(symbols[left])
            end = left + len(merged)
            if right + len(symbols[right]) != end or right == end:
                continue  # Stale entry: one of its symbols has already been merged.
            symbols[left], symbols[right] = merged, ""
            if end < size and (pair := merged + symbols[end]) in costs:
                heappush(heap, (costs[pair], left, pair))
            if left:
                prev_idx = left - 1
                while not symbols[prev_idx]:
                    prev_idx -= 1
                if (pair := symbols[prev_idx] + merged) in costs:
                    heappush(heap, (costs[pair], prev_idx, pair))
        return list(filter(None, symbols))

    def _spelled(self, symbols: list[str]) -> bytes:
        ids = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return np.array(ids, TOKEN_ID).tobytes()
