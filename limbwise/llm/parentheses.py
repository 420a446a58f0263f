"""Balanced-parentheses forest encoding with a range min-max tree (Navarro and Sadakane, 2014).

A depth-first traversal opens a parenthesis on entering a node and closes it on leaving. The
*excess* at a position is the number of unclosed parentheses. Each block of positions stores its
minimum and maximum excess, as does a segment tree over the blocks, so a search skips blocks that
cannot contain its target. All queries are vectorised over arrays of positions.
"""

import numpy as np

from limbwise.llm.arrays import bounds_of

_BLOCK_SIZE = 32


class BalancedParentheses:
    """A balanced sequence, built from a boolean array that is true at each opening parenthesis."""

    def __init__(self, is_open: np.ndarray) -> None:
        self._blocks = num_blocks = 1 << (len(is_open) // _BLOCK_SIZE).bit_length()
        bits = np.zeros(num_blocks * _BLOCK_SIZE, bool)
        bits[: len(is_open)] = is_open
        deltas = np.where(bits, np.int8(1), np.int8(-1)).reshape(
            num_blocks, _BLOCK_SIZE
        )
        self._within = deltas.cumsum(axis=1, dtype=np.int8)
        self._before = bounds_of(self._within[:, -1])[:-1]
        self._least = _build_segment_tree(
            self._before + self._within.min(axis=1), np.minimum
        )
        self._greatest = _build_segment_tree(
            self._before + self._within.max(axis=1), np.maximum
        )
        self._leaf_words = np.packbits(
            bits & ~np.roll(bits, -1), bitorder="little"
        ).view("<u4")
        self._leaves_before = bounds_of(np.bitwise_count(self._leaf_words))

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Count the unclosed parentheses immediately after each position."""
        return self._before[positions // _BLOCK_SIZE] + self._within.ravel()[positions]

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses up to and including each position."""
        return (self.excess(positions) + positions + 1) // 2

    def rank_leaf(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as ``()``, that start before each position."""
        block, offset = np.divmod(positions, _BLOCK_SIZE)
        preceding_bits = self._leaf_words[block] & ((1 << offset) - 1)
        return self._leaves_before[block] + np.bitwise_count(preceding_bits)

    def find_close(self, open_positions: np.ndarray, ancestor: int = 0) -> np.ndarray:
        """Return the closing position of each node, or of the node ``ancestor`` levels above it."""
        return self._search_forward(
            open_positions, self.excess(open_positions) - 1 - ancestor
        )

    def _search_forward(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the next position whose excess equals the target. A match must exist."""
        block, offset = np.divmod(positions, _BLOCK_SIZE)
        matches = self._scan(block, offset, targets)
        unmatched = (matches < 0).nonzero()[0]
        targets = targets[unmatched]
        block = self._next_block(block[unmatched], targets)
        matches[unmatched] = self._scan(block, np.full(len(unmatched), -1), targets)
        return matches

    def _scan(
        self, block: np.ndarray, after_offset: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        hits = self._within[block] == (targets - self._before[block])[:, None]
        hits &= np.arange(_BLOCK_SIZE) > after_offset[:, None]
        return np.where(hits.any(axis=1), block * _BLOCK_SIZE + hits.argmax(axis=1), -1)

    def _next_block(self, block: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Ascend until a right sibling covers the target, then descend to its first match."""

        def contains_target(node: np.ndarray) -> np.ndarray:
            return (self._least[node] <= targets) & (targets <= self._greatest[node])

        node, found = block + self._blocks, np.zeros(len(block), bool)
        for _ in range(self._blocks.bit_length()):
            move_right = ~found & (node % 2 == 0) & contains_target(node | 1)
            found |= move_right
            node = np.where(found, node + move_right, node // 2)
        for _ in range(self._blocks.bit_length()):
            node = np.where(node < self._blocks, 2 * node, node)
            node += ~contains_target(node)
        return node - self._blocks


def _build_segment_tree(leaves: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Build a complete binary tree in heap order: node ``k`` has children ``2k`` and ``2k+1``."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(combine(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])
