"""Align two tokenizations of one string using merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of end offsets traces a path through a grid, where cell ``(i, j)``
means that token ``i`` of one tokenization overlaps or touches token ``j`` of the other. The path
crosses each diagonal ``i + j = d`` once, at a point that binary search finds without merging.
Evenly spaced diagonals therefore split it into independent *segments* of equal work, regardless of
token lengths. All segments are then processed together with vectorized array operations.
"""

from typing import NamedTuple

import numpy as np


class TokenOverlaps(NamedTuple):
    """Indices ``a`` and ``b`` of the token pairs whose byte ranges overlap, in order.

    ``closes`` flags the last pair of each group, where both tokens end at the same offset.
    """

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray


def find_diagonal_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count how many of the first ``d`` merged offsets are from ``a_ends``.

    On a tie, ``a_ends`` comes first.
    """
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := (low < high).nonzero()[0]):
        mid = (low[active] + high[active]) // 2
        take_a = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[take_a]] = mid[take_a] + 1
        high[active[~take_a]] = mid[~take_a]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_size: int
) -> TokenOverlaps:
    """Find overlapping tokens by merging two arrays of end offsets.

    Both arrays must be positive and strictly increasing, and must end at the same offset.
    """
    num_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, num_steps, segment_size)
    i = find_diagonal_splits(a_ends, b_ends, diagonals)
    a_indices = np.empty((segment_size, len(diagonals)), np.int32)
    is_tie = np.empty(a_indices.shape, bool)
    for step in range(segment_size):
        a_end = a_ends.take(i, mode="clip")
        b_end = b_ends.take(diagonals + step - i, mode="clip")
        a_indices[step], is_tie[step] = i, a_end == b_end
        i += a_end <= b_end
    return _concat_path_segments(
        a_indices.T.ravel()[:num_steps], is_tie.T.ravel()[:num_steps]
    )


def _concat_path_segments(a_indices: np.ndarray, is_tie: np.ndarray) -> TokenOverlaps:
    """Combine the cells of all path segments, allowing groups to span segment boundaries.

    The cell after a tie, which may start the next segment, is dropped as its tokens only touch.
    """
    steps = np.append(True, ~is_tie)[:-1].nonzero()[0]
    a = a_indices[steps]
    return TokenOverlaps(a, (steps - a).astype(np.int32), is_tie[steps])
