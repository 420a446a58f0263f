"""Shingle sets, MinHash signatures, and a sequential Bayesian test for signature pairs.

A signature stores one byte of each minimum hash, so two sets with Jaccard similarity ``s`` match at
a position with probability ``s + (1 - s) / 256``. The test follows Satuluri and Parthasarathy
(2012): compare positions in batches, and prune a pair once the posterior probability that it meets
the threshold falls below the configured miss (false negative) probability.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from limbwise.llm.arrays import (
    bounds_of,
    combine_hashes,
    distinct,
    concat_ranges,
    run_bounds,
)
from limbwise.settings import require_positive

_SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words, with Jaccard threshold ``percent``.

    A signature has enough bands of ``band_rows`` positions that a pair at the threshold shares no
    band with probability at most ``miss_probability``. More rows per band give fewer false
    positive candidates, which matters in a large corpus, at the cost of longer signatures. The
    sequential test is evaluated after every ``batch`` positions.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch: int = 32

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words, rows=self.band_rows, batch=self.batch
        )
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                f"the threshold and miss probability must be proper shares: {self!r}"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_mismatch_prob = 1 - self._agreement**self.band_rows
        return math.ceil(math.log(self.miss_probability, band_mismatch_prob))

    @property
    def length(self) -> int:
        """The signature length in bytes."""
        return self.bands * self.band_rows

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its signature as a row of bytes."""
        vocabulary, columns, offsets = _extract_shingles(texts, self.shingle_words)
        words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*words, b""]), np.uint64
        )
        shingle_hashes = combine_hashes(0, *[word_hashes[column] for column in columns])
        shingle_sets = [
            distinct(hashes) for hashes in np.split(shingle_hashes, offsets[1:-1])
        ]
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        return sizes, self._signatures(np.concatenate(shingle_sets), sizes)

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the probability of meeting the threshold, given a uniform prior on the match rate.

        This is the upper tail of a beta distribution, written as a binomial sum.
        """
        trials = num_compared + 1
        log_odds = math.log(self._agreement / (1 - self._agreement))
        log_p_zero = trials * math.log1p(-self._agreement)
        log_terms = (
            math.log(math.comb(trials, k)) + k * log_odds + log_p_zero
            for k in range(matches + 1)
        )
        return sum(map(math.exp, log_terms))

    def schedule(self) -> list[tuple[slice, int]]:
        """Return each batch's signature slice and the minimum cumulative match count to pass it."""
        steps, min_matches = [], 0
        for start in range(0, self.length, self.batch):
            end = min(start + self.batch, self.length)
            while (
                min_matches < end
                and self.posterior(min_matches, end) < self.miss_probability
            ):
                min_matches += 1
            steps.append((slice(start, end), min_matches))
        return steps

    @property
    def _agreement(self) -> float:
        return (self.percent + (100 - self.percent) / 256) / 100

    def _signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute signatures, permuting the shingle hashes with one odd multiplier per position."""
        multipliers = _to_odd_uint32(
            combine_hashes(1, *[np.arange(self.length, dtype=np.uint64)] * 2)
        )
        text_indices = np.arange(len(sizes)).repeat(sizes)
        min_hashes = np.full((len(sizes), self.length), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            values, starts = (
                _to_odd_uint32(hashes[batch]),
                run_bounds(text_indices[batch])[:-1],
            )
            minima = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
            rows = text_indices[batch][starts]
            min_hashes[rows] = np.minimum(min_hashes[rows], np.transpose(minima))
        return (min_hashes >> 1).astype(np.uint8)


def run_sequential_test(
    schedule: list[tuple[slice, int]],
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and match counts of signature pairs that pass a ``MinHash.schedule``."""
    candidates = np.arange(len(left))
    matches = np.zeros(len(left), np.int32)
    for positions, min_matches in schedule:
        is_match = (
            signatures[left[candidates], positions]
            == signatures[right[candidates], positions]
        )
        matches += is_match.sum(axis=1, dtype=np.int32)
        candidates = candidates[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return candidates, matches


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are compared by words, not by hash."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        vocabulary, (shingle_ids, *other_columns), offsets = _extract_shingles(
            texts, shingle_words
        )
        for column in other_columns:
            combined_ids = shingle_ids.astype(np.int64) * (len(vocabulary) + 1) + column
            shingle_ids = pa.array(combined_ids).dictionary_encode().indices.to_numpy()
        shingle_sets = [distinct(ids) for ids in np.split(shingle_ids, offsets[1:-1])]
        self._sizes = np.fromiter(map(len, shingle_sets), np.int64)
        self._members, self._bounds = np.concatenate(shingle_sets), bounds_of(
            self._sizes
        )
        self._marked = np.zeros(len(shingle_ids) + 1, bool)

    def reach(
        self, percent: int, text_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate's Jaccard similarity to a text is at least ``percent``.

        The text and every candidate must contain at least one word.
        """
        shingle_ids = self._members[
            self._bounds[text_index] : self._bounds[text_index + 1]
        ]
        sizes = self._sizes[candidates]
        self._marked[shingle_ids] = True
        is_shared = self._marked[
            self._members[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marked[shingle_ids] = False
        intersection_sizes = np.add.reduceat(
            is_shared, bounds_of(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= percent * (
            len(shingle_ids) + sizes - intersection_sizes
        )


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, a word id array per shingle position, and per-text shingle offsets.

    A text with too few words yields one shingle, padded with the id ``len(vocabulary)``. A text
    with no words yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    word_offsets = word_lists.offsets.to_numpy()
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    offsets = bounds_of(shingle_counts)
    word_ids = words.indices.to_numpy()
    columns = [
        word_ids.take(starts + position, mode="clip")
        for position in range(shingle_words)
    ]
    for position, column in enumerate(columns):
        column[offsets[:-1][(word_counts > 0) & (word_counts <= position)]] = len(
            words.dictionary
        )
    return words.dictionary, columns, offsets


def _to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
