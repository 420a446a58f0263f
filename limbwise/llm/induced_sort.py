"""Suffix and longest common prefix (LCP) arrays of one shard, by external-memory induced sorting.

The algorithm follows Bingmann, Fischer and Osipov (2013). A suffix is *L-type* (``falls``) if it is
greater than the next, and *S-type* otherwise; an *LMS* suffix (``valley``) is an S-type suffix that
follows an L-type one. Given the sorted LMS suffixes, one pass through a disk-backed priority queue
induces all L-type suffixes and a second all S-type ones. The LMS suffixes are sorted by recursing
on the ranks of the LMS substrings.

The queues hold *suffix tuples*: a position, an LCP length, and the runs of symbols that precede the
suffix, back to the previous LMS position. Induction therefore does not read the text, except to
refill the rare tuple that could not hold all those runs. Every other lookup by position is first
partitioned through an on-disk spill buffer. As a result, the large memory-mapped arrays are read
and written in contiguous ranges, and only tables with an entry per symbol need random access.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np

from limbwise.llm.arrays import concat_ranges, run_bounds
from limbwise.llm.spill import (
    MemoryLimits,
    PartitionedSpillBuffer,
    Records,
    SpillingQueue,
    stable_argsort,
)

_COMMON_BITS = 16
MAX_DEPTH = 2**_COMMON_BITS - 1
_CARRIED_RUNS = 9

# Suffix keys, and a matrix with one column per suffix tuple. The first row packs the position and
# the LCP with the preceding suffix; the remaining rows come from ``_Level.carried``.
Seeds = tuple[np.ndarray, np.ndarray]
Neighbours = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_suffix_array_blocks(
    text: np.ndarray, alphabet_size: int, depth: int, memory: MemoryLimits
) -> Iterator[Neighbours]:
    """Yield blocks of the suffix array of a text whose symbols are below ``alphabet_size``.

    Each block holds the suffix positions, the positions of their predecessors in sorted order, and
    the LCP of each such pair, capped at ``depth``.
    """
    if len(text) == 0:
        return
    level = _Level(text, alphabet_size, memory)
    descending = level.induce(_sort_lms_suffixes(level, depth), depth, measure=True)[0]
    level.complete(descending, depth)
    yield from _unpack_neighbours(descending[::-1], memory)


class _Level:
    """The text at one recursion level, preprocessed for induced sorting.

    A suffix's key encodes its first symbol, its type (L or S), and that symbol's repeat count.
    Keys preserve lexicographic order, and the key at the start of a run describes the whole run.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, memory: MemoryLimits
    ) -> None:
        self.memory, self.size = memory, len(text)
        self.index_type = np.int32 if self.size < 2**30 else np.int64
        # At the start of each run, the length of the previous run: positive if that run is L-type.
        self.run_before = memory.zeros(self.size + 1, self.index_type)
        self.falls = memory.zeros(self.size + 1, bool)
        self.keys = memory.zeros(self.size + 1, self.index_type)
        max_run_lengths = self._measure_runs(text, alphabet_size)
        self._assign_keys(text, max_run_lengths)
        self._key_bits = self.key_count.bit_length()
        self._shifts = range(0, 64 - self._key_bits, self._key_bits)
        # Refilling from an in-memory text is cheaper than moving wider tuples.
        num_runs = _CARRIED_RUNS if self.size > memory.resident_items else 1
        self.width = 1 + math.ceil(num_runs / len(self._shifts))

    def valleys_in(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return a mask of the LMS positions among ``positions``."""
        return (self.run_before[positions] > 0) & ~self.falls[positions]

    def seeds(self, positions: np.ndarray, lcp: np.ndarray | int) -> Seeds:
        """Build the keys and tuples for the given LMS suffixes, or for the empty suffix."""
        packed = positions << _COMMON_BITS | lcp
        return self.keys[positions], np.vstack((packed, self.carried(positions)))

    def carried(self, positions: np.ndarray) -> np.ndarray:
        """Pack the keys of the runs before each given run, nearest first, into a column of words.

        The runs extend back to the previous LMS position. A word is negative if more runs follow.
        """
        words = np.zeros((self.width - 1, len(positions)), np.int64)
        active = np.arange(len(positions))
        for word in words:
            for shift in self._shifts:
                positions = positions - np.abs(self.run_before[positions])
                word[active] |= self.keys[positions].astype(np.int64) << shift
                remaining = ((positions > 0) & ~self.valleys_in(positions)).nonzero()[0]
                if not len(remaining):
                    return words
                active = active[remaining]
                positions = positions[remaining]
            word[active] |= -1 << len(self._shifts) * self._key_bits
        return words

    def induce(
        self, lms_seeds: Iterable[Seeds], depth: int, *, measure: bool
    ) -> np.ndarray:
        """Return the tuples of all suffixes in descending order. LMS tuples have no runs left.

        Unless ``measure`` is set, induced symbols do not add to the LCP, which then only indicates
        whether adjacent suffixes are equal up to their next LMS position.
        """
        ascending_queue = self._pass(lms_seeds, depth, measure, downward=False)
        return self._pass(
            self._falling(ascending_queue), depth, measure, downward=True
        ).items

    def complete(self, packed: np.ndarray, depth: int) -> None:
        """Extend the LCPs of sorted suffixes in place, from lower bounds to their exact values."""

        def iter_pairs() -> Iterator[Records]:
            for block in self.memory.blocks(len(packed) - 1):
                lcp, slots = packed[1:][block] & MAX_DEPTH, np.arange(
                    block.start, block.stop
                )
                prefix_ends = [
                    (side[block] >> _COMMON_BITS) + lcp for side in (packed, packed[1:])
                ]
                yield *prefix_ends, slots + 1, depth - lcp

        lcp_deltas = self._gains(self.memory.regrouped(iter_pairs(), self.size))
        for slots, delta in self.memory.regrouped(lcp_deltas, len(packed)):
            np.add.at(packed, slots, delta)

    def _gains(self, pairs: Iterable[Records]) -> Iterator[Records]:
        """Compare position pairs run by run, yielding LCP increments up to each slot's limit."""
        while pairs:
            keyed = (
                (second, first, self.keys[first], *rest)
                for first, second, *rest in pairs
            )
            pairs = PartitionedSpillBuffer(self.size, self.memory)
            for second, first, key_a, slots, limit in self.memory.regrouped(
                keyed, self.size
            ):
                key_b = self.keys[second]
                idx = (
                    self._symbol_of.take(key_a) == self._symbol_of.take(key_b)
                ).nonzero()[0]
                key_a = key_a[idx]
                key_b = key_b[idx]
                limit = limit[idx]
                delta = np.minimum(
                    np.abs(self._run_of[[key_a, key_b]]).min(axis=0), limit
                )
                yield slots[idx], delta
                can_extend = (key_a == key_b) & (delta < limit)
                idx = idx[can_extend]
                delta = delta[can_extend]
                limit = limit[can_extend]
                pairs.add(
                    (first[idx] + delta, second[idx] + delta, slots[idx], limit - delta)
                )

    def _measure_runs(self, text: np.ndarray, alphabet_size: int) -> np.ndarray:
        """Store each suffix's repeat count in ``keys``, and return each symbol's max run length."""
        max_run_lengths = self.memory.zeros(alphabet_size, np.int64)
        carry_end, carry_is_l_type = self.size, True
        for block in reversed(self.memory.blocks(self.size)):
            symbols = text[block.start : block.stop + 1]
            bounds = run_bounds(symbols)
            run_symbols = symbols[bounds[:-1]]
            starts = bounds[:-1] + block.start
            ends = np.append(starts[1:], carry_end)
            is_l_type = np.append(run_symbols[:-1] > run_symbols[1:], carry_is_l_type)
            # A run that starts in an earlier block is remeasured in full when that block is read.
            self.run_before[ends] = np.where(is_l_type, ends - starts, starts - ends)
            np.maximum.at(max_run_lengths, run_symbols, ends - starts)
            positions = np.arange(block.start, block.stop)
            lengths = np.diff(bounds)
            self.falls[block] = is_l_type.repeat(lengths)[: len(positions)]
            self.keys[block] = ends.repeat(lengths)[: len(positions)] - positions
            carry_end, carry_is_l_type = ends[0], is_l_type[0]
        return max_run_lengths

    def _assign_keys(self, text: np.ndarray, max_run_lengths: np.ndarray) -> None:
        """Assign keys from 1 (0 is the empty suffix) and compute bucket sizes for both passes."""
        bounds = self.memory.bounds_of(max_run_lengths)
        self.key_count = 2 * int(bounds[-1]) + 1
        self.upward_sizes = self.memory.zeros(self.key_count, np.int64)
        self.downward_sizes = self.memory.zeros(self.key_count, np.int64)
        self.upward_sizes[0], self.valley_count = 1, 0
        # Per key: symbol + 1, and repeat count (positive if L-type). A sentinel key has no run.
        self._symbol_of, self._run_of = self.memory.zeros(
            self.key_count + 1, self.index_type, 2
        )
        for block in self.memory.blocks(self.size):
            symbols = text[block]
            repeats = self.keys[block]
            is_l_type = self.falls[block]
            low = 2 * bounds[symbols]
            high = 2 * bounds[1:][symbols] + 1
            keys = np.where(is_l_type, low + repeats, high - repeats)
            self._symbol_of[keys] = symbols.astype(self.index_type) + 1
            self._run_of[keys] = np.where(is_l_type, repeats, -repeats)
            self.keys[block], is_lms = keys, self.valleys_in(block)
            self.valley_count += int(is_lms.sum())
            np.add.at(self.upward_sizes, keys[is_l_type | is_lms], 1)
            np.add.at(self.downward_sizes, self.key_count - 1 - keys, 1)

    def _falling(self, ascending_queue: SpillingQueue) -> Iterator[Seeds]:
        """Yield the ascending pass's L-type suffixes in reverse, to seed the descending pass."""
        next_lcp = 0
        for block in reversed(self.memory.blocks(ascending_queue.total)):
            keys = ascending_queue.priorities(block)
            tuples = ascending_queue.items[:, block]
            lcp = np.append(tuples[0] & MAX_DEPTH, next_lcp)
            l_type_indices = (self._run_of[keys] > 0).nonzero()[0][::-1]
            tuples = tuples.take(l_type_indices, axis=1)
            next_lcp = lcp[0]
            tuples[0] += np.diff(lcp)[l_type_indices]
            yield keys[l_type_indices], tuples

    def _pass(
        self, seeds: Iterable[Seeds], depth: int, measure: bool, *, downward: bool
    ) -> SpillingQueue:
        """Run one induction pass from the seeds, tracking each suffix's LCP with the previous."""
        bucket_sizes = self.downward_sizes if downward else self.upward_sizes
        queue = SpillingQueue(bucket_sizes, self.memory, self.width)
        # For each priority, the number of tuples dequeued up to the one that last induced into it.
        last_inducer = self.memory.zeros(self.key_count, np.int64)
        for keys, tuples in seeds:
            order, priorities, offsets, counts = self._by_priority(keys, downward)
            tuples = tuples.take(order, axis=1)
            tuples[0, offsets[last_inducer[priorities] == 0]] &= ~MAX_DEPTH
            last_inducer[priorities] = 1
            queue.push(priorities, counts, tuples)

        range_min = _StreamingRangeMin(depth)
        sign = -1 if downward else 1
        while (num_dequeued := queue.served) < queue.total:
            front = queue.front()
            run_keys = front[1] & (1 << self._key_bits) - 1
            runs = np.maximum(sign * self._run_of[run_keys], 0)
            if runs.sum() > self.memory.block_items:
                runs = runs[: runs.cumsum().searchsorted(self.memory.block_items) + 1]
            range_min.append(front[0, : len(runs)] & MAX_DEPTH)
            sources = (runs > 0).nonzero()[0]
            if len(sources):
                sources, run_offset = sources.repeat(runs[sources]), concat_ranges(
                    0, runs[sources]
                )
                keys = run_keys[sources] - sign * run_offset
                order, priorities, offsets, counts = self._by_priority(keys, downward)
                sources = sources[order]
                run_offset = run_offset[order]
                range_stops = sources + (num_dequeued + 1)
                steps = runs[sources] - run_offset
                range_starts = np.concatenate(([0], range_stops[:-1]))
                range_starts[offsets] = last_inducer[priorities]
                last_inducer[priorities] = range_stops[offsets + counts - 1]
                lcp = range_min.minimum(range_starts, range_stops)
                if measure:
                    lcp = np.minimum(lcp + steps * (range_starts > 0), depth)
                tuples = self._moved_back(
                    front.take(sources, axis=1), steps, run_offset > 0
                )
                tuples[0] |= lcp
                queue.push(priorities, counts, tuples)
            queue.advance(len(runs))
        return queue

    def _moved_back(
        self, tuples: np.ndarray, steps: np.ndarray, mid_run: np.ndarray
    ) -> np.ndarray:
        """Shift tuples into the preceding run. Only those at its start keep the remaining runs."""
        tuples[0] = (tuples[0] >> _COMMON_BITS) - steps << _COMMON_BITS
        tuples[1] >>= self._key_bits
        tuples[1][mid_run] = self.key_count
        if len(exhausted := (tuples[1] == -1).nonzero()[0]):
            tuples[1:, exhausted] = np.roll(tuples[1:, exhausted], -1, axis=0)
            exhausted = exhausted[tuples[1, exhausted] == -1]
            tuples[1:, exhausted] = self.carried(tuples[0, exhausted] >> _COMMON_BITS)
        return tuples

    def _by_priority(self, keys: np.ndarray, downward: bool) -> tuple[np.ndarray, ...]:
        """Return a stable sort order by priority, plus each priority with its offset and count."""
        priorities = self.key_count - 1 - keys if downward else keys
        order = stable_argsort(priorities, self.key_count)
        priorities = priorities[order]
        bounds = run_bounds(priorities)
        return (
            order,
            priorities[bounds[:-1]].astype(np.intp),
            bounds[:-1],
            bounds[1:] - bounds[:-1],
        )


class _StreamingRangeMin:
    """Range minimum queries on a stream of small integers. Ranges must end in the latest block."""

    def __init__(self, max_value: int) -> None:
        # For each value, the 1-based position of the last element <= that value in earlier blocks.
        self._last_at_most = np.zeros(max_value + 1, np.int64)
        self._block = np.zeros(0, np.int64)
        self._start = 0

    def append(self, block: np.ndarray) -> None:
        """Append a block to the stream."""
        stop = self._start + len(self._block)
        np.maximum.at(
            self._last_at_most, self._block, np.arange(self._start + 1, stop + 1)
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._block, self._start = block, stop

    def minimum(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return ``min(stream[start:stop])`` for each range, using a sparse table."""
        low = np.maximum(starts - self._start, 0)
        high = stops - self._start
        levels = (
            (high - low).astype(np.float64).view(np.int64) >> 52
        ) - 1023  # floor(log2(n))
        width = len(self._block)
        table = np.empty((levels.max() + 1, width), np.uint16)
        table[0] = self._block
        for level in range(1, len(table)):
            half, prev_row = 1 << level - 1, table[level - 1]
            np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
        offsets = levels * width
        minima = np.minimum(
            table.take(offsets + low), table.take(offsets + high - (1 << levels))
        )
        cross_block = (starts < self._start).nonzero()[0]
        earlier_minima = self._last_at_most.searchsorted(starts[cross_block], "right")
        minima[cross_block] = np.minimum(minima[cross_block], earlier_minima)
        return minima


def _sort_lms_suffixes(level: _Level, depth: int) -> list[Seeds]:
    """Return the empty suffix and the LMS suffixes in ascending order, with their LCPs."""
    memory, num_lms = level.memory, level.valley_count
    seeds, reduced_text, alphabet_size = _rank_lms_substrings(level)
    if num_lms * num_lms.bit_length() <= memory.resident_items:
        suffix_blocks = [_sort_in_memory(reduced_text, depth)]
    else:
        suffix_blocks = iter_suffix_array_blocks(
            reduced_text, alphabet_size, depth, memory
        )

    def iter_ranks() -> Iterator[Records]:
        offset = 1
        for lms_indices, _, reduced_lcp in suffix_blocks:
            yield lms_indices, reduced_lcp, np.arange(offset, offset + len(lms_indices))
            offset += len(lms_indices)

    def fetch_seeds() -> Iterator[Records]:
        for lms_indices, reduced_lcp, slots in memory.regrouped(iter_ranks(), num_lms):
            keys, packed, *runs = (row[lms_indices] for row in seeds)
            min_lcp = seeds[1][lms_indices + reduced_lcp] - packed >> _COMMON_BITS
            yield slots, keys, packed & ~MAX_DEPTH | np.minimum(min_lcp, depth), *runs

    sorted_seeds = memory.zeros(num_lms + 1, np.int64, len(seeds))
    sorted_seeds[:, 0] = seeds[:, num_lms]
    for slots, *fields in memory.regrouped(fetch_seeds(), num_lms):
        for row, values in zip(sorted_seeds, fields):
            row[slots] = values
    level.complete(sorted_seeds[1], depth)
    return _to_seed_blocks(sorted_seeds, memory)


def _rank_lms_substrings(level: _Level) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the LMS and empty-suffix seeds, each LMS substring's rank, and the number of ranks."""
    memory, num_lms = level.memory, level.valley_count
    seeds = memory.zeros(num_lms + 1, np.int64, 1 + level.width)
    lms_index_by_position = memory.zeros(level.size, level.index_type)
    seeds[:, num_lms:], offset = np.vstack(level.seeds(np.array([level.size]), 1)), 0
    for block in memory.blocks(level.size):
        matches = level.valleys_in(block).nonzero()[0] + block.start
        seeds[:, offset : offset + len(matches)] = np.vstack(level.seeds(matches, 1))
        lms_index_by_position[matches] = np.arange(offset, offset + len(matches))
        offset += len(matches)
    packed, runs, *_ = level.induce(_to_seed_blocks(seeds, memory), 1, measure=False)[
        :, ::-1
    ]

    def iter_ranks() -> Iterator[Records]:
        num_groups, last_group_id, last_rank = 0, 0, -1
        for block, neighbours in zip(
            memory.blocks(level.size), _unpack_neighbours(packed, memory)
        ):
            positions, _, equals_prev = neighbours
            groups = num_groups + np.cumsum(equals_prev == 0)
            num_groups = groups[-1]
            if len(matches := ((runs[block] == 0) & (positions > 0)).nonzero()[0]):
                ranks = last_rank + np.cumsum(
                    np.diff(groups[matches], prepend=last_group_id) > 0
                )
                yield positions[matches], ranks
                last_rank = ranks[-1]
                last_group_id = groups[matches[-1]]

    reduced_text = memory.zeros(num_lms, level.index_type)
    for positions, ranks in memory.regrouped(iter_ranks(), level.size):
        reduced_text[lms_index_by_position[positions]] = ranks
    return seeds, reduced_text, int(reduced_text.max(initial=-1)) + 1


def _to_seed_blocks(table: np.ndarray, memory: MemoryLimits) -> list[Seeds]:
    return [
        (table[0, block], table[1:, block]) for block in memory.blocks(table.shape[1])
    ]


def _unpack_neighbours(
    tuples: np.ndarray, memory: MemoryLimits
) -> Iterator[Neighbours]:
    """Unpack tuples that store their LCP with the next suffix. The first is its own predecessor."""
    for block in memory.blocks(len(tuples)):
        current = tuples[block]
        first_predecessor = (
            tuples[block.start - 1] if block.start else current[0] & ~MAX_DEPTH
        )
        predecessors = np.concatenate(([first_predecessor], current[:-1]))
        yield current >> _COMMON_BITS, predecessors >> _COMMON_BITS, predecessors & MAX_DEPTH


def _sort_in_memory(text: np.ndarray, depth: int) -> Neighbours:
    """Sort the suffixes of a text of dense ranks by prefix doubling.

    This is the base case of the recursion, used once all doubling rounds fit in memory.
    """
    size = len(text)
    ranks = [np.append(text.astype(np.int64) + 1, 0)]
    while ranks[-1].max() < size:
        shifted = np.minimum(np.arange(size + 1) + 2 ** (len(ranks) - 1), size)
        ranks.append(
            np.unique(ranks[-1] * (size + 1) + ranks[-1][shifted], return_inverse=True)[
                1
            ]
        )
    positions = ranks.pop()[:size].argsort()
    predecessors = np.concatenate((positions[:1], positions[:-1]))
    lcp = np.zeros(size, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (
            rank[positions[1:] + lcp[1:]] == rank[predecessors[1:] + lcp[1:]]
        ) << level
    return positions, predecessors, np.minimum(lcp, depth)
