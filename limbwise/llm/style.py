"""Language-independent text style features.

Texts are newline-terminated, concatenated and processed in fixed-size blocks. A partial word or
line is carried over to the next block, so block boundaries never affect the features. The only
state that grows with a text is one hash per word and line, about five bytes per character.
"""

from typing import NamedTuple

import numpy as np

from limbwise.llm.arrays import GOLDEN_RATIO_64, bounds_of, combine_hashes, run_bounds
from limbwise.llm.words import CharClass, Characters

_BLOCK_CHARACTERS = 2**18
_SHORT_WORD, _LONG_WORD = 3, 20
_HASH_BITS = 40


def style_features(texts: list[str]) -> np.ndarray:
    """Return a row per text: character, word and line ratios, their square roots, and log sizes."""
    text_lengths = np.array(list(map(len, texts)), np.int64)
    joined = "\n".join([*texts, ""])
    counter = _TextCounter(bounds_of(text_lengths + 1))
    for start in range(0, len(joined), _BLOCK_CHARACTERS):
        counter.add(Characters(joined[start : start + _BLOCK_CHARACTERS]), start)

    num_words = np.maximum(counter.words, 1)
    num_lines = np.maximum(counter.lines, 1)
    ratios = np.column_stack(
        [
            counter.kinds / np.maximum(text_lengths, 1)[:, None],
            1 / (1 + counter.words),
            counter.short_words / num_words,
            counter.long_words / num_words,
            counter.doubled_words / num_words,
            counter.word_pairs.repeats() / num_words,
            counter.line_texts.repeats() / num_lines,
            counter.stopped_lines / num_lines,
        ]
    )
    mean_word_length = counter.kinds[:, : CharClass.SPACE].sum(axis=1) / num_words
    log_sizes = np.log1p([counter.words, counter.words / num_lines, mean_word_length]).T
    return np.hstack([ratios, np.sqrt(ratios), log_sizes])


class _TextCounter:
    """Accumulates character, word and line counts for each text delimited by ``bounds``."""

    def __init__(self, bounds: np.ndarray) -> None:
        self._bounds = bounds
        self._count = len(bounds) - 1
        self._word_runs = _RunFinder()
        self._line_runs = _RunFinder()
        self._last_owner = -1
        self._last_hash = np.uint64(0)
        self.kinds = np.zeros((self._count, len(CharClass)), np.int64)
        self.kinds[:, CharClass.NEWLINE] = -1
        counts = np.zeros((6, self._count), np.int64)
        self.words, self.short_words, self.long_words, self.doubled_words = counts[:4]
        self.lines, self.stopped_lines = counts[4:]
        self.word_pairs, self.line_texts = _HashedItems(self._count), _HashedItems(
            self._count
        )

    def add(self, block: Characters, start: int) -> None:
        bounds = self._bounds - start
        sizes = np.diff(bounds.clip(0, len(block.classes)))
        bin_ids = (np.arange(self._count) * len(CharClass)).repeat(
            sizes
        ) + block.classes
        self.kinds += np.bincount(bin_ids, minlength=self.kinds.size).reshape(
            self.kinds.shape
        )
        self._add_words(
            self._word_runs.ended(block, block.classes <= int(CharClass.DIGIT), bounds)
        )
        self._add_lines(
            self._line_runs.ended(
                block, block.classes != int(CharClass.NEWLINE), bounds
            )
        )

    def _add_words(self, words: "_Runs") -> None:
        text_ids = np.append(self._last_owner, words.owner)
        hashes = np.append(self._last_hash, words.hashes)
        self._last_owner, self._last_hash = text_ids[-1], hashes[-1]
        prev_hashes = hashes[:-1] * (text_ids[:-1] == words.owner)
        self.words += self._per_text(words.owner)
        self.short_words += self._per_text(words.owner[words.lengths <= _SHORT_WORD])
        self.long_words += self._per_text(words.owner[words.lengths >= _LONG_WORD])
        self.doubled_words += self._per_text(words.owner[words.hashes == prev_hashes])
        self.word_pairs.add(words.owner, combine_hashes(2, prev_hashes, words.hashes))

    def _add_lines(self, lines: "_Runs") -> None:
        self.lines += self._per_text(lines.owner)
        self.stopped_lines += self._per_text(
            lines.owner[lines.last_class == int(CharClass.STOP)]
        )
        self.line_texts.add(lines.owner, lines.hashes)

    def _per_text(self, text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=self._count)


class _Runs(NamedTuple):
    """A batch of words or lines. ``owner`` holds the text index of each."""

    owner: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    last_class: np.ndarray


class _RunFinder:
    """Finds runs of characters selected by a mask, carrying partial runs across blocks."""

    def __init__(self) -> None:
        self._polynomial = np.uint64(0)
        self._length = 0
        self._last_class = np.uint8(0)

    def ended(self, block: Characters, mask: np.ndarray, bounds: np.ndarray) -> _Runs:
        """Return the runs terminated by a character in this block."""
        transitions = (
            run_bounds(np.concatenate(([self._length > 0], mask, [False])))[1:-1] - 1
        )
        if self._length:
            transitions = np.append(0, transitions)
        start, end = transitions[::2], transitions[1::2]
        polynomials = block.polynomials(start, end)
        lengths = end - start
        last_class = np.append(self._last_class, block.classes)[end]
        if self._length:
            polynomials[:1] *= np.uint64(pow(int(GOLDEN_RATIO_64), self._length, 2**64))
            polynomials[:1] += self._polynomial
            lengths[0] += self._length

        num_complete, self._length, self._last_class = len(start), 0, block.classes[-1]
        if mask[-1]:
            num_complete, self._polynomial, self._length = (
                num_complete - 1,
                polynomials[-1],
                int(lengths[-1]),
            )
        text_ids = np.arange(len(bounds) - 1).repeat(
            np.diff(end[:num_complete].searchsorted(bounds))
        )
        return _Runs(
            text_ids,
            combine_hashes(0, polynomials[:num_complete]),
            lengths[:num_complete],
            last_class[:num_complete],
        )


class _HashedItems:
    """Collects item hashes to count duplicates within each of ``count`` texts."""

    def __init__(self, count: int) -> None:
        self._text_keys = np.arange(count + 1) << _HASH_BITS
        self._keys = [np.zeros(0, np.int64)]

    def add(self, text_ids: np.ndarray, hashes: np.ndarray) -> None:
        truncated_hashes = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        self._keys.append(text_ids << _HASH_BITS | truncated_hashes)

    def repeats(self) -> np.ndarray:
        """Count the duplicate items in each text, excluding first occurrences."""
        keys = np.concatenate(self._keys)
        self._keys = [keys]
        keys.sort()
        return np.diff(keys[1:][keys[1:] == keys[:-1]].searchsorted(self._text_keys))
