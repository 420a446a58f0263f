"""Tokenise batches of texts into flat arrays for model feature extraction."""

import unicodedata
from collections.abc import Iterator
from enum import IntEnum

import numpy as np

from limbwise.llm.arrays import GOLDEN_RATIO_64, bounds_of, combine_hashes, run_bounds


class CharClass(IntEnum):
    """Character classes. The first three are word characters."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SPACE = 3
    NEWLINE = 4
    STOP = 5
    PAUSE = 6
    SYMBOL = 7


def _classify(char: str) -> CharClass:
    if char.isdigit():
        return CharClass.DIGIT
    if char.isalpha() or unicodedata.category(char).startswith("M"):
        return CharClass.UPPER if char.isupper() else CharClass.LOWER
    if char.isspace():
        return CharClass.NEWLINE if char == "\n" else CharClass.SPACE
    if char in ".!?。":
        return CharClass.STOP
    return CharClass.PAUSE if char in ",;:'\"()-’“”、，" else CharClass.SYMBOL


# Lookup tables for the Basic Multilingual Plane. All higher code points map to the same symbol.
_CHAR_CLASS_TABLE = np.array([_classify(chr(code)) for code in range(2**16)], np.uint8)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(2**16)], np.uint16
)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Characters:
    """Per-code-point character ``classes`` and case-insensitive span hashes for a text."""

    def __init__(self, text: str) -> None:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
        self.classes = _CHAR_CLASS_TABLE.take(code_points, mode="clip")
        terms = np.full(len(code_points) + 1, GOLDEN_RATIO_64).cumprod()
        terms[1:] *= _LOWERCASE_TABLE.take(code_points, mode="clip")
        self._sums = terms.cumsum(out=terms)
        self._unshift = np.full(
            len(code_points) + 1, _GOLDEN_RATIO_64_INVERSE
        ).cumprod()

    def polynomials(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return each span's position-independent polynomial hash with base ``GOLDEN_RATIO_64``."""
        return (self._sums[end] - self._sums[start]) * self._unshift[start]

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a well-mixed hash of each span."""
        return combine_hashes(0, self.polynomials(start, end))


class Words(Characters):
    """Alphanumeric tokens of a batch of texts, concatenated with a newline after each text.

    ``bounds`` holds the text offsets. ``start``, ``end``, ``owner`` (the text index) and
    ``hashes`` have one entry per word.
    """

    def __init__(self, texts: list[str]) -> None:
        super().__init__("".join(f"{text}\n" for text in texts))
        self.bounds = bounds_of([len(text) + 1 for text in texts])
        word_bounds = (
            run_bounds(np.concatenate(([False], self.classes <= int(CharClass.DIGIT))))[
                1:-1
            ]
            - 1
        )
        self.start = word_bounds[::2].copy()
        self.end = word_bounds[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.start, self.bounds))
        self.owner = np.arange(len(texts)).repeat(self.counts)
        self.hashes = self.hash_spans(self.start, self.end)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word."""
        return self.hash_spans(self.start, np.minimum(self.start + length, self.end))

    def neighbours(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` words after each word, or 0 if that is outside its text."""
        shifted = np.zeros_like(values)
        head = slice(None, -abs(offset))
        tail = slice(abs(offset), None)
        target, source = (head, tail) if offset > 0 else (tail, head)
        shifted[target] = values[source] * (self.owner[target] == self.owner[source])
        return shifted


def split_overlapping_passages(
    text: str, chunk_size: int, overlap_words: int
) -> Iterator[str]:
    """Split text into passages of about ``chunk_size`` characters, overlapping by ``overlap_words``."""
    start, lookahead = 0, chunk_size
    while len(text) - start > lookahead:
        word_starts = Words([text[start : start + lookahead]]).start
        if len(word_starts) <= overlap_words + 1:
            lookahead *= 2
            continue
        yield text[start : start + word_starts[-1]]
        start = start + word_starts[-1 - overlap_words]
        lookahead = chunk_size
    yield text[start:]
