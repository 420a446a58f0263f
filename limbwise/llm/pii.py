"""PII detection and redaction using regexes and a skip-chain conditional random field (CRF).

Regexes detect fixed-format PII. The CRF labels every token and adds context-dependent entities:
names, and phone numbers without a country code. Skip edges link each capitalised word or number to
all its identical or inflected mentions, regardless of count or distance, so a name introduced in
one sentence is also detected wherever it recurs without a contextual cue.

The CRF needs about 100 bytes of memory per character, so very long texts are tagged in chunks. A
first pass finds the strongest cue for each word, and each chunk is then tagged together with the
context windows of the relevant cues. Existing columns with the same name as an output column are
overwritten; all others are preserved. Empty input produces empty output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.llm.arrays import combine_hashes
from limbwise.llm.frames import (
    bounded_sample,
    apply_text_udf,
    cache_per_worker,
    text_or_empty,
)
from limbwise.llm.pii_examples import GIVEN_NAMES, ROLES, Example, planted_examples
from limbwise.llm.pii_patterns import Span, pattern_spans
from limbwise.llm.skip_chain import Mentions, SkipChainField, TokenGraph
from limbwise.llm.words import CharClass, Words
from limbwise.settings import require_positive
from limbwise.storage.workspace import cached

KINDS = ("email", "ip", "card", "phone", "name")

_LABELS = (None, *KINDS)
_SPANS = "array<struct<kind string, start int, end int, by_pattern boolean>>"
_SPAN_FIELDS = {
    "kind": "string",
    "start": "int32",
    "end": "int32",
    "by_pattern": "bool",
}
_SLICE_BYTES = 2**16
_EXAMPLES_PER_STEP = 12
_PASSAGE = r"(?s).{1,1000}\S{0,100}"
_ENDING = Words(["s"]).hashes[0]
_WIDEST_GAP = 3
_FIELD_CHARS = 2**18
_CONTEXT_CHARS = 120
_GIVEN_NAMES, _ROLES = (Words(list(words)).hashes for words in (GIVEN_NAMES, ROLES))


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF and the probability threshold (at least 0.5) above which a token is tagged.

    Texts are tagged independently, so identical texts get identical spans.
    """

    field: SkipChainField
    confidence: float = 0.8

    @classmethod
    def fit(cls, docs: DataFrame, *, examples: int = 1500) -> "PiiTagger":
        """Train on an unlabelled corpus using synthetic examples (see ``pii_examples``).

        Samples up to ``examples`` texts of any length, splits each into passages, and samples up
        to ``examples`` passages as background text. If there are none, only synthetic text is used.
        """
        require_positive(examples=examples)
        texts = bounded_sample(docs.select(text_or_empty().alias("text")), examples)
        passages = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0)).alias(
            "text"
        )
        with cached(texts.select(passages)) as passages_df:
            backgrounds = [
                row.text for row in bounded_sample(passages_df, examples).collect()
            ]
        return cls.from_examples(planted_examples(backgrounds, examples))

    @classmethod
    def from_examples(cls, examples: Sequence[Example]) -> "PiiTagger":
        """Train on texts that are fully annotated with spans of ``KINDS``."""
        require_positive(examples=len(examples))
        batches = []
        for batch in batched(examples, _EXAMPLES_PER_STEP):
            texts, spans = zip(*batch)
            parsed = _Reading(texts)
            batches.append((parsed.graph, _spans_to_labels(parsed.words, spans)))
        return cls(SkipChainField.fit(batches, len(_LABELS)))

    @classmethod
    def load(cls, file: str | Path) -> "PiiTagger":
        """Load a tagger written by ``save``."""
        with np.load(file) as saved:
            params = pd.Index(saved["vocabulary"]), saved["weights"], saved["couplings"]
            return cls(
                SkipChainField(*params, int(saved["patience"])),
                float(saved["confidence"]),
            )

    def save(self, file: str | Path) -> None:
        """Save the tagger to a new local file so that later runs can skip training."""
        with open(file, "xb") as stream:
            np.savez(stream, **vars(self.field), confidence=self.confidence)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``pii`` column of spans with ``kind``, ``start``, ``end`` and ``by_pattern``.

        Offsets are in code points. Spans are sorted in ``KINDS`` order, then by start offset.
        Null and empty texts have no spans.
        """
        get_tagger = cache_per_worker(docs.sparkSession, lambda: self)

        def detect_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                get_tagger().spans(texts.to_pylist()), pa.list_(pa.struct(_SPAN_FIELDS))
            )

        return docs.withColumn(
            "pii", apply_text_udf(detect_spans, _SPANS, _SLICE_BYTES)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged into one placeholder. No rows are dropped, and texts without
        spans, including nulls, are unchanged.
        """
        get_tagger = cache_per_worker(docs.sparkSession, lambda: self)

        def redact_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            tagged = zip(texts, get_tagger().spans(texts))
            return pa.array(
                [_mask_spans(*pair) if pair[1] else None for pair in tagged],
                pa.string(),
            )

        masked = apply_text_udf(redact_batch, "string", _SLICE_BYTES)
        return docs.withColumn("text", F.coalesce(masked, "text"))

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's regex spans, plus CRF spans over the tokens no regex matched."""
        if any(len(text) > _FIELD_CHARS for text in texts):
            return [
                _sort_spans(pattern_spans(text), self._added_in_passages(text))
                for text in texts
            ]
        parsed = _Reading(texts)
        return list(map(_sort_spans, parsed.matches, self._added(parsed)))

    def _added(self, parsed: "_Reading") -> list[list[Span]]:
        is_tagged = self.field.marginals(parsed.graph) > self.confidence
        labels = np.arange(len(_LABELS)) @ is_tagged * (parsed.matched == 0)
        crf_spans = [[] for _ in parsed.matches]
        for text_idx, span in _labels_to_spans(parsed.words, labels):
            crf_spans[text_idx].append(span)
        return crf_spans

    def _added_in_passages(self, text: str) -> list[Span]:
        cues, crf_spans = self._strongest_cues(text), []
        for chunk_start in range(0, len(text), _FIELD_CHARS):
            chunk_end = chunk_start + _FIELD_CHARS
            offset, chunk = _get_context_window(text, chunk_start, chunk_end)
            groups = np.unique(_group_mentions(Words([chunk]), as_one=True).group)
            cue_contexts = [cues[group] for group in groups.tolist() if group in cues]
            for kind, start, end in self._added(
                _Reading([chunk, *cue_contexts], as_one=True)
            )[0]:
                start = max(offset + start, chunk_start)
                end = min(offset + end, chunk_end)
                if start >= end:
                    continue
                if crf_spans and (crf_spans[-1].kind, crf_spans[-1].end) == (
                    kind,
                    start,
                ):
                    start = crf_spans.pop().start
                crf_spans.append(Span(kind, start, end))
        return crf_spans

    def _strongest_cues(self, text: str) -> dict[int, str]:
        """Map each mention group that has a hub (its strongest cue) to the hub's context window."""
        best_scores, cues = {}, {}
        for start in range(0, len(text), _FIELD_CHARS):
            offset, chunk = _get_context_window(text, start, start + _FIELD_CHARS)
            parsed = _Reading([chunk], as_one=True)
            groups, tokens, beliefs = self.field.cues(parsed.graph)
            cue_bounds = (
                offset + parsed.words.start[tokens],
                offset + parsed.words.end[tokens],
            )
            for group, score, cue_start, cue_end in zip(
                groups.tolist(), beliefs, *cue_bounds
            ):
                if (
                    start <= cue_start < start + _FIELD_CHARS
                    and score > best_scores.get(group, 0)
                ):
                    best_scores[group], cues[group] = (
                        score,
                        _get_context_window(text, cue_start, cue_end)[1],
                    )
        return cues


class _Reading:
    """Tokens, regex matches and token graph for a batch. ``as_one`` lets skip edges cross texts."""

    def __init__(self, texts: Sequence[str], *, as_one: bool = False) -> None:
        self.words = Words(texts)
        self.matches = [pattern_spans(text) for text in texts]
        self.matched = _spans_to_labels(self.words, self.matches)
        features = _extract_features(self.words, self.matched)
        self.graph = TokenGraph(
            features, self.words.owner, _group_mentions(self.words, as_one=as_one)
        )


def _get_context_window(text: str, start: int, stop: int) -> tuple[int, str]:
    """Pad a range with context on both sides and return the window's start offset and text."""
    offset = max(start - _CONTEXT_CHARS, 0)
    return offset, text[offset : stop + _CONTEXT_CHARS]


def _sort_spans(
    matches: list[Span], added: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in matches] + [(*span, False) for span in added]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _labels_to_spans(words: Words, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
    """Yield the text index and span of each run of nearby tokens with the same PII label."""
    is_start = np.ones(len(labels), bool)
    gaps = words.start[1:] - words.end[:-1]
    is_start[1:] = (
        (np.diff(labels) != 0) | (np.diff(words.owner) != 0) | (gaps > _WIDEST_GAP)
    )
    run_starts = is_start.nonzero()[0]
    run_ends = np.roll(is_start, -1).nonzero()[0]
    for first, last in zip(
        run_starts[labels[run_starts] > 0], run_ends[labels[run_ends] > 0]
    ):
        offset = words.bounds[words.owner[first]]
        start = int(words.start[first] - offset)
        end = int(words.end[last] - offset)
        yield words.owner[first], Span(_LABELS[labels[first]], start, end)


def _spans_to_labels(words: Words, spans: Sequence[Sequence[Span]]) -> np.ndarray:
    """Assign each token the label of an overlapping span, or 0 if there is none."""
    labels = np.zeros(len(words.start), np.intp)
    for offset, text_spans in zip(words.bounds, spans):
        for kind, start, end in text_spans:
            first = words.end.searchsorted(offset + start, "right")
            labels[first : words.start.searchsorted(offset + end)] = _LABELS.index(kind)
    return labels


def _extract_features(words: Words, regex_labels: np.ndarray) -> np.ndarray:
    lengths = words.end - words.start
    initial_class = words.classes[words.start]
    is_numeric = initial_class == int(CharClass.DIGIT)
    size = np.minimum(lengths, np.where(is_numeric, 20, 3))
    shape = (1 + initial_class + 3 * words.classes[words.end - 1] + 9 * size).astype(
        np.uint64
    )
    word = words.hashes
    regex_label = regex_labels.astype(np.uint64)
    neighbour = words.neighbours
    prev_end = neighbour(words.end, -1)
    gap = words.hash_spans(np.where(prev_end > 0, prev_end, words.start), words.start)
    gap_and_shape = combine_hashes(0, gap, shape)
    prev_word = neighbour(word, -1)
    prev2_word = neighbour(word, -2)
    gazetteer = np.zeros_like(word)
    upper_idx = (initial_class == int(CharClass.UPPER)).nonzero()[0]
    gazetteer[upper_idx] = np.isin(word[upper_idx], _GIVEN_NAMES) + 2 * np.isin(
        word[upper_idx], _ROLES
    )
    templates = [
        [np.where(gazetteer > 0, gazetteer, word)],
        [regex_label, shape, gazetteer, neighbour(gazetteer, -1)],
        [prev_word, gap_and_shape],
        [prev2_word, prev_word, shape],
        [neighbour(word, -3), prev2_word, prev_word, shape],
        [prev2_word, neighbour(gap_and_shape, -1), gap_and_shape],
        [neighbour(shape, -1), gap_and_shape],
        [shape, neighbour(gap_and_shape, 1), gazetteer],
    ]
    return np.stack(
        [combine_hashes(seed, *parts) for seed, parts in enumerate(templates)]
    )


def _group_mentions(words: Words, *, as_one: bool) -> Mentions:
    """Group capitalised words and numbers by stem, so that plurals and possessives also match."""
    is_lower = words.classes[words.start] == int(CharClass.LOWER)
    tokens = (~is_lower & (words.end - words.start >= 3)).nonzero()[0]
    starts = words.start[tokens]
    ends = words.end[tokens]
    stems = words.hash_spans(
        starts, ends - (words.hash_spans(ends - 1, ends) == _ENDING)
    )
    groups = (
        stems
        if as_one
        else combine_hashes(0, stems, words.owner[tokens].astype(np.uint64))
    )
    return Mentions(tokens, groups, words.hashes[tokens])


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
