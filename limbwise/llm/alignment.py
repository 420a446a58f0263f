"""Align the tokens that two tokenizers produce for the same texts, for use in distillation.

Tokenizer A is a byte-level ``tokenizers`` file and receives each text with a leading space.
Tokenizer B is a SentencePiece model, which adds that space itself. Neither adds special tokens, and
special-token strings in the input are treated as plain text. Tokens whose byte ranges overlap form
a *link*, and token boundaries shared by both tokenizers split the text into *groups*;
``merge_path`` computes both.

Null and empty texts produce no tokens. The same applies to any text that either tokenizer fails to
round-trip exactly, such as one containing SentencePiece's whitespace marker. Every row counts as a
document, including duplicates, and empty input produces empty output.

Alignment uses about 50 bytes of memory per input byte. ``TokenAligner.survey`` therefore processes
very long texts in chunks of about a megabyte, provided there are spaces to split on. Chunking does
not affect the result.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.numbers import floor_div
from limbwise.llm.arrays import to_binary_array, bounds_of, flatten_bytes, run_bounds
from limbwise.llm.byte_pairs import HuggingFaceEncoder
from limbwise.llm.frames import apply_text_udf, cache_per_worker
from limbwise.llm.merge_path import TokenOverlaps, find_overlaps
from limbwise.llm.sentence_pieces import MergeEncoder
from limbwise.operators.skew import join_lookup
from limbwise.settings import require_positive
from limbwise.storage.workspace import stage, stage_with_totals

_SLICE_BYTES = 2**20
_ID_BITS = 20
_CHECK_EVERY = 64
_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT = """struct<a_ids array<int>, b_ids array<int>,
    links array<struct<a int, b int, group int>>>"""
_SUMMARY = """struct<n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
    pairs array<struct<pair long, links int>>>"""


class AlignmentResult(NamedTuple):
    """Alignment statistics for two tokenizers over a corpus.

    ``pairs`` has one row per linked ``a_id`` and ``b_id``, with the number of ``documents`` that
    link them and an ``is_best`` flag marking the highest count for that A id, including ties.
    ``documents`` has one row per input row, with ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, the number of links flagged as best (``n_best``), the sum of each link's pair
    document count (``count_sum``), and ``groups_sha256``. The digest covers the grouped token ids
    serialised as ``a1,a2|b1;a3|b2,b3``, and is an empty string if there are no tokens.
    """

    documents: DataFrame
    pairs: DataFrame


class TokenAligner:
    """Align tokens using two vocabulary files, read only by the process that builds the plan.

    ``piece_steps`` is the merge-path segment length and does not affect the result.
    """

    def __init__(
        self, a_file: str | Path, b_file: str | Path, *, piece_steps: int = 64
    ) -> None:
        require_positive(piece_steps=piece_steps)
        file_contents = Path(a_file).read_text("utf-8"), Path(b_file).read_bytes()
        self._recipe = partial(_BatchAligner, *file_contents, piece_steps)

    def align(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``alignment`` column, a struct of ``a_ids``, ``b_ids`` and ``links``.

        Each link holds token positions ``a`` and ``b`` and a ``group`` index, all zero-based.
        """
        return docs.withColumn(
            "alignment", self._column(docs, _BatchAligner.listed, _ALIGNMENT)
        )

    def survey(self, docs: DataFrame) -> AlignmentResult:
        """Compute each linked pair's document frequency and score documents by those counts.

        Each text is tokenised once, and its distinct id pairs are staged for reuse in both steps.
        Columns other than ``doc_id`` and ``text`` are ignored.
        """
        summary = self._column(docs, _BatchAligner.summarised, _SUMMARY).alias(
            "summary"
        )
        row_id = F.monotonically_increasing_id().alias("serial")
        summaries = stage(
            docs.select("doc_id", summary).select(row_id, "doc_id", "summary.*")
        )
        doc_pairs = summaries.select("serial", F.inline("pairs"))
        pair_counts, totals = stage_with_totals(
            doc_pairs.groupBy("pair").agg(F.count("*").alias("documents")),
            pairs=F.count("*"),
        )
        pairs = _with_is_best(pair_counts)
        scores = (
            join_lookup(
                doc_pairs,
                pairs.drop("a_id", "b_id"),
                ["pair"],
                max_rows=totals["pairs"],
            )
            .groupBy("serial")
            .agg(
                F.sum(F.when(F.col("is_best"), F.col("links"))).alias("n_best"),
                F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
            )
        )
        scored_docs = summaries.join(scores.hint("merge"), "serial", "left")
        count_cols = [*_SIZES, "n_best", "count_sum"]
        return AlignmentResult(
            scored_docs.fillna(0, count_cols).select(
                "doc_id", *count_cols, "groups_sha256"
            ),
            pairs.select("a_id", "b_id", "documents", "is_best"),
        )

    def _column(
        self, docs: DataFrame, batch_fn: Callable[..., pa.Array], schema: str
    ) -> Column:
        get_aligner = cache_per_worker(docs.sparkSession, self._recipe)
        return apply_text_udf(
            lambda texts: batch_fn(get_aligner(), texts), schema, _SLICE_BYTES
        )


def _with_is_best(counts: DataFrame) -> DataFrame:
    id_cols = {
        "a_id": floor_div("pair", 2**_ID_BITS),
        "b_id": F.col("pair") % 2**_ID_BITS,
    }
    counts = counts.withColumns(
        {name: value.cast("int") for name, value in id_cols.items()}
    )
    max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    joined = join_lookup(counts, max_counts, ["a_id"])
    return joined.withColumn("is_best", F.col("documents") == F.col("highest")).drop(
        "highest"
    )


class _Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray

    def spell(self, token_bytes: pa.Array, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts whose tokens decode to exactly the original bytes."""
        data, ends = flatten_bytes(token_bytes.take(self.ids))
        matches = pc.equal(
            to_binary_array(data, ends[self.bounds]), texts.cast(pa.large_binary())
        )
        return matches.to_numpy(zero_copy_only=False)

    def only(self, text_mask: np.ndarray) -> "_Tokens":
        lengths = np.diff(self.bounds)
        return _Tokens(
            self.ids[text_mask.repeat(lengths)], bounds_of(lengths * text_mask)
        )


class _BatchAligner:
    """Worker-side aligner.

    A whole batch is aligned in one merge, since both tokenizers end each text at the same offset.
    """

    def __init__(self, a_definition: str, b_model: bytes, piece_steps: int) -> None:
        self._a = HuggingFaceEncoder(a_definition, special_as_text=True)
        self._b = MergeEncoder(
            b_model, add_begin=False, add_end=False, check_every=_CHECK_EVERY
        )
        self._piece_steps = piece_steps
        self._bytes = [
            pa.array(side.token_bytes(), "large_binary") for side in (self._a, self._b)
        ]
        self._lengths = [pc.binary_length(vocab).to_numpy() for vocab in self._bytes]
        if (vocab_size := max(map(len, self._bytes))) > 2**_ID_BITS:
            raise ValueError(
                f"a vocabulary may have {2**_ID_BITS} ids, not {vocab_size}"
            )
        id_strings = [
            f"{token_id}{sep}" for token_id in range(vocab_size) for sep in ",|;"
        ]
        self._decimals = pa.array(id_strings, "large_binary")

    def listed(self, texts: pa.Array) -> pa.Array:
        a, b, links = self._aligned(texts)
        bounds = links.a.searchsorted(a.bounds)
        groups = bounds_of(links.closes)[:-1].astype(np.int32)
        first_links = bounds[:-1].repeat(np.diff(bounds))
        rebased = [
            indices - indices[first_links] for indices in (links.a, links.b, groups)
        ]
        fields = {
            "a_ids": _to_list_array(a.bounds, a.ids),
            "b_ids": _to_list_array(b.bounds, b.ids),
            "links": _to_list_array(
                bounds, pa.StructArray.from_arrays(rebased, ["a", "b", "group"])
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def summarised(self, texts: pa.Array) -> pa.Array:
        summary = _AlignmentAccumulator(len(texts), self._decimals)
        is_single_text = len(texts) == 1
        for chunk in self._passages(texts) if is_single_text else [texts]:
            a, b, links = self._aligned(chunk)
            if is_single_text and not len(a.ids):
                return _AlignmentAccumulator(1, self._decimals).fields()
            summary.add(a, b, links)
        return summary.fields()

    def _passages(self, text: pa.Array) -> Iterator[pa.Array]:
        """Split one text into chunks at single spaces that start a token in both tokenizers.

        The space is dropped because it is prepended to the next chunk for both tokenizers.
        """
        data, start = flatten_bytes(text)[0], 0
        for offset in range(_SLICE_BYTES, len(data), _SLICE_BYTES):
            window = data[offset : offset + _SLICE_BYTES]
            is_token_start = (self._a.may_cut(window) & self._b.may_cut(window))[:-1]
            is_split_point = (
                is_token_start & (window[1:-1] == ord(" ")) & (window[2:] > ord(" "))
            )
            if is_split_point.any():
                split_offset = offset + 1 + is_split_point.argmax()
                yield to_binary_array(data, np.array([start, split_offset])).cast(
                    "large_string"
                )
                start = split_offset + 1
        yield to_binary_array(data, np.array([start, len(data)])).cast("large_string")

    def _aligned(self, texts: pa.Array) -> tuple[_Tokens, _Tokens, TokenOverlaps]:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        a_ids, a_bounds = self._a.encode(prefixed)
        b_lists = self._b.ids_of(texts)
        a = _Tokens(a_ids.view(np.int32), a_bounds)
        b = _Tokens(b_lists.values.to_numpy(), b_lists.offsets.to_numpy())
        is_valid = pc.binary_length(texts).to_numpy() > 0
        is_valid &= a.spell(self._bytes[0], prefixed) & b.spell(
            self._bytes[1], prefixed
        )
        a, b = a.only(is_valid), b.only(is_valid)
        end_offsets = [
            lengths[side.ids].cumsum() for lengths, side in zip(self._lengths, (a, b))
        ]
        return a, b, find_overlaps(*end_offsets, self._piece_steps)


class _AlignmentAccumulator:
    """Accumulate counts, digests and id pairs for a batch of texts, one chunk at a time."""

    def __init__(self, count: int, id_strings: pa.Array) -> None:
        self._decimals, self._separator = id_strings, b""
        self._sizes = np.zeros((len(_SIZES), count), np.int64)
        self._digests = [hashlib.sha256() for _ in range(count)]
        self._text_keys = np.arange(count + 1) << 2 * _ID_BITS
        self._keys = self._links = np.zeros(0, np.int64)

    def add(self, a: _Tokens, b: _Tokens, links: TokenOverlaps) -> None:
        a_ends = links.a[links.closes]
        b_ends = links.b[links.closes]
        link_bounds = links.a.searchsorted(a.bounds)
        self._sizes += np.diff(
            [a.bounds, b.bounds, a_ends.searchsorted(a.bounds), link_bounds]
        )
        self._add_groups(a, b, a_ends, b_ends)
        self._add_pairs(a.ids[links.a], b.ids[links.b], np.diff(link_bounds))

    def fields(self) -> pa.Array:
        digests = zip(self._digests, self._sizes[0])
        pairs = [self._keys & (2 ** (2 * _ID_BITS) - 1), self._links.astype(np.int32)]
        bounds = self._keys.searchsorted(self._text_keys)
        fields = dict(zip(_SIZES, self._sizes)) | {
            "groups_sha256": [
                digest.hexdigest() if n_a else "" for digest, n_a in digests
            ],
            "pairs": _to_list_array(
                bounds, pa.StructArray.from_arrays(pairs, ["pair", "links"])
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def _add_groups(
        self, a: _Tokens, b: _Tokens, a_ends: np.ndarray, b_ends: np.ndarray
    ) -> None:
        a_indices, b_indices = 3 * a.ids, 3 * b.ids
        a_indices[a_ends] += 1
        b_indices[b_ends] += 2
        sizes = np.stack(
            [np.diff(ends, prepend=-1) for ends in (a_ends, b_ends)], 1
        ).ravel()
        from_a = np.tile([True, False], len(a_ends)).repeat(sizes)
        indices = np.empty(len(from_a), np.int32)
        indices[from_a.nonzero()[0]], indices[(~from_a).nonzero()[0]] = (
            a_indices,
            b_indices,
        )
        serialised, offsets = flatten_bytes(self._decimals.take(indices))
        for digest, (start, stop) in zip(
            self._digests, pairwise(offsets[a.bounds + b.bounds])
        ):
            digest.update(self._separator)
            digest.update(serialised[start:stop][:-1])
        self._separator = b";"

    def _add_pairs(
        self, a_ids: np.ndarray, b_ids: np.ndarray, link_counts: np.ndarray
    ) -> None:
        """Count links per (text index, A id, B id), packing the three into one integer key."""
        keys = (
            self._text_keys[:-1].repeat(link_counts)
            | a_ids.astype(np.int64) << _ID_BITS
            | b_ids
        )
        keys.sort()
        runs = run_bounds(keys)
        keys, links = keys[runs[:-1]], np.diff(runs)
        if len(self._keys):
            keys, inverse = np.unique(np.append(self._keys, keys), return_inverse=True)
            links = np.bincount(inverse, np.append(self._links, links))
        self._keys, self._links = keys, links


def _to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
