"""Test token alignment against both tokenizer libraries and a byte-level reference."""

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from limbwise.llm import alignment
from limbwise.llm.alignment import TokenAligner
from limbwise.llm.merge_path import find_diagonal_splits, find_overlaps
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <s> </s><unk> <0x41>",
    "  two  spaces \n\n and tabs\t\t",
    " ",
    "字🙂\x00 é\r\n",
    "it's 12345, isn't it?",
]

ends = st.sets(st.integers(1, 59)).map(
    lambda boundaries: np.array([*sorted(boundaries), 60])
)


def align_tokens_by_byte(a_ends, b_ends) -> list[tuple[int, int, int]]:
    """Return the distinct (token A, token B, group) index triples across all byte offsets."""
    offsets = np.arange(max(a_ends, default=0))
    boundaries = (a_ends, b_ends, sorted(set(a_ends) & set(b_ends)))
    return sorted(
        set(
            zip(
                *(
                    np.searchsorted(bounds, offsets, "right").tolist()
                    for bounds in boundaries
                )
            )
        )
    )


@pytest.fixture(scope="module")
def files(vocabularies) -> tuple[str, str]:
    return str(vocabularies / "byte_bpe_50k.json"), str(
        vocabularies / "piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def literal_alignment(files):
    a_tokenizer = Tokenizer.from_file(files[0])
    b_tokenizer = SentencePieceProcessor(model_file=files[1])
    a_tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes([int(byte_match[1], 16)])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def align(
        text: str | None,
    ) -> tuple[list[int], list[int], list[tuple[int, int, int]]]:
        b_ids = b_tokenizer.encode(text or "")
        pieces = [
            piece_to_bytes(b_tokenizer.id_to_piece(token_id)) for token_id in b_ids
        ]
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], [], []
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ends, b_ends = (
            list(accumulate(map(len, tokens))) for tokens in (a_encoding.tokens, pieces)
        )
        return a_encoding.ids, b_ids, align_tokens_by_byte(a_ends, b_ends)

    return align


@settings(deadline=None)
@given(ends, ends, st.integers(1, 9))
def test_merge_path_matches_reference_for_any_chunk_size(a_ends, b_ends, chunk_size):
    merged = sorted([(end, 0) for end in a_ends] + [(end, 1) for end in b_ends])
    expected_splits = [0, *accumulate(side == 0 for _, side in merged)]
    assert (
        find_diagonal_splits(a_ends, b_ends, np.arange(len(expected_splits))).tolist()
        == expected_splits
    )
    a, b, is_group_end = find_overlaps(a_ends, b_ends, chunk_size)
    assert list(
        zip(a, b, is_group_end.cumsum() - is_group_end)
    ) == align_tokens_by_byte(a_ends, b_ends)


def test_alignment_matches_reference_on_edge_cases(spark, files, literal_alignment):
    docs = [*make_edge_case_documents(), *enumerate(EDGE_CASE_TEXTS)]
    rows = TokenAligner(*files, piece_steps=5).align(documents(spark, docs)).collect()
    assert len(rows) == len(docs)
    assert_columns_preserved(rows)
    for row in rows:
        assert tuple(row.alignment) == literal_alignment(row.text)


@pytest.mark.usefixtures("any_limits")
def test_survey_computes_document_frequencies_and_keeps_ties(
    spark, files, literal_alignment, corpus_texts
):
    docs = [
        *make_edge_case_documents(),
        *enumerate(EDGE_CASE_TEXTS),
        *list(corpus_texts.items())[:40],
    ]
    alignments = [literal_alignment(text) for _, text in docs]
    pairs_by_doc = [
        [(a_ids[a], b_ids[b]) for a, b, _ in links]
        for a_ids, b_ids, links in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}

    expected_docs = []
    for (doc_id, _), (a_ids, b_ids, links), pairs in zip(
        docs, alignments, pairs_by_doc
    ):
        groups = defaultdict(lambda: ({}, {}))
        for a, b, group in links:
            groups[group][0][a], groups[group][1][b] = str(a_ids[a]), str(b_ids[b])
        serialised = [
            "|".join(",".join(side.values()) for side in sides)
            for sides in groups.values()
        ]
        digest = (
            hashlib.sha256(";".join(serialised).encode()).hexdigest() if groups else ""
        )
        best_link_count = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        sizes = len(a_ids), len(b_ids), len(groups), len(links)
        expected_docs.append(
            (doc_id, *sizes, best_link_count, sum(map(counts.get, pairs)), digest)
        )

    survey = TokenAligner(*files).survey(documents(spark, docs))
    assert_same_rows(survey.documents, expected_docs)
    expected_pairs = [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]
    assert_same_rows(survey.pairs, expected_pairs)


def test_chunking_preserves_summary_and_bounds_peak_memory(files, monkeypatch):
    summarise = TokenAligner(*files)._recipe().summarised
    mixed = f" {generate_text(1, 30)} ".join(EDGE_CASE_TEXTS * 2)
    texts = [mixed, f"{mixed} ", f"{mixed} ▁ end", f"▁ {mixed}", "字" * 200, "a b", ""]
    expected = summarise(pa.array(texts)).to_pylist()
    for slice_bytes in (3, 50):
        monkeypatch.setattr(alignment, "_SLICE_BYTES", slice_bytes)
        assert [summarise(pa.array([text]))[0].as_py() for text in texts] == expected

    monkeypatch.setattr(alignment, "_SLICE_BYTES", 2**14)
    long_text = pa.array([mixed * 600])
    tracemalloc.start()
    summarise(long_text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * long_text.nbytes


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_survey_handles_corpus_without_tokens(spark, files, docs):
    survey = TokenAligner(*files).survey(documents(spark, docs))
    assert_same_rows(survey.documents, [(doc_id, *[0] * 6, "") for doc_id, _ in docs])
