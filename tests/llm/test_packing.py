import json
import zlib
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from limbwise.llm.byte_pairs import HuggingFaceEncoder
from limbwise.llm.frames import MAX_TASKS
from limbwise.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from limbwise.llm.queries import get_packed_pieces
from limbwise.storage.workspace import stage
from tests.llm.support import documents, make_edge_case_documents, generate_text

FRAGMENTS = [
    *"  \n\n\t.,'sAé字7\xa0\x85\x1c\u2003\u3000🙂",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return vocabularies / "byte_bpe_50k.json"


def check_sequence_lengths(pieces, window):
    """Assert that pieces are contiguous and fit the window, then return each sequence's length."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def assert_encoding_matches_library(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == expected


def make_merge_all_tokenizer(unmergeable_token="\u0100"):
    """Build a synthetic BPE tokenizer that exposes incorrect segment boundaries.

    Every byte pair merges unless it contains ``unmergeable_token``.
    """
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [
        pair for pair in product(alphabet, repeat=2) if unmergeable_token not in pair
    ]
    tokens = [*alphabet, *map("".join, merges), "kalo"]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@given(st.lists(st.integers(1, 21), max_size=60))
def test_best_fit_decreasing_matches_linear_scan(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=21,
        )
        if capacity < 21:
            remaining_capacities.remove(capacity)
        remaining_capacities.append(capacity - length)
    windows, _ = best_fit_decreasing(np.array(lengths, int), 21)
    assert sorted(21 - np.bincount(windows, lengths)) == sorted(remaining_capacities)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segmented_encoding_matches_reference_tokenizer(vocabularies, name):
    tokenizer_json = (vocabularies / name).read_text(encoding="utf-8")
    encoder = HuggingFaceEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == expected

    check_encoding()


def test_uncached_words_are_not_tokenized_individually(vocabulary, monkeypatch):
    tokenizer_json = vocabulary.read_text(encoding="utf-8")
    encoder = HuggingFaceEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    monkeypatch.setattr(encoder, "_tokenizer", spy := Mock(wraps=tokenizer))
    assert_encoding_matches_library(
        tokenizer, encoder, [generate_text(seed, 500) for seed in range(20)]
    )
    encoded_segments = [
        segment for call in spy.encode.call_args_list for segment in call.args[0]
    ]
    assert sorted(encoded_segments) == ["\n", "."]


def test_each_word_is_encoded_once_regardless_of_context(vocabulary, monkeypatch):
    tokenizer_json = vocabulary.read_text(encoding="utf-8")
    encoder = HuggingFaceEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    monkeypatch.setattr(
        encoder, "encode_segments", spy := Mock(wraps=encoder.encode_segments)
    )
    words = ["kalo", "MITU", "doré"]
    suffixes = [".", ",", "!", "?)", ";", "'s"]
    assert_encoding_matches_library(
        tokenizer,
        encoder,
        [f"{w}{suffix}\n{w}" for w, suffix in product(words, suffixes)],
    )
    encoded_segments = [
        segment for call in spy.call_args_list for segment in call.args[0]
    ]
    assert sorted(encoded_segments) == sorted([*words, *suffixes, "\n"])


def test_segment_boundaries_match_reference_tokenizer_across_unicode_characters():
    tokenizer = make_merge_all_tokenizer()
    characters = [chr(code) for code in range(0xD800)]
    texts = [f"x{char} {char}!\n{char}" for char in characters]
    texts += map("".join, product(" \n\0's_é×字7\xa0", repeat=4))
    assert_encoding_matches_library(
        tokenizer, HuggingFaceEncoder(tokenizer.to_str()), texts
    )


@pytest.mark.parametrize(
    ("inert", "added", "options"),
    [
        (None, [], {}),
        ("\u0100", ["mit"], {}),
        ("\u0100", ["<a-b>", AddedToken("7o", single_word=True)], {}),
        ("\u0100", [], {"ignore_merges": True}),
        ("\u0100", [], {"end_of_word_suffix": "!"}),
    ],
)
def test_nonstandard_byte_level_vocabularies_preserve_token_ids(inert, added, options):
    tokenizer = make_merge_all_tokenizer(inert)
    tokenizer.add_tokens(added)
    config = json.loads(tokenizer.to_str())
    tokenizer_json = json.dumps({**config, "model": config["model"] | options})
    texts = ["kalo", "mitu sen o x<a-b>y 7o_ 7o!", generate_text(1, 50)]
    assert_encoding_matches_library(
        Tokenizer.from_str(tokenizer_json), HuggingFaceEncoder(tokenizer_json), texts
    )


def test_packing_job_preserves_all_tokens_with_low_padding(
    spark, corpus, corpus_texts, vocabulary
):
    pieces = get_packed_pieces(spark, corpus).collect()
    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = check_sequence_lengths(pieces, 2048)
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_documents_round_trip_through_sequences(spark, vocabulary):
    docs = make_edge_case_documents()
    tokenizer = Tokenizer.from_file(str(vocabulary))
    pieces_df = stage(
        pack_documents(
            documents(spark, docs), vocabulary, window=100, end_id=7, group_bytes=90_000
        )
    )
    sequence_lengths = check_sequence_lengths(pieces_df.collect(), 100)
    actual = defaultdict(Counter)
    for sequence in assemble_sequences(pieces_df, window=100, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert sequence.length == sequence_lengths[sequence.sequence_id]
        assert len(ids) == (
            sequence.length if sequence.length.bit_count() == 1 else 100
        )
        assert set(ids[sequence.length :]) <= {9}
        chunks = np.split(
            ids[: sequence.length], [doc.offset for doc in sequence.documents[1:]]
        )
        for doc, chunk in zip(sequence.documents, chunks):
            actual[doc.doc_id][tuple(chunk)] += 1
    expected = defaultdict(Counter)
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected[doc_id].update(
            tuple(ids[start : start + 100]) for start in range(0, len(ids), 100)
        )
    assert actual == expected


def test_packs_multiple_groups_per_task(spark, vocabulary, configure):
    configure(MAX_TASKS.key, 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    docs = documents(spark, [(n, generate_text(n, 1 + n % 40)) for n in range(600)])
    pieces_df = pack_documents(docs, vocabulary, window=64, end_id=1, group_bytes=3000)
    assert pieces_df.rdd.getNumPartitions() == 2
    pieces = pieces_df.collect()
    lengths = check_sequence_lengths(pieces, 64)
    token_counts = {row.doc_id: row.doc_tokens for row in pieces}
    assert len(token_counts) == 600 and lengths.total() == sum(
        token_counts.values()
    ) > 0.9 * 64 * len(lengths)


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert (
        pack_documents(documents(spark, []), vocabulary, window=8, end_id=1).collect()
        == []
    )
