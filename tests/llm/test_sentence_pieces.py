import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from limbwise.llm.merge_agenda import BpeMerger
from limbwise.llm.queries import run_sentence_piece_round_trip
from limbwise.llm.sentence_pieces import MergeEncoder, SentencePieceTokenizer
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)

FRAGMENTS = [
    *"  \n\t.aé字7▁\x00🙂𓀀",
    " " * 19,
    "the",
    "ing",
    "====",
    "<s>",
    "<0x41>",
    "<unk>",
]


@pytest.fixture(scope="module")
def model_file(vocabularies):
    return vocabularies / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def test_encoder_matches_sentencepiece_when_cache_overflows(
    model_file, library, monkeypatch
):
    encoder = MergeEncoder(model_file.read_bytes(), True, True, check_every=1000)
    monkeypatch.setattr(encoder, "_cache_limit", 5000)
    text_strategy = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
        "".join
    )

    @settings(max_examples=400, deadline=None)
    @given(st.lists(text_strategy, min_size=1))
    def check(texts):
        expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
        assert encoder.ids_of(pa.array(texts)).to_pylist() == expected

    check()


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("ab\x00", min_size=1, max_size=4), st.integers(-3, 0), max_size=30
    ),
    st.lists(
        st.text("ab\x00", max_size=12) | st.text("ab", min_size=30, max_size=36),
        max_size=8,
    ),
)
def test_short_and_long_segments_match_naive_bpe_with_tied_scores(scores, texts):
    scores = {"a": 0, "b": 0} | scores
    ids = {piece: 256 + index for index, piece in enumerate(scores)}

    def reference_encode(text):
        symbols = list(text)
        while pairs := [
            (-scores[pair], left, pair)
            for left, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in scores
        ]:
            _, left, pair = min(pairs)
            symbols[left : left + 2] = [pair]
        return [ids[symbol] if symbol in ids else ord(symbol) for symbol in symbols]

    encoded = BpeMerger(ids, scores, range(256)).encode(texts)
    assert [np.frombuffer(row, "<u4").tolist() for row in encoded] == list(
        map(reference_encode, texts)
    )


def test_raises_on_mismatch_with_sentencepiece(model_file, monkeypatch):
    monkeypatch.setattr(BpeMerger, "_merge_rows", lambda self, table: None)
    with pytest.raises(ValueError, match="differ from the library"):
        MergeEncoder(model_file.read_bytes(), False, False, 1).ids_of(
            pa.array(["", "the end"])
        )


def test_job_matches_sentencepiece(spark, corpus, corpus_texts, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library.encode(text, add_eos=True)
        for doc_id, text in corpus_texts.items()
    }
    assert sorted(run_sentence_piece_round_trip(spark, corpus).collect()) == sorted(
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded.items()
    )


def test_encodes_and_decodes_edge_case_rows(spark, model_file, library):
    tokenizer = SentencePieceTokenizer(model_file)
    docs = [*make_edge_case_documents(), (8, "ab" * 50_000)]
    rows = tokenizer.decode(tokenizer.encode(documents(spark, docs))).collect()
    assert [(row.doc_id, row.text) for row in rows] == docs
    for row in rows:
        assert row.ids == library.encode(
            row.text or ""
        ) and row.decoded == library.decode(row.ids)
    assert_columns_preserved(rows, "ids")
    assert_columns_preserved(
        tokenizer.round_trip(documents(spark, docs[:1])).collect(), "ids"
    )


@pytest.mark.parametrize("id_type", ["smallint", "int", "bigint"])
def test_decode_ignores_null_ids(spark, model_file, id_type):
    df = spark.sql(
        f"SELECT * FROM VALUES (NULL), (array(NULL, {id_type}(272))) AS t(ids)"
    )
    assert [
        row.decoded for row in SentencePieceTokenizer(model_file).decode(df).collect()
    ] == ["", "the"]


def test_empty_corpus(spark, model_file):
    assert (
        SentencePieceTokenizer(model_file).round_trip(documents(spark, [])).collect()
        == []
    )
