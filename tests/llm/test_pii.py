"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from limbwise.llm import pii
from limbwise.llm.pii import PiiTagger
from limbwise.llm.pii_patterns import pattern_spans
from limbwise.llm.queries import find_pii_spans
from limbwise.llm.skip_chain import (
    SharedPotentialEdges,
    Mentions,
    MessagePassing,
    SkipChainField,
    TokenGraph,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(term - 9 * (term > 9) for term in terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.fit(
        documents(spark, [(n, generate_text(n, 30)) for n in range(100, 400)])
    )


def found(tagger, text):
    return [(kind, text[start:end]) for kind, start, end, _ in tagger.spans([text])[0]]


FRAGMENTS = [
    *"@.+-_ ()aé1٣",
    "a@b.c",
    "0255",
    "256",
    "1.2.3",
    "4111 1111 ",
    "11111111",
    "+1 555",
]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_long_alphanumeric_runs_do_not_cause_excessive_backtracking():
    text = f"{'a' * 300_000} @ {'7' * 300_000} {'0' * 5000}1.2.3.4"
    assert [span.kind for span in pattern_spans(text)] == ["ip"]


def test_pii_job_reports_all_pattern_spans_with_few_false_positives(
    spark, corpus, corpus_texts
):
    rows = find_pii_spans(spark, corpus).collect()
    docs_with_extra_spans = 0
    assert len(rows) == len(corpus_texts)
    for row in rows:
        spans = reference_pii_spans(corpus_texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert set(span_strings) <= set(row.spans.split(","))
        docs_with_extra_spans += row.spans != ",".join(span_strings)
    assert docs_with_extra_spans <= 0.003 * len(rows)


@pytest.mark.parametrize(("severed", "tolerance"), [([1], 1e-9), ([], 0.01)])
def test_message_passing_is_exact_on_tree_and_approximate_on_cycle(severed, tolerance):
    rng = np.random.default_rng(0)
    node_potentials = np.exp(rng.normal(size=(3, 5)))
    edge_potentials = np.exp(rng.normal(size=(2, 3, 3)) / 2)
    chain_edges = SharedPotentialEdges(
        slice(None, -1), slice(1, None), np.array(severed, int)
    )
    exact = np.zeros((3, 5))
    for y in itertools.product(range(3), repeat=5):
        chain_factors = [
            edge_potentials[0, y[i], y[i + 1]] for i in range(4) if i not in severed
        ]
        exact[y, range(5)] += np.prod(
            [
                *node_potentials[y, range(5)],
                *chain_factors,
                edge_potentials[1, y[0], y[4]],
            ]
        )
    edge_sets = [chain_edges, SharedPotentialEdges(np.array([0]), np.array([4]))]
    beliefs = MessagePassing(node_potentials, edge_sets, edge_potentials, 10).beliefs()
    assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    uncued_text = f"{generate_text(1, 500)} Ka Quillfeather mi lo. "
    uncued_text += f"{generate_text(2, 300)} Tu Quillfeathers vi Brambleton o"
    text = f"Dear Quillfeather, ka mi. {uncued_text}"
    assert found(tagger, text) == [("name", "Quillfeather")] * 2 + [
        ("name", "Quillfeathers")
    ]
    assert found(tagger, uncued_text) == []
    assert tagger.spans(["Dear Quillfeather, ka mi.", uncued_text])[1] == []

    linear_chain_crf = replace(
        tagger.field, couplings=tagger.field.couplings * [[[1]], [[0]], [[0]]]
    )
    assert len(found(replace(tagger, field=linear_chain_crf), text)) <= 1


def repeated(mentions):
    return " ".join(
        f"{generate_text(n, 12)} Ka mi {mention} lo tu."
        for n, mention in enumerate(mentions)
    )


@pytest.mark.parametrize("repeats", [50, 2000])
@pytest.mark.parametrize(
    ("kind", "cue", "first", "forms"),
    [
        ("name", "Dear {}, ka mi.", "Quillfeather", ["Quillfeather"]),
        ("name", "Dear {}, ka mi.", "Quillfeather", ["Quillfeathers"]),
        ("name", "Dear {}, ka mi.", "Quillfeather", ["Quillfeather", "Quillfeathers"]),
        ("name", "Dear {}, ka mi.", "Zorn", ["Zorn", "Zorns"]),
        ("phone", "Ka mi call me at {} lo tu.", "202-555-0143", ["202-555-0143"]),
    ],
)
def test_single_context_cue_tags_all_repeated_mentions(
    tagger, kind, cue, first, forms, repeats
):
    mentions = forms * (repeats // len(forms))
    cued_text = cue.format(first)
    uncued_text = repeated(mentions)
    assert found(tagger, f"{cued_text} {uncued_text}") == [
        (kind, text) for text in [first, *mentions]
    ]
    assert found(tagger, f"{uncued_text} {cued_text}") == [
        (kind, text) for text in [*mentions, first]
    ]
    assert found(tagger, uncued_text) == []


def test_messages_propagate_to_end_of_long_chain():
    node_potentials = np.ones((2, 300))
    node_potentials[0, 0] = 1e-9
    edge_potentials = np.array([[[0.999, 0.001], [0.001, 0.999]]])
    chain_edges = SharedPotentialEdges(slice(None, -1), slice(1, None))
    beliefs = MessagePassing(
        node_potentials, [chain_edges], edge_potentials, 10
    ).beliefs()
    assert beliefs[1] == pytest.approx((1 + 0.998 ** np.arange(300)) / 2)


def brute_force_marginals(crf, graph):
    """Return chain-only and full CRF marginals by enumerating every label assignment.

    Assumes that token ``i`` has feature ``i``.
    """
    num_tokens = len(graph.owner)
    edge_potentials = np.exp(crf.couplings)
    y = np.array(list(itertools.product(range(3), repeat=num_tokens))).T
    weights = np.exp(crf.weights[np.arange(num_tokens)[:, None], y].sum(axis=0))

    def compute_marginals():
        return np.array([(y == label) @ weights for label in range(3)]) / weights.sum()

    for left in np.flatnonzero(np.diff(graph.owner) == 0):
        weights *= edge_potentials[0, y[left], y[left + 1]]
    chain_marginals, (tokens, groups, forms) = compute_marginals(), graph.mentions
    for group in set(groups):
        form_by_token = dict(zip(tokens[groups == group], forms[groups == group]))
        hub = min(form_by_token, key=lambda token: chain_marginals[0, token])
        for token in (
            form_by_token.keys() - {hub} if chain_marginals[0, hub] <= 0.5 else ()
        ):
            potential = edge_potentials[
                1 if form_by_token[token] == form_by_token[hub] else 2
            ]
            weights *= (
                potential[y[hub], y[token]]
                / (potential @ chain_marginals[:, token])[y[hub]]
            )
    return chain_marginals, compute_marginals()


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize(
    ("owner", "tolerance"),
    [([0, 0, 0, 1, 2, 2, 3, 4], 1e-6), ([0] * 8, 0.02)],
    ids=["tree", "loops"],
)
def test_marginals_with_hubs_match_brute_force(seed, owner, tolerance):
    rng = np.random.default_rng(seed)
    couplings = rng.normal(size=(3, 3, 3)) / 3 + np.eye(3) * [[[0]], [[1.5]], [[1]]]
    crf = SkipChainField(pd.RangeIndex(8), rng.normal(size=(9, 3)), couplings, 10)
    mentions = Mentions(
        *np.array([[0, 3, 6, 1, 5, 7], [1, 1, 1, 2, 2, 2], [1, 1, 3, 2, 4, 2]])
    )
    graph = TokenGraph(np.arange(8)[None], np.array(owner), mentions)
    chain_marginals, exact = brute_force_marginals(crf, graph)
    assert crf.marginals(graph) == pytest.approx(exact, abs=tolerance)
    assert np.abs(exact - chain_marginals).max() > 0.1


def test_spans_are_independent_of_chunk_size(tagger, monkeypatch):
    text = (
        f"{repeated(['Zorn', 'Zorns', '202-555-0143'] * 4)} Dear Ana Zorn, call me at "
    )
    text += f"202-555-0143 lo a@b.example {repeated(['Ana Zorn', 'Brambleton'] * 4)}"
    expected = tagger.spans([text, ""])
    assert len(expected[0]) == 19
    for chunk_size in (37, 200, 1000):
        monkeypatch.setattr(pii, "_FIELD_CHARS", chunk_size)
        assert tagger.spans([text, ""]) == expected


def test_long_text_is_fully_tagged_in_bounded_memory(tagger):
    text = f"Ka mi Zorn lo. {generate_text(1, 20_000) * 40} Dear Zorn, ka mi."
    tracemalloc.start()
    names = found(tagger, text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert names == [("name", "Zorn")] * 2
    assert peak_bytes < 12 * len(text)


def test_words_sharing_only_a_prefix_with_a_name_are_not_tagged(tagger):
    text = "Mr. Marker wrote. The Market fell. Marketing rose and Markets closed."
    assert found(tagger, text) == [("name", "Marker")]
    assert (
        found(tagger, "Dear Customer, our Custom is to pay the Customs at once.") == []
    )


def test_detects_full_names_starting_with_common_given_names(tagger):
    names = found(tagger, "Yesterday Maria Gonzalez met John Smith at noon.")
    assert names == [("name", "Maria Gonzalez"), ("name", "John Smith")]


def test_training_uses_full_text_of_long_documents(spark, monkeypatch):
    texts = [generate_text(seed, 2000) for seed in range(3)]
    background_texts = []
    monkeypatch.setattr(
        pii, "planted_examples", lambda chunks, _: background_texts.extend(chunks)
    )
    monkeypatch.setattr(PiiTagger, "from_examples", lambda _: None)
    PiiTagger.fit(documents(spark, enumerate(texts)))
    assert sorted(" ".join(background_texts).split()) == sorted(" ".join(texts).split())


def test_saved_and_reloaded_tagger_finds_same_spans(tagger, tmp_path):
    tagger.save(tmp_path / "tagger.npz")
    text = "Dear Quillfeather, call me at 202-555-0143 lo tu."
    assert (
        found(PiiTagger.load(tmp_path / "tagger.npz"), text)
        == found(tagger, text)
        != []
    )


def test_phone_number_detection_depends_on_context(tagger):
    assert found(tagger, "Ka mi call me at 202-555-0143 lo tu.") == [
        ("phone", "202-555-0143")
    ]
    assert found(tagger, "Ka mi part no. 202-555-0143 lo tu.") == []


def test_tagging_and_redaction_handle_edge_case_documents(spark, tagger):
    pii_text = "🙂 ann@mail.example, 10.0.0.7 mi +4.111.111.111 lo 4111 1111 1111 1111."
    docs = documents(
        spark,
        [*make_edge_case_documents(), (9, f"{generate_text(8, 30_000)} {pii_text}")],
    )
    tagged = tagger.find(docs).collect()
    assert [len(row.pii) for row in tagged] == [0] * len(make_edge_case_documents()) + [
        5
    ]
    assert [span[:3] for span in tagged[-1].pii] == reference_pii_spans(tagged[-1].text)
    assert_columns_preserved(tagged, "pii")

    redacted = tagger.redact(docs).collect()
    assert [
        (row.doc_id, row.text) for row in redacted[:-1]
    ] == make_edge_case_documents()
    assert (
        redacted[-1].text
        == f"{generate_text(8, 30_000)} 🙂 [EMAIL], [IP] mi [PHONE] lo [CARD]."
    )
    assert_columns_preserved(redacted)


def test_empty_corpus_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert PiiTagger.fit(empty_df, examples=20).find(empty_df).collect() == []
