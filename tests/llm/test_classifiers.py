"""Tests for the toxicity and quality classifiers, including evaluation on held-out documents."""

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from limbwise.llm import quality, style, toxicity
from limbwise.llm.quality import QualityFilter, Ranker, RatedCorpus, fit_bradley_terry
from limbwise.llm.queries import quality_scores, toxicity_scores, read_training_labels
from limbwise.llm.style import style_features
from limbwise.llm.toxicity import FtrlConfig, ToxicityModel, extract_text_features
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    labels,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_LABELS = [(None, 1), (1, None), (5, 0), (5, 1), (777_777, 1)]


def corrupt_text(text, fraction):
    """Simulate low-quality text by appending symbols to the given fraction of its words."""
    words = text.split(" ")
    num_corrupted = int(fraction * len(words))
    return " ".join(
        [f"{word}###" for word in words[:num_corrupted]] + words[num_corrupted:]
    )


@pytest.mark.parametrize(
    ("job", "label", "cutoff", "least_recall"),
    [(toxicity_scores, "toxic", 0.5, 0.85), (quality_scores, "quality", 0.3, 0.96)],
)
def test_held_out_accuracy(spark, data_folder, job, label, cutoff, least_recall):
    source = data_folder / "sf0.1"
    scores = job(spark, str(source)).toArrow().to_pandas()
    assert len(scores) == len(
        pd.read_parquet(source / "documents.parquet", columns=["doc_id"])
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= cutoff)).all()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(pd.read_parquet(source / "labels.parquet"))
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(held_out[label]).mean().min() > least_recall
    )


def test_training_labels_exclude_held_out_documents(spark, corpus):
    ids = [row.doc_id for row in read_training_labels(spark, corpus, "toxic").collect()]
    assert ids and all(zlib.crc32(b"%d" % doc_id) % 5 for doc_id in ids)


def test_single_ftrl_step_matches_manual_calculation():
    optimiser = FtrlConfig(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    weights = optimiser.run([np.array([7, 8])], np.array([1]))
    assert weights.to_dict() == pytest.approx(
        dict.fromkeys([7, 8], 0.4 / ((1 + 0.5) / 2 + 0.25))
    )


def test_ftrl_matches_published_algorithm():
    rng = np.random.default_rng(0)
    optimiser = FtrlConfig(alpha=0.5, l1=3, epochs=3)
    examples = [rng.choice(60, 8, replace=False) for _ in range(200)]
    targets = np.array([features.min() < 3 for features in examples], int)
    z, n = Counter(), Counter()

    def compute_weight(i):
        denominator = (
            optimiser.beta + math.sqrt(n[i])
        ) / optimiser.alpha + optimiser.l2
        return (
            (math.copysign(optimiser.l1, z[i]) - z[i]) / denominator
            if abs(z[i]) > optimiser.l1
            else 0
        )

    for features, target in [*zip(examples, targets)] * optimiser.epochs:
        w = {i: compute_weight(i) for i in features}
        g = 1 / (1 + math.exp(-sum(w.values()))) - target
        for i in features:
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / optimiser.alpha * w[i]
            )
            n[i] += g * g
    expected = {i: compute_weight(i) for i in z if compute_weight(i)}
    assert 3 <= len(expected) < 60
    assert optimiser.run(examples, targets).to_dict() == pytest.approx(expected)


def test_chunked_extraction_preserves_features_and_bounds_memory(monkeypatch):
    texts = [generate_text(1, 2000), "", f"a {'b' * 900} c{' ' * 900}d e f"]
    expected = extract_text_features(texts)
    long_text = " ".join([texts[0]] * 1600)
    tracemalloc.start()
    extract_text_features([long_text], among=pd.Index(expected[1][:100]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 * len(long_text)
    monkeypatch.setattr(toxicity, "_SLICE_BYTES", 100)
    assert np.array_equal(extract_text_features(texts), expected)


def test_toxicity_model_learns_rare_non_toxic_indicator(spark):
    train = [(n, generate_text(n, 60) + " kindly" * (n < 8)) for n in range(200)]
    labels_df = labels(spark, [(n, int(n >= 8)) for n, _ in train])
    model = ToxicityModel.fit(documents(spark, train), labels_df)
    test_df = documents(
        spark, [(0, generate_text(900, 60) + " kindly"), (1, generate_text(901, 60))]
    )
    assert all(row.predicted == row.doc_id for row in model.apply(test_df).collect())


@pytest.mark.parametrize("shard_bytes", [30_000, 10**7])
def test_toxicity_model_is_sparse_and_handles_long_and_edge_case_documents(
    spark, shard_bytes
):
    # "zorkface" is a synthetic toxic term.
    train = [
        (n, generate_text(n, 60) + " zorkface" * (n % 4 == 0)) for n in range(100, 300)
    ]
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n, _ in train] + EDGE_CASE_LABELS
    )
    docs = documents(spark, train + make_edge_case_documents())
    model = ToxicityModel.fit(docs, labels_df, shard_bytes=shard_bytes)
    assert 0 < len(model.weights) < 100

    toxic_suffix_doc = (50, generate_text(6, 60_000) + " ZorkFace!")
    rows = model.apply(
        documents(spark, [*make_edge_case_documents(), toxic_suffix_doc])
    ).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert [row.doc_id for row in rows if row.predicted] == [50]
    assert_columns_preserved(rows, "score")


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert fit_bradley_terry(winner_minus_loser, 1e-6) == pytest.approx(
        true_weights, abs=0.08
    )


@pytest.mark.parametrize(
    "text", [generate_text(1, 70), "Buy 42 now now!\n\n# top, x\n# top, x", "y" * 25]
)
def test_style_features_match_reference_counts(text):
    words = re.findall(r"\w+", text.lower())
    lines = list(filter(None, text.split("\n")))
    char_patterns = ["[a-zéñ]", "[A-ZÑ]", "[0-9]", " ", "\n", "[.!]", ",", "#"]
    bigrams = list(zip(["", *words], words))
    word_counts = [
        sum(len(word) <= 3 for word in words),
        sum(len(word) >= 20 for word in words),
        sum(previous == word for previous, word in bigrams),
        len(bigrams) - len(set(bigrams)),
    ]
    line_counts = [
        len(lines) - len(set(lines)),
        sum(line[-1] in ".!" for line in lines),
    ]
    ratios = [
        len(re.findall(pattern, text)) / len(text) for pattern in char_patterns
    ] + [1 / (1 + len(words))]
    ratios += [count / len(words) for count in word_counts] + [
        count / len(lines) for count in line_counts
    ]
    sizes = [len(words), len(words) / len(lines), len("".join(words)) / len(words)]
    assert style_features([text])[0] == pytest.approx(
        [*ratios, *np.sqrt(ratios), *np.log1p(sizes)]
    )


@pytest.mark.parametrize("block", [1, 2, 7, 100])
def test_style_features_are_independent_of_block_boundaries(monkeypatch, block):
    line, long_word = generate_text(1, 9), "Ab" * 150
    texts = [
        f"{line}\n\n{line.upper()}\nso so",
        "so",
        "",
        " ",
        f"{long_word} {long_word.lower()}.",
        "🙂",
    ]
    expected = style_features(texts)
    assert np.array_equal(
        np.vstack([style_features([text]) for text in texts]), expected
    )
    monkeypatch.setattr(style, "_BLOCK_CHARACTERS", block)
    assert np.array_equal(style_features(texts), expected)


def test_style_features_use_bounded_memory_on_long_text():
    long_text = " ".join([generate_text(1, 2000).replace("\n", " ")] * 1600)
    tracemalloc.start()
    style_features([long_text])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 8 * len(long_text)


def test_ranks_from_pairwise_preferences_and_filters_at_quantile(spark):
    docs = documents(
        spark, [(n, corrupt_text(generate_text(0, 400), n / 40)) for n in range(40)]
    )
    pairs = pa.table(
        {"better": [*range(30), None, 99], "worse": [*range(10, 40), 3, 3]}
    )
    ranker = Ranker.fit(docs, spark.createDataFrame(pairs))
    retained_rows = QualityFilter.at_quantile(docs, ranker, 0.25).keep(docs).collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(30))
    assert_columns_preserved(retained_rows)


def test_quality_filter_handles_edge_case_documents(spark):
    train = [
        (n, corrupt_text(generate_text(n, n - 60), n % 3 == 0)) for n in range(100, 200)
    ]
    labels_df = labels(
        spark, [(n, int(n % 3 > 0)) for n, _ in train[::2]] + EDGE_CASE_LABELS
    )
    docs = documents(spark, train + make_edge_case_documents())
    rows = QualityFilter.fit(docs, labels_df).apply(docs, cutoff=0.3).collect()
    assert len(rows) == 111 and all(0 <= row.score <= 1 for row in rows)
    predictions = {row.doc_id: row.predicted for row in rows}
    assert all(predictions[n] == (n % 3 > 0) for n, _ in train) and predictions[4]
    assert_columns_preserved(rows, "score")


def test_rated_corpus_scores_each_text_once_and_selects_minimum_error_threshold(
    spark, monkeypatch
):
    texts = [
        corrupt_text(generate_text(n, 50 + n), (n % 3 == 0) * n / 90) for n in range(90)
    ]
    targets = np.array([n % 3 > 0 for n in range(30)])
    texts_processed = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        quality,
        "style_features",
        lambda t: texts_processed.add(len(t)) or style_features(t),
    )
    labels_df = labels(spark, enumerate(map(int, targets)))
    rated_corpus = RatedCorpus.fit(documents(spark, enumerate(texts)), labels_df)
    scores = [row.score for row in rated_corpus.scored().orderBy("doc_id").collect()]
    retained_rows = rated_corpus.kept().collect()
    assert texts_processed.value == len(texts) + len(targets)

    ratings = style_features(texts) @ rated_corpus.quality_filter.ranker.weights
    margins = ratings - rated_corpus.quality_filter.threshold
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)))
    assert (
        sorted(row.doc_id for row in retained_rows)
        == (margins >= 0).nonzero()[0].tolist()
    )
    error_counts = [
        ((ratings[:30] >= threshold) != targets).sum() for threshold in ratings
    ]
    assert ((margins[:30] >= 0) != targets).sum() == min(error_counts)
    assert_columns_preserved(retained_rows)


@pytest.mark.parametrize("count", [0, 4])
def test_empty_labels_give_neutral_scores_and_retain_all_documents(spark, count):
    docs = documents(spark, make_edge_case_documents()[:count])
    empty_labels_df = labels(spark, [])
    scored_df = ToxicityModel.fit(docs, empty_labels_df).apply(docs)
    assert [row.score for row in scored_df.collect()] == [0.5] * count
    quality_filter = QualityFilter.fit(docs, empty_labels_df)
    assert quality_filter.keep(docs).count() == count
    assert [row.predicted for row in quality_filter.apply(docs).collect()] == [
        1
    ] * count
