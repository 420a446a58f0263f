"""Document quality filtering with a Bradley-Terry ranker and a corpus quantile threshold.

The model prefers document *a* to *b* with probability ``sigmoid(r(a) - r(b))``, where the rating
*r* is linear in language-independent style features. Ratings have no natural zero, so the filter
threshold is set at a quantile of the whole corpus.

Texts are rated in full, very long ones block by block, and nulls are treated as empty. Existing
columns with the same name as an output column are overwritten; all others are preserved. Empty
input produces empty output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.llm.frames import (
    bounded_sample,
    wrap_in_struct,
    labelled_sample,
    apply_text_udf,
    unwrap_struct,
)
from limbwise.llm.ranking import compute_quantile_buckets
from limbwise.llm.style import style_features
from limbwise.settings import require_positive
from limbwise.storage.workspace import stage

_SLICE_BYTES = 2**18
_QUANTILES = 100_000
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature in ``style_features``."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        *,
        max_pairs: int = 50_000,
        ridge: float = 1e-4,
    ) -> "Ranker":
        """Minimise the logistic loss on the feature differences of ``better`` and ``worse`` ids.

        Trains on the full texts of up to ``max_pairs`` sampled pairs. Pairs with a null or unknown
        id are ignored, and documents are deduplicated by id. If no pairs remain, all ratings are
        zero.
        """
        require_positive(max_pairs=max_pairs, ridge=ridge)
        pairs = bounded_sample(
            preferences.select("better", "worse").dropna(), max_pairs
        ).toArrow()
        sampled_ids = docs.sparkSession.createDataFrame(pairs).select(
            F.explode(F.array("better", "worse")).alias("doc_id")
        )
        vectors = apply_text_udf(
            lambda texts: pa.array(list(style_features(texts.to_pylist()))),
            "array<double>",
            _SLICE_BYTES,
        )
        doc_features = (
            docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
            .select("doc_id", vectors.alias("features"))
            .groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
        features = (
            pc.list_flatten(doc_features["features"]).to_numpy().reshape(-1, _FEATURES)
        )
        row_indices = [
            pc.index_in(ids, doc_features["doc_id"]) for ids in pairs.columns
        ]
        better, worse = pa.table(row_indices, pairs.column_names).drop_null().columns
        return cls(
            fit_bradley_terry(
                features[better.to_numpy()] - features[worse.to_numpy()], ridge
            )
        )

    def rating(self) -> Column:
        """Return a column that rates each row's ``text``; higher is better."""

        def rate_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                (style_features(texts.to_pylist()) * self.weights).sum(axis=1)
            )

        return apply_text_udf(rate_batch, "double", _SLICE_BYTES)


@dataclass(frozen=True)
class QualityFilter:
    """A ranker, its minimum passing rating, and the fraction of the corpus below that threshold."""

    ranker: Ranker
    threshold: float
    rejected_share: float

    @classmethod
    def at_quantile(
        cls, docs: DataFrame, ranker: Ranker, share: float
    ) -> "QualityFilter":
        """Build a filter that rejects the given share of ``docs``. Tied ratings are never split."""
        if not 0 <= share <= 1:
            raise ValueError(f"share must be from 0 to 1, not {share!r}")
        quantiles, thresholds = _compute_quantiles(
            docs.select(ranker.rating().alias("rating"))
        )
        index = np.searchsorted(quantiles, share)
        return cls(ranker, float(thresholds[index]), float(quantiles[index]))

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
    ) -> "QualityFilter":
        """Train on up to ``max_examples`` rows of ``doc_id`` and ``label`` (1 is high quality).

        The ranker learns to prefer positive examples to negative ones, and the threshold is the
        quantile of all ``docs`` that misclassifies the fewest examples. Null and conflicting labels
        are ignored. Nothing is rejected unless both classes are present.
        """
        return RatedCorpus.fit(
            docs, labels, ["doc_id"], max_examples=max_examples
        ).quality_filter

    def apply(self, docs: DataFrame, *, cutoff: float = 0.5) -> DataFrame:
        """Add ``score`` (0 to 1, equal to ``cutoff`` at the threshold) and ``predicted`` columns.

        An empty text is rated as the shortest possible text. Identical texts get identical scores.
        """
        return _with_predictions(
            wrap_in_struct(docs, rating=self.ranker.rating()), self.threshold, cutoff
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with all columns unchanged."""
        return docs.filter(self.ranker.rating() >= self.threshold)


@dataclass(frozen=True)
class RatedCorpus:
    """A fitted filter and the ratings used to set its threshold, stored to avoid recomputation."""

    quality_filter: QualityFilter
    ratings: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        columns: Sequence[str] = ("*",),
        *,
        max_examples: int = 20_000,
    ) -> "RatedCorpus":
        """Train as in ``QualityFilter.fit``, storing the given ``columns`` with each rating."""
        require_positive(max_examples=max_examples)
        spark = docs.sparkSession
        examples = labelled_sample(labels, max_examples).toArrow()
        preferences = spark.createDataFrame(_build_preference_pairs(examples))
        ranker = Ranker.fit(docs, preferences, max_pairs=2 * max_examples)
        row = F.struct(*columns).alias("row")
        rating = ranker.rating().alias("rating")
        if not ranker.weights.any():
            return cls(QualityFilter(ranker, -1.0, 0.0), docs.select(row, rating))
        ratings = stage(docs.select(row, "doc_id", rating))
        labelled = (
            ratings.join(F.broadcast(spark.createDataFrame(examples)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("rating").alias("rating"))
            .toArrow()
        )
        quantiles, thresholds = _compute_quantiles(ratings)
        index = _find_best_threshold(
            thresholds, labelled["rating"].to_numpy(), labelled["label"].to_numpy()
        )
        return cls(
            QualityFilter(ranker, float(thresholds[index]), float(quantiles[index])),
            ratings,
        )

    def scored(self, *, cutoff: float = 0.5) -> DataFrame:
        """Return the stored columns plus the output columns of ``QualityFilter.apply``."""
        return _with_predictions(self.ratings, self.quality_filter.threshold, cutoff)

    def kept(self) -> DataFrame:
        """Return the stored columns for the rows that pass the filter."""
        return unwrap_struct(
            self.ratings.filter(F.col("rating") >= self.quality_filter.threshold)
        )


def fit_bradley_terry(feature_diffs: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights to winner-minus-loser feature differences using the damped Newton method."""
    weights = np.zeros(feature_diffs.shape[1])
    if len(feature_diffs) == 0:
        return weights
    # The floor on the scale prevents near-constant features from getting very large weights.
    scale = np.sqrt((feature_diffs**2).mean(axis=0)) + 0.05
    x = feature_diffs / scale

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -x @ w).mean() + ridge / 2 * w @ w

    for _ in range(_NEWTON_STEPS):
        residual = 0.5 - 0.5 * np.tanh(x @ weights / 2)
        hessian = (x.T * (residual * (1 - residual))) @ x / len(x) + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, residual @ x / len(x) - ridge * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights / scale


def _build_preference_pairs(examples: pa.Table) -> pa.Table:
    """Pair each example with roughly two or more examples of the opposite class."""
    labels = examples["label"].to_numpy()
    positives = (labels == 1).nonzero()[0]
    negatives = (labels == 0).nonzero()[0]
    n_pairs = (
        2 * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    shuffled_negatives = np.random.default_rng(0).permutation(
        np.resize(negatives, n_pairs)
    )
    ids = examples["doc_id"]
    return pa.table(
        {
            "better": ids.take(np.resize(positives, n_pairs)),
            "worse": ids.take(shuffled_negatives),
        }
    )


def _with_predictions(ratings: DataFrame, threshold: float, cutoff: float) -> DataFrame:
    score = 1 / (
        1 + F.exp(threshold - F.col("rating") - math.log(cutoff / (1 - cutoff)))
    )
    return unwrap_struct(ratings, score=score, predicted=(score >= cutoff).cast("int"))


def _compute_quantiles(ratings: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending fractions of the corpus and the rating threshold that rejects each one."""
    buckets = compute_quantile_buckets(ratings, F.col("rating"), _QUANTILES).toArrow()
    thresholds = np.append(buckets["lowest"].to_numpy() - 1e-9, math.inf)
    return np.append(buckets["cell"].to_numpy() / _QUANTILES, 1.0), thresholds


def _find_best_threshold(
    thresholds: np.ndarray, ratings: np.ndarray, labels: np.ndarray
) -> int:
    """Return the index of the threshold with the fewest misclassifications.

    Among tied thresholds, choose the first at or above the midpoint of their range.
    """
    positives = np.sort(ratings[labels == 1])
    negatives = np.sort(ratings[labels == 0])
    errors = positives.searchsorted(thresholds[:-1]) - negatives.searchsorted(
        thresholds[:-1]
    )
    best = (errors == errors.min()).nonzero()[0]
    return int(best[thresholds[best].searchsorted(thresholds[best[[0, -1]]].mean())])


_FEATURES = style_features([""]).shape[1]
