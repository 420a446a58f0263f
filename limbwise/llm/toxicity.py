"""A toxicity classifier: FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

Each shard of labelled texts is trained on all its features with the online updates of McMahan et
al. (2013), using per-coordinate learning rates, and the shard weights are averaged. L1
regularisation reduces millions of features to a few hundred per shard, so the hash space can be
large enough to make collisions negligible while the model stays small enough to broadcast. Scoring
needs no shuffle.

A feature present in a text is valued at its absolute log-count ratio between the two classes (Wang
and Manning, 2012). This drops no features, but down-weights the thousands common to all texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.llm.arrays import bounds_of, combine_hashes, distinct, slice_by_weight
from limbwise.llm.frames import labelled_sample, apply_text_udf, text_or_empty
from limbwise.llm.words import Words, split_overlapping_passages
from limbwise.settings import require_positive
from limbwise.storage.workspace import ScratchSpace, stage_with_totals

_FEATURE_BITS = 44
_BIAS = 2**_FEATURE_BITS
_STEM_LENGTHS = (4, 5, 6)
_GAPS = (1, 2)
_PRIOR_COUNT = 10
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + grad_norm)``.

    ``grad_norm`` is the square root of the coordinate's sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    epochs: int = 5

    def run(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        *,
        by_ratio: bool = False,
    ) -> pd.Series:
        """Train on each example's distinct features and return their non-zero log-odds contributions.

        A feature's value is 1, or its log-count ratio if ``by_ratio`` is set.
        """
        feature_idx, features = pd.factorize(np.concatenate(examples))
        sizes = list(map(len, examples))
        values = np.ones(len(features))
        if by_ratio:
            values = np.where(
                features == _BIAS, 1, _log_count_ratios(feature_idx, sizes, labels)
            )
        examples = np.split(feature_idx, bounds_of(sizes)[1:-1])
        z = np.zeros(len(features))
        grad_norm = np.zeros(len(features))
        for active, label in [*zip(examples, labels)] * self.epochs:
            old_z = z[active]
            old_norm = grad_norm[active]
            value = values[active]
            weights = self._weights(old_z, old_norm)
            gradient = (_sigmoid((weights * value).sum()) - label) * value
            grad_norm[active] = new_norm = np.sqrt(old_norm**2 + gradient**2)
            z[active] = old_z + gradient - (new_norm - old_norm) / self.alpha * weights
        coefficients = pd.Series(self._weights(z, grad_norm) * values, features)
        return coefficients[coefficients != 0]

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Apply the closed-form proximal step to the accumulator ``z``; zero where ``|z| <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, stored as non-zero weights indexed by feature hash and a bias."""

    weights: pd.Series
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        optimiser: FtrlConfig = FtrlConfig(),
        max_examples: int = 20_000,
        shard_bytes: int = 12_000_000,
    ) -> "ToxicityModel":
        """Train on ``labels``, which has ``doc_id`` and ``label`` columns (1 means toxic).

        Training uses every feature of the full texts of at most ``max_examples`` labelled ids, in
        shards of about ``shard_bytes`` of text. Null and conflicting labels are ignored, and a
        duplicate id uses the text that sorts first. With no examples, all scores are 0.5.
        """
        require_positive(max_examples=max_examples, shard_bytes=shard_bytes)
        examples = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(labelled_sample(labels, max_examples)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("draw", F.xxhash64("doc_id", F.lit(0)))
        )
        with ScratchSpace() as scratch:
            total_bytes = F.sum(F.octet_length("text") + 1)
            examples, totals = stage_with_totals(
                examples, scratch.stage, size=total_bytes
            )
            num_shards = math.ceil((totals["size"] or 1) / shard_bytes)
            mean_weights = (
                examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
                .repartition(num_shards, "shard")
                .groupBy("shard")
                .applyInArrow(
                    lambda rows: _train(rows, optimiser), "feature long, weight double"
                )
                .groupBy("feature")
                .agg((F.sum("weight") / num_shards).alias("weight"))
                .toArrow()
            )
        weights = pd.Series(
            mean_weights["weight"].to_numpy(), mean_weights["feature"].to_numpy()
        )
        return cls(weights.drop(_BIAS, errors="ignore"), float(weights.get(_BIAS, 0.0)))

    def apply(self, docs: DataFrame, *, cutoff: float = 0.5) -> DataFrame:
        """Add ``score`` (the probability of toxicity) and ``predicted`` (1 if ``score >= cutoff``).

        Each feature counts once per text. Null texts and texts without words are scored on the bias
        alone, and identical texts get identical scores. Very long texts are scored in full, one
        passage at a time. Existing output columns are overwritten; empty input gives empty output.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            weights = broadcast_weights.value
            text_idx, features = extract_text_features(
                texts.to_pylist(), among=weights.index
            )
            feature_weights = weights.to_numpy()[weights.index.get_indexer(features)]
            return pa.array(
                _sigmoid(bias + np.bincount(text_idx, feature_weights, len(texts)))
            )

        scored = docs.withColumn(
            "score", apply_text_udf(score_batch, "double", _SLICE_BYTES)
        )
        return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def extract_text_features(
    texts: list[str], among: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature hash) pairs in text order, limited to ``among`` if given."""
    pair_batches = [np.zeros(0, np.int64)]
    for text_idx, features in _extract_passage_features(texts):
        pairs = text_idx << _FEATURE_BITS | features
        pair_batches.append(
            distinct(
                pairs if among is None else pairs[among.get_indexer(features) >= 0]
            )
        )
    pairs = distinct(np.concatenate(pair_batches))
    return pairs >> _FEATURE_BITS, pairs & _BIAS - 1


def _extract_passage_features(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every unigram, stem, bigram and 1-skip bigram.

    Stems are truncated unigrams, which lets inflected forms of an insult share a feature.
    """
    passages_by_text = [
        list(split_overlapping_passages(text, _SLICE_BYTES, max(_GAPS)))
        for text in texts
    ]
    passages = [
        passage for text_passages in passages_by_text for passage in text_passages
    ]
    passage_to_text = np.arange(len(texts)).repeat(list(map(len, passages_by_text)))
    for batch_slice in slice_by_weight(
        [len(passage) + 1 for passage in passages], _SLICE_BYTES
    ):
        words = Words(passages[batch_slice])
        text_idx, unigrams = passage_to_text[batch_slice][words.owner], words.hashes
        feature_groups = [(text_idx, combine_hashes(1, unigrams))]
        feature_groups += [
            (text_idx, combine_hashes(10 + size, words.stems(size)))
            for size in _STEM_LENGTHS
        ]
        for gap in _GAPS:
            left = (words.owner[:-gap] == words.owner[gap:]).nonzero()[0]
            feature_groups.append(
                (
                    text_idx[left],
                    combine_hashes(1 + gap, unigrams[left], unigrams[left + gap]),
                )
            )
        text_idx, hashes = map(np.concatenate, zip(*feature_groups))
        yield text_idx, (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _train(shard: pa.Table, optimiser: FtrlConfig) -> pa.Table:
    shard = shard.sort_by("draw")
    examples = [
        np.append(extract_text_features([text.as_py()])[1], _BIAS)
        for text in shard["text"]
    ]
    weights = optimiser.run(examples, shard["label"].to_numpy(), by_ratio=True)
    return pa.table({"feature": weights.index.to_numpy(), "weight": weights.to_numpy()})


def _log_count_ratios(
    feature_idx: np.ndarray, sizes: list[int], labels: np.ndarray
) -> np.ndarray:
    """Return each feature's smoothed absolute log-count ratio, adjusted for class imbalance."""
    toxic_rate = (labels.sum() + 1) / (len(labels) + 2)
    toxic_counts = np.bincount(feature_idx, labels.repeat(sizes))
    clean_counts = np.bincount(feature_idx) - toxic_counts
    return np.abs(
        np.log(
            (toxic_counts / toxic_rate + _PRIOR_COUNT)
            / (clean_counts / (1 - toxic_rate) + _PRIOR_COUNT)
        )
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
