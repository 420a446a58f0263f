"""A skip-chain conditional random field (Sutton and McCallum, 2004) over batches of texts.

Each token is a variable with a unary potential from its features and a pairwise potential with each
neighbour. *Skip edges* also link identical and similar mentions of a word. They form a star graph
whose *hub* is the mention most likely to be an entity under the linear chain alone. With ``b`` as a
mention's linear-chain marginal, its edge has the potential

    coupling[hub's label, own label] / sum of coupling[hub's label, y] * b[y] over all labels y.

The normalizer stops mentions with no entity evidence from outweighing the hub, however many there
are. Skip edges create cycles, so marginals come from loopy sum-product belief propagation, run to
convergence. Arrays of potentials and messages have one row per label; label 0 is the background.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from limbwise.llm.arrays import run_bounds

_LOG_FLOOR = np.float32(-25)
# Minimum entity probability for a hub. Prevents self-reinforcing labels in repeated phrases.
_MIN_CUE = 0.5


class SharedPotentialEdges(NamedTuple):
    """Edges that share one potential, excluding ``severed``. Tokens are unique on each side."""

    left: np.ndarray | slice
    right: np.ndarray | slice
    severed: np.ndarray = np.zeros(0, np.intp)

    def touching(self, token_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right endpoints of edges incident to a token in ``token_mask``."""
        edge_mask = token_mask[self.left] | token_mask[self.right]
        tokens = np.arange(len(token_mask))
        edge_mask[self.severed] = False
        return tokens[self.left][edge_mask], tokens[self.right][edge_mask]


class SkipEdgeStars(NamedTuple):
    """Skip edges from each of ``tokens`` to its ``hub``, grouped by hub. Stars are disjoint."""

    hub: np.ndarray
    tokens: np.ndarray
    is_inflected: np.ndarray


class Mentions(NamedTuple):
    """Candidate ``tokens`` for skip edges, each with its ``group`` key and surface ``form``."""

    tokens: np.ndarray
    group: np.ndarray
    form: np.ndarray

    def ranked(self, beliefs: np.ndarray) -> "Mentions":
        """Return the mentions sorted by group, then by descending entity probability."""
        order = np.lexsort((beliefs[0, self.tokens], self.group))
        return Mentions(*(column[order] for column in self))

    def stars(self, beliefs: np.ndarray, least_cue: float) -> SkipEdgeStars:
        """Build skip edges for groups whose hub's entity probability is at least ``least_cue``."""
        tokens, group, form = self.ranked(beliefs)
        bounds = run_bounds(group)
        hub_indices = bounds[:-1].repeat(np.diff(bounds))
        hub = tokens[hub_indices]
        is_linked = (tokens != hub) & (1 - beliefs[0, hub] >= least_cue)
        return SkipEdgeStars(
            hub[is_linked], tokens[is_linked], (form != form[hub_indices])[is_linked]
        )


class TokenGraph(NamedTuple):
    """Feature hashes (one column per token), each token's text index, and the mentions."""

    features: np.ndarray
    owner: np.ndarray
    mentions: Mentions

    def chain(self) -> SharedPotentialEdges:
        """Return the edges between adjacent tokens in the same text."""
        return SharedPotentialEdges(
            slice(None, -1), slice(1, None), np.diff(self.owner).nonzero()[0]
        )


@dataclass
class SkipChainField:
    """A CRF with weights per known feature and label, and pairwise log-potentials (``couplings``).

    The three couplings are for adjacent tokens, identical mentions and inflected mentions. The last
    row of ``weights`` is zero and is used for all out-of-vocabulary features. ``patience`` sets the
    damping interval of ``MessagePassing``.
    """

    vocabulary: pd.Index
    weights: np.ndarray
    couplings: np.ndarray
    patience: int

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        num_labels: int,
        *,
        epochs: int = 4,
        learning_rate: float = 0.4,
        min_texts: int = 4,
        patience: int = 32,
    ) -> "SkipChainField":
        """Maximize likelihood with AdaGrad, using features seen in at least ``min_texts`` texts."""
        doc_freq = pd.concat(
            pd.DataFrame({"feature": row, "text": graph.owner}).drop_duplicates()[
                "feature"
            ]
            for graph, _ in batches
            for row in graph.features
        ).value_counts()
        vocabulary = doc_freq.index[doc_freq >= min_texts].sort_values()
        weights = np.zeros((len(vocabulary) + 1, num_labels), np.float32)
        couplings = np.zeros((3, num_labels, num_labels), np.float32)
        model = cls(vocabulary, weights, couplings, patience)
        accumulators = [np.ones_like(weights), np.ones_like(couplings)]
        for graph, labels in [*batches] * epochs:
            gradients = model._gradients(graph, labels)
            for parameter, accumulator, gradient in zip(
                (weights, couplings), accumulators, gradients
            ):
                accumulator += gradient**2
                parameter += learning_rate * gradient / np.sqrt(accumulator)
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label at each token."""
        inference = self._along_chain(graph, self._scores(self._rows(graph)))
        chain_beliefs = inference.beliefs()
        stars = graph.mentions.stars(chain_beliefs, _MIN_CUE)
        potentials = np.exp(self.couplings[1 + stars.is_inflected])
        inference.tie(
            stars, potentials / (potentials @ chain_beliefs.T[stars.tokens, :, None])
        )
        return inference.beliefs()

    def cues(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, token index and entity probability of each qualifying hub."""
        beliefs = self._along_chain(graph, self._scores(self._rows(graph))).beliefs()
        tokens, group, _ = graph.mentions.ranked(beliefs)
        hub_indices = run_bounds(group)[:-1]
        hub_indices = hub_indices[1 - beliefs[0, tokens[hub_indices]] >= _MIN_CUE]
        return (
            group[hub_indices],
            tokens[hub_indices],
            1 - beliefs[0, tokens[hub_indices]],
        )

    def _rows(self, graph: TokenGraph) -> np.ndarray:
        return self.vocabulary.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )

    def _scores(self, feature_ids: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(row, axis=0) for row in feature_ids).T.copy()

    def _along_chain(self, graph: TokenGraph, scores: np.ndarray) -> "MessagePassing":
        edge_potentials = np.exp(self.couplings[:1])
        return MessagePassing(
            _stable_exp(scores), [graph.chain()], edge_potentials, self.patience
        )

    def _gradients(
        self, graph: TokenGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and coupling gradients, as observed minus expected counts.

        The normalizer makes a skip edge the mention's distribution given the hub's label, so the
        expected counts come from a chain with each mention conditioned on its hub's true label.
        """
        feature_ids = self._rows(graph)
        scores = self._scores(feature_ids)
        stars = graph.mentions.stars(
            self._along_chain(graph, scores).beliefs(), least_cue=0
        )
        coupling_index = (1 + stars.is_inflected, labels[stars.hub])
        scores[:, stars.tokens] += self.couplings[coupling_index].T
        inference = self._along_chain(graph, scores)

        # Downweight the repeats of a word so that together they count as one example.
        sample_weights = np.ones(len(labels), np.float32)
        sample_weights[stars.tokens] /= np.bincount(stars.hub)[stars.hub]
        beliefs = inference.beliefs()
        observed = np.eye(len(scores), dtype=np.float32)[:, labels]
        residuals = (observed - beliefs) * sample_weights
        in_vocab = feature_ids >= 0
        features = feature_ids[in_vocab]
        tokens = in_vocab.nonzero()[1]
        weight_grads = [
            np.bincount(features, row[tokens], len(self.weights)) for row in residuals
        ]

        coupling_grads = np.zeros_like(self.couplings)
        potential = np.exp(self.couplings[0])
        np.add.at(coupling_grads, coupling_index, residuals.T[stars.tokens])
        # A non-entity hub carries no information about the other mentions.
        coupling_grads[1:, 0] = 0
        src, dst = graph.chain().touching(np.ones(len(labels), bool))
        ((backward, forward),), edge_weights = inference.messages, sample_weights[dst]
        left = (beliefs / backward)[:, src]
        right = (beliefs / forward)[:, dst]
        expected = potential * (
            left * edge_weights / (left * (potential @ right)).sum(axis=0) @ right.T
        )
        coupling_grads[0] = (
            observed[:, src] * edge_weights @ observed[:, dst].T - expected
        )
        return np.array(weight_grads).T, coupling_grads


class MessagePassing:
    """Sum-product belief propagation over sets of edges, run to convergence.

    ``messages`` holds each edge set's backward and forward messages, indexed by receiver. Each
    iteration visits only the edges next to the previous iteration's updates, so texts converge
    independently. A message's damping increases after every ``patience`` updates to it, which stops
    oscillation without limiting how far evidence propagates.
    """

    def __init__(
        self,
        potentials: np.ndarray,
        edge_sets: Sequence[SharedPotentialEdges],
        edge_potentials: np.ndarray,
        patience: int,
    ) -> None:
        self._potentials = potentials
        self._patience = patience
        self._families = edge_sets
        self._tables = edge_potentials
        self.messages = np.ones(
            (len(edge_sets), 2, *potentials.shape), potentials.dtype
        )
        self._changes = np.zeros_like(self.messages[:, :, 0])
        self._from_stars = np.ones_like(potentials)
        self._beliefs = potentials.copy()
        self._settle(np.arange(potentials.shape[1]))

    def beliefs(self) -> np.ndarray:
        """Return the marginal probability of each label at each token."""
        return self._beliefs / self._beliefs.sum(axis=0)

    def tie(self, stars: SkipEdgeStars, edge_potentials: np.ndarray) -> None:
        """Add skip edges, each with its own potential indexed by (hub label, token label)."""
        bounds = run_bounds(stars.hub)
        edges = np.arange(len(stars.hub))
        hubs = stars.hub[bounds[:-1]]
        degrees = np.diff(bounds)
        num_labels = len(self._potentials)
        inward, outward = np.full(
            (2, num_labels, len(edges)), 1 / num_labels, edge_potentials.dtype
        )
        update_counts = np.zeros((2, len(edges)), edge_potentials.dtype)
        # A hub multiplies arbitrarily many messages, so use log space to avoid underflow.
        log_product = np.zeros((num_labels, len(hubs)))
        while len(edges):
            log_cavity = (np.log(self._local(hubs)) + log_product).repeat(
                degrees, axis=1
            ) - np.log(inward)
            to_hubs = np.einsum(
                "ehy,ye->he", edge_potentials, self._local(stars.tokens)
            )
            to_tokens = np.einsum(
                "ehy,he->ye", edge_potentials, _stable_exp(log_cavity)
            )
            updated_tokens = np.union1d(
                stars.hub[self._revise(inward, update_counts[0], edges, to_hubs)],
                stars.tokens[self._revise(outward, update_counts[1], edges, to_tokens)],
            )
            if not len(updated_tokens):
                return
            log_product = np.add.reduceat(
                np.log(inward), bounds[:-1], axis=1, dtype=np.float64
            )
            self._from_stars[:, hubs] = _stable_exp(log_product)
            self._from_stars[:, stars.tokens] = outward
            self._settle(updated_tokens)

    def _settle(self, frontier: np.ndarray) -> None:
        """Propagate messages along the edge sets from the ``frontier`` tokens until convergence."""
        while len(frontier):
            self._beliefs[:, frontier] = self._local(frontier) * self._from_stars.take(
                frontier, 1
            )
            senders, receivers = np.zeros((2, self._beliefs.shape[1]), bool)
            senders[frontier] = True
            for index, (edge_set, potential) in enumerate(
                zip(self._families, self._tables)
            ):
                endpoints, message_pair = (
                    edge_set.touching(senders),
                    self.messages[index],
                )
                left, right = (
                    self._beliefs.take(tokens, 1) / messages.take(tokens, 1)
                    for tokens, messages in zip(endpoints, message_pair)
                )
                targets = potential @ right, potential.T @ left
                for update_args in zip(
                    message_pair, self._changes[index], endpoints, targets
                ):
                    receivers[self._revise(*update_args)] = True
            frontier = receivers.nonzero()[0]

    def _revise(
        self,
        messages: np.ndarray,
        update_counts: np.ndarray,
        indices: np.ndarray,
        target: np.ndarray,
    ) -> np.ndarray:
        """Apply a damped update towards ``target`` at ``indices`` and return those that changed."""
        old = messages.take(indices, 1)
        step = 1 / (1 + np.floor(update_counts[indices] / self._patience))
        new = old * (1 - step) + target * (step / target.sum(axis=0))
        has_changed = (np.abs(new - old) > np.sqrt(np.finfo(old.dtype).eps) * old).any(
            axis=0
        )
        changed_indices = indices[has_changed]
        messages[:, changed_indices] = new.compress(has_changed, axis=1)
        update_counts[changed_indices] += 1
        return changed_indices

    def _local(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unnormalized beliefs of ``tokens``, excluding skip-edge messages."""
        incoming = (
            messages.take(tokens, 1) for pair in self.messages for messages in pair
        )
        return math.prod(incoming, start=self._potentials.take(tokens, 1))


def _stable_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), _LOG_FLOOR))
