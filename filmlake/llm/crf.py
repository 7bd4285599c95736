"""Pairwise conditional random field (CRF) on arbitrary graphs, with batched loopy belief propagation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A fixed iteration count makes a document's result independent of the other documents in its batch.
_PROPAGATION_ITERATIONS = 8
_EPOCHS = 8
_LEARNING_RATE = 0.25
_WEIGHT_DECAY = 0.01
# Rarer features get no weight, which bounds the model size by the size of the training set.
_MIN_FEATURE_COUNT = 4


@dataclass(frozen=True)
class Graph:
    """Node features and typed edges of a CRF input graph.

    ``features`` holds feature hashes, with one row per feature template and one column per node.
    ``edges`` holds a pair of arrays (source nodes, target nodes) for each edge type.
    """

    features: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CRFModel:
    """CRF log potentials: ``unary`` by label and known feature, ``pairwise`` by edge type and label pair.

    The last column of ``unary`` is zero and represents all out-of-vocabulary features.
    """

    known: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (rows) at each node (columns)."""
        return propagate_beliefs(
            self.scores(self.columns(graph)), graph.edges, self.pairwise
        )[0]

    def columns(self, graph: Graph) -> np.ndarray:
        indices = np.searchsorted(self.known, graph.features)
        return np.where(
            np.append(self.known, np.uint64(0))[indices] == graph.features,
            indices,
            len(self.known),
        )

    def scores(self, columns: np.ndarray) -> np.ndarray:
        return np.array([weights[columns].sum(axis=0) for weights in self.unary])


def propagate_beliefs(
    scores: np.ndarray,
    edges: Sequence[tuple[np.ndarray, np.ndarray]],
    pairwise: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product message passing and return node marginals and expected label-pair counts per edge type.

    The result is exact on small trees and approximate on graphs with cycles.
    """
    num_labels, num_nodes = scores.shape
    potentials = np.exp(pairwise)
    messages = [np.ones((2, num_labels, len(src))) for src, _ in edges]
    receivers = np.concatenate([nodes for endpoints in edges for nodes in endpoints])
    beliefs = _softmax(scores)

    def compute_cavities(edge_type: int) -> list[np.ndarray]:
        """Return the beliefs at both endpoints of each edge, excluding the message received along that edge."""
        return [
            _normalize(beliefs.take(nodes, axis=1) / msg)
            for nodes, msg in zip(edges[edge_type], messages[edge_type])
        ]

    for _ in range(_PROPAGATION_ITERATIONS):
        for edge_type, potential in enumerate(potentials):
            src_cavity, dst_cavity = compute_cavities(edge_type)
            messages[edge_type] = [potential @ dst_cavity, potential.T @ src_cavity]
        log_messages = np.log(
            np.concatenate([msg for msg_pair in messages for msg in msg_pair], axis=1)
        )
        beliefs = _softmax(
            scores + [np.bincount(receivers, row, num_nodes) for row in log_messages]
        )

    pair_counts = np.zeros_like(pairwise)
    for edge_type, potential in enumerate(potentials):
        src_cavity, dst_cavity = compute_cavities(edge_type)
        pair_counts[edge_type] = potential * (
            src_cavity
            / (src_cavity * (potential @ dst_cavity)).sum(axis=0)
            @ dst_cavity.T
        )
    return beliefs, pair_counts


def fit_crf(
    batches: Sequence[tuple[Graph, np.ndarray]],
    num_labels: int,
    is_potts: Sequence[bool],
) -> CRFModel:
    """Fit a CRF by maximum likelihood with AdaGrad, using expectations from ``propagate_beliefs``.

    An edge type flagged in ``is_potts`` has a single tied weight that rewards equal labels at both
    endpoints (a Potts potential), so it propagates labels without favouring any particular one.
    """
    all_features = np.concatenate(
        [np.empty(0, np.uint64), *(graph.features.ravel() for graph, _ in batches)]
    )
    features, counts = np.unique(all_features, return_counts=True)
    vocabulary = features[counts >= _MIN_FEATURE_COUNT]
    model = CRFModel(
        vocabulary,
        np.zeros((num_labels, len(vocabulary) + 1)),
        np.zeros((len(is_potts), num_labels, num_labels)),
    )
    encoded = [
        (model.columns(graph), graph.edges, np.eye(num_labels)[:, labels])
        for graph, labels in batches
    ]

    for step, (columns, edges, targets) in enumerate(encoded * _EPOCHS):
        if step % len(encoded) == 0:
            # Reset the AdaGrad accumulators every epoch so large early gradients don't stall the shared weights.
            accumulators = [np.ones_like(model.unary), np.ones_like(model.pairwise)]
        marginals, pair_counts = propagate_beliefs(
            model.scores(columns), edges, model.pairwise
        )
        errors = np.tile(targets - marginals, len(columns))
        unary_grad = np.array(
            [np.bincount(columns.ravel(), row, len(vocabulary) + 1) for row in errors]
        )
        unary_grad[:, -1] = 0
        pairwise_grad = (
            np.array([targets[:, src] @ targets[:, dst].T for src, dst in edges])
            - pair_counts
        )
        for edge_type in np.flatnonzero(is_potts):
            pairwise_grad[edge_type] = np.trace(pairwise_grad[edge_type]) * np.eye(
                num_labels
            )
        for weights, gradient, accumulator in zip(
            (model.unary, model.pairwise), (unary_grad, pairwise_grad), accumulators
        ):
            gradient = gradient - _WEIGHT_DECAY * weights
            accumulator += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    return _normalize(np.exp(scores - scores.max(axis=0)))


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
