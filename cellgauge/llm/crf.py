"""A skip-chain conditional random field with loopy belief propagation, based on Sutton and McCallum (2004)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_SWEEPS = 20

_TOLERANCE = 1e-3
_IMPOSSIBLE_LOG_POTENTIAL = -1e4


class Graph(NamedTuple):
    """One row of feature ids per node, and edges from `tails` to `heads`. Each edge kind has its own potential."""

    features: np.ndarray
    tails: np.ndarray
    heads: np.ndarray
    kinds: np.ndarray


class Weights(NamedTuple):
    """Log-potentials: `nodes[feature, label]` and `edges[kind, tail label, head label]`."""

    nodes: np.ndarray
    edges: np.ndarray


class Beliefs:
    """The state of sum-product message passing at convergence, or after `MAX_SWEEPS`.

    Each sweep resends messages only from nodes whose incoming messages changed, so converged parts
    of the graph are skipped. `allowed_labels` masks the labels each node can take.
    """

    def __init__(
        self, graph: Graph, weights: Weights, allowed_labels: np.ndarray | None = None
    ):
        self.graph, self.weights = graph, weights
        self.scores = sum(
            weights.nodes.take(feature, axis=0) for feature in graph.features.T
        )
        if allowed_labels is not None:
            self.scores[~allowed_labels] = _IMPOSSIBLE_LOG_POTENTIAL
        self.to_head = np.zeros(
            (len(graph.kinds), weights.nodes.shape[1]), weights.nodes.dtype
        )
        self.to_tail = self.to_head.copy()
        is_active = np.ones(len(self.scores), bool)
        for _ in range(MAX_SWEEPS):
            is_updated = np.zeros(len(self.scores), bool)
            for kind, potential in enumerate(np.exp(weights.edges)):
                edges = np.flatnonzero(graph.kinds == kind)
                for senders, receivers, sent, received, factor in (
                    (graph.tails, graph.heads, self.to_head, self.to_tail, potential),
                    (graph.heads, graph.tails, self.to_tail, self.to_head, potential.T),
                ):
                    active_edges = edges[is_active[senders[edges]]]
                    message = np.log(
                        _unnormalized_softmax(
                            self.scores[senders[active_edges]] - received[active_edges]
                        )
                        @ factor
                    )
                    message -= message[:, :1].copy()
                    delta, sent[active_edges] = message - sent[active_edges], message
                    np.add.at(self.scores, receivers[active_edges], delta)
                    is_updated[
                        receivers[
                            active_edges[(np.abs(delta) > _TOLERANCE).any(axis=1)]
                        ]
                    ] = True
            is_active = is_updated
            if not is_active.any():
                break

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        unnormalized = _unnormalized_softmax(self.scores)
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)

    def expected_counts(self) -> Weights:
        """Return the expected feature count for each weight."""
        graph = self.graph
        counts = Weights(*map(np.zeros_like, self.weights))
        np.add.at(counts.nodes, graph.features, self.marginals()[:, None, :])
        tail_beliefs = _unnormalized_softmax(self.scores[graph.tails] - self.to_tail)
        head_beliefs = _unnormalized_softmax(self.scores[graph.heads] - self.to_head)
        joint = (
            tail_beliefs[:, :, None]
            * np.exp(self.weights.edges)[graph.kinds]
            * head_beliefs[:, None, :]
        )
        np.add.at(
            counts.edges, graph.kinds, joint / joint.sum(axis=(1, 2), keepdims=True)
        )
        return counts


def fit(
    prior: Weights,
    batches: Sequence[tuple[Graph, np.ndarray]],
    is_trainable: np.ndarray,
    epochs: int = 3,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.02,
) -> Weights:
    """Maximize the likelihood of the allowed labels with AdaGrad over (graph, allowed_labels) batches.

    A node with several allowed labels is treated as latent. Only weights that involve a label flagged
    in `is_trainable` are updated, and `l2_penalty` regularizes them towards `prior`.
    """
    weights = Weights(*map(np.copy, prior))
    squared_grad_sums = Weights(*map(np.ones_like, prior))
    trainable_mask = Weights(is_trainable, is_trainable[:, None] | is_trainable)
    for graph, allowed_labels in list(batches) * epochs:
        clamped_counts = Beliefs(graph, weights, allowed_labels).expected_counts()
        model_counts = Beliefs(graph, weights).expected_counts()
        for i, (params, squared_grad_sum) in enumerate(zip(weights, squared_grad_sums)):
            gradient = (clamped_counts[i] - model_counts[i]) * trainable_mask[
                i
            ] - l2_penalty * (params - prior[i])
            squared_grad_sum += gradient**2
            params += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights


def _unnormalized_softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))
