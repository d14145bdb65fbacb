"""A pairwise conditional random field (CRF) on a cyclic graph, with inference by loopy belief propagation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MESSAGE_PASSES = 6
DAMPING = 0.25


class Graph(NamedTuple):
    """Node features and, for each edge type, the tail and head nodes of its edges.

    Each row of ``features`` holds one feature index per node. ``voices`` holds the weight of the message that each
    edge sends to its tail. Weights below 1 let multiple edges contribute as much as a single edge.
    """

    features: np.ndarray
    tails: list[np.ndarray]
    heads: list[np.ndarray]
    voices: list[np.ndarray]


class ConditionalRandomField(NamedTuple):
    """CRF log potentials: ``unary`` by (label, feature) and ``pairwise`` by (edge type, tail label, head label)."""

    unary: np.ndarray
    pairwise: np.ndarray

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal label probabilities per node and the expected label pair counts per edge type."""
        unary_scores = sum(self.unary.take(row, axis=1) for row in graph.features)
        potentials = np.exp(self.pairwise)
        head_messages = [
            np.zeros((len(unary_scores), len(tails)), np.float32)
            for tails in graph.tails
        ]
        tail_messages = list(head_messages)
        pair_counts = np.zeros_like(potentials)
        scores = unary_scores
        for _ in range(MESSAGE_PASSES):
            next_scores = unary_scores.copy()
            for edge_type, (tails, heads, edge_weights) in enumerate(
                zip(graph.tails, graph.heads, graph.voices)
            ):
                # Compute each endpoint's belief, excluding the message it received over this edge.
                tail_beliefs = _softmax(
                    scores.take(tails, axis=1) - tail_messages[edge_type]
                )
                head_beliefs = _softmax(
                    scores.take(heads, axis=1) - head_messages[edge_type]
                )
                to_head = potentials[edge_type].T @ tail_beliefs
                to_tail = potentials[edge_type] @ head_beliefs
                pair_counts[edge_type] = (
                    (tail_beliefs / (to_head * head_beliefs).sum(axis=0))
                    @ head_beliefs.T
                    * potentials[edge_type]
                )
                head_messages[edge_type] = DAMPING * head_messages[edge_type] + (
                    1 - DAMPING
                ) * np.log(to_head)
                tail_messages[edge_type] = DAMPING * tail_messages[edge_type] + (
                    1 - DAMPING
                ) * edge_weights * np.log(to_tail)
                for label, label_scores in enumerate(next_scores):
                    np.add.at(label_scores, heads, head_messages[edge_type][label])
                    np.add.at(label_scores, tails, tail_messages[edge_type][label])
            scores = next_scores
        return _softmax(scores), pair_counts


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    steps: int = 80,
    l2_penalty: float = 0.1,
) -> ConditionalRandomField:
    """Maximize the likelihood of ``labels`` with AdaGrad, approximating expectations by belief propagation."""
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    observed_pair_counts = np.stack(
        [
            one_hot[:, tails] @ one_hot[:, heads].T
            for tails, heads in zip(graph.tails, graph.heads)
        ]
    )
    crf = ConditionalRandomField(
        np.zeros((n_labels, n_features), np.float32),
        np.zeros_like(observed_pair_counts),
    )
    squared_grad_sums = [np.ones_like(weights) for weights in crf]
    for _ in range(steps):
        marginals, expected_pair_counts = crf.beliefs(graph)
        unary_errors = [
            sum(np.bincount(row, errors, n_features) for row in graph.features)
            for errors in one_hot - marginals
        ]
        for weights, squared_grad_sum, errors in zip(
            crf,
            squared_grad_sums,
            (np.array(unary_errors), observed_pair_counts - expected_pair_counts),
        ):
            gradient = np.clip(errors - l2_penalty * weights, -10, 10)
            squared_grad_sum += gradient**2
            weights += 0.7 * gradient / np.sqrt(squared_grad_sum)
    return crf


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
