"""A pairwise conditional random field with loopy belief propagation (Sutton and McCallum, 2004)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stagelake.llm.arrays import find_sorted
from stagelake.llm.fitting import minimize_adam

_SWEEPS = 5
_MASKED_SCORE = -50.0


class Graph(NamedTuple):
    """The nodes and edges for a batch of documents.

    ``features`` has one column of feature hashes per node. ``fixed`` holds each node's observed label, or -1.
    ``edges`` has two rows of node indices per edge type. All edges of a type share one table of potentials.
    """

    features: np.ndarray
    fixed: np.ndarray
    edges: list[np.ndarray]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], np.float32)


@dataclass(frozen=True)
class SkipChainCRF:
    """A skip-chain CRF over the sorted feature hashes in ``known``.

    ``unary[label, feature]`` holds the feature weights, and ``pairwise[type]`` the label-pair weights per edge type.
    """

    known: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray

    def _propagate(
        self, graph: Graph, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run synchronous sum-product message passing; return the log beliefs and the log messages.

        Each edge type has two message arrays: messages to the first endpoints, then messages to the second.
        """
        weights = np.pad(self.unary, ((0, 0), (0, 1))).astype(np.float32)
        evidence = sum(weights.take(row, axis=1) for row in feature_ids)
        labels = np.arange(len(weights))[:, None]
        evidence = np.where(
            graph.fixed < 0,
            evidence,
            np.float32(_MASKED_SCORE) * (labels != graph.fixed),
        )
        directed_edges = [
            direction
            for (first, second), potential in zip(
                graph.edges, np.exp(self.pairwise, dtype=np.float32)
            )
            for direction in ((second, first, potential), (first, second, potential.T))
        ]
        beliefs, messages = evidence, [np.float32(0)] * len(directed_edges)
        targets = np.concatenate([target for _, target, _ in directed_edges])
        for _ in range(_SWEEPS):
            messages = [
                np.log(
                    potential
                    @ _softmax(beliefs.take(source, axis=1) - messages[index ^ 1])
                )
                for index, (source, _, potential) in enumerate(directed_edges)
            ]
            beliefs = evidence + _scatter_add(
                targets, np.hstack(messages), len(graph.fixed)
            )
        return beliefs, messages

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the probability of each label (rows) at each node (columns). Exact on small acyclic graphs."""
        return _softmax(
            self._propagate(graph, find_sorted(self.known, graph.features))[0]
        )

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 80,
        penalty: float = 0.1,
    ) -> SkipChainCRF:
        """Maximize the L2-regularized likelihood of ``labels``, approximating the marginals with beliefs.

        Features that occur only once are dropped, since they could only memorize their node. Only off-diagonal
        pairwise weights are learned: rewarding agreement on a rare label would let repetition alone predict it.
        """
        features, counts = np.unique(graph.features, return_counts=True)
        vocabulary = features[counts > 1]
        feature_ids = find_sorted(vocabulary, graph.features)
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]

        def build_model(weights: np.ndarray) -> SkipChainCRF:
            unary, pairwise = np.split(weights, [n_labels * len(vocabulary)])
            return cls(
                vocabulary,
                unary.reshape(n_labels, -1),
                pairwise.reshape(-1, n_labels, n_labels),
            )

        def gradient(weights: np.ndarray) -> np.ndarray:
            model = build_model(weights)
            beliefs, messages = model._propagate(graph, feature_ids)
            errors = (_softmax(beliefs) - one_hot).astype(float)
            grads = [
                sum(
                    _scatter_add(row, errors, len(vocabulary) + 1)
                    for row in feature_ids
                )[:, :-1]
            ]
            for index, ((first, second), potential) in enumerate(
                zip(graph.edges, np.exp(model.pairwise))
            ):
                left = _softmax(beliefs[:, first] - messages[2 * index])
                right = _softmax(beliefs[:, second] - messages[2 * index + 1])
                expected = potential * (
                    (left / (left * (potential @ right)).sum(axis=0)) @ right.T
                )
                grads.append(
                    (expected - one_hot[:, first] @ one_hot[:, second].T)
                    * (1 - np.eye(n_labels))
                )
            return np.concatenate([grad.ravel() for grad in grads]) + penalty * weights

        return build_model(
            minimize_adam(
                gradient,
                n_labels * (len(vocabulary) + len(graph.edges) * n_labels),
                steps,
                rate=0.4,
            )
        )
