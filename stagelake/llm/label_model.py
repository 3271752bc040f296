"""A generative label model that learns labeling function (LF) accuracies and correlations without ground truth.

Given the latent class, each LF depends on at most one other (Chow and Liu, 1968), so redundant LFs are not
double-counted. Expectation-maximization jointly fits the tree and its probability tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stagelake.llm.fitting import sigmoid

_MAX_ITERATIONS = 100
_MAX_LABEL_BOOST = 20
# Weaker edges are pruned from the tree, as they would explain away agreement that is due to the class.
_MIN_SHARED_INFORMATION = 0.1
# Prior log odds that a vote is correct, corresponding to about 95% accuracy.
_VOTE_LOG_ODDS = 3.0


def _estimate_redundancy(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate, for each LF, how many LFs cast the same votes, including itself."""
    cooccurrence = votes.T @ (votes * counts[:, None].astype(float)) + np.eye(
        votes.shape[1]
    )
    vote_totals = np.diag(cooccurrence)
    return (
        (cooccurrence / (vote_totals[:, None] + vote_totals - cooccurrence)) ** 2
    ).sum(axis=1)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree. The first LF is the root and is its own parent."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """A Chow-Liu label model, where ``joint[y, i, a, j, b]`` is ``P(class = y, LF i = a, LF j = b)``."""

    joint: np.ndarray
    says_positive: np.ndarray

    @classmethod
    def _from_posterior(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        posterior: np.ndarray,
        says_positive: np.ndarray,
    ) -> LabelModel:
        num_lfs = votes.shape[1]
        states = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * num_lfs)
            .astype(np.float32)
        )
        joint = []
        for label, class_probs in enumerate([1 - posterior, posterior]):
            # Smooth sparse data with one pseudo-observation per class, where LFs fire mostly on their own class.
            prior_rates = np.where(says_positive == label, 0.3, 0.03)
            prior = np.stack([1 - prior_rates, prior_rates], axis=1).ravel()
            joint.append(
                states.T @ (states * (counts * class_probs)[:, None])
                + np.outer(prior, prior)
            )
        return cls(
            np.reshape(joint, (2, num_lfs, 2, num_lfs, 2)) / (counts.sum() + 2),
            says_positive,
        )

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        says_positive: np.ndarray,
    ) -> LabelModel:
        """Fit the model to the patterns in ``votes`` (boolean rows), weighted by their ``counts``.

        ``labels`` is NaN for unlabeled rows. Labeled rows are clamped to their class and upweighted toward
        the total unlabeled weight, which keeps the latent class aligned with the labels.
        """
        is_labeled = ~np.isnan(labels)
        label_boost = np.clip(
            counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1),
            1,
            _MAX_LABEL_BOOST,
        )
        counts = np.where(is_labeled, label_boost * counts, counts)
        # Initialize with a soft majority vote. A hard vote would let redundant LFs define the latent class.
        margin = votes @ (
            np.where(says_positive, 1, -1) / _estimate_redundancy(votes, counts)
        )
        posterior = np.where(is_labeled, labels, sigmoid(_VOTE_LOG_ODDS * margin))
        for _ in range(_MAX_ITERATIONS):
            model = cls._from_posterior(votes, counts, posterior, says_positive)
            previous = posterior
            posterior = np.where(is_labeled, labels, model.posterior(votes))
            if np.allclose(previous, posterior, atol=1e-4):
                break
        return model

    @property
    def _single(self) -> np.ndarray:
        return self.joint[:, :, :, 0].sum(axis=3)

    @property
    def class_balance(self) -> float:
        """The estimated prior probability of the positive class."""
        return float(self._single[1, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each LF when it does not abstain."""
        vote_probs = self._single[:, :, 1]
        return np.where(
            self.says_positive, vote_probs[1], vote_probs[0]
        ) / vote_probs.sum(axis=0)

    @property
    def dependence(self) -> np.ndarray:
        """The conditional mutual information between each pair of LFs, given the class."""
        marginals = self._single
        independent_joint = np.einsum(
            "yia,yjb,y->yiajb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
        )
        return (self.joint * np.log(self.joint / independent_joint)).sum(axis=(0, 2, 4))

    def _rivals(self) -> np.ndarray:
        """Flag anticorrelated LF pairs of opposite polarity. The class should explain these, so they get no edge."""
        cooccurrence = self.joint[:, :, 1, :, 1].sum(axis=0)
        is_anticorrelated = cooccurrence < np.outer(
            cooccurrence.diagonal(), cooccurrence.diagonal()
        )
        return is_anticorrelated & (self.says_positive[:, None] != self.says_positive)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        states = votes.astype(np.uint8)
        marginals = self._single
        mutual_info = self.dependence * ~self._rivals()
        log_probs = np.log(marginals[:, 0, states[:, 0]])
        for lf, parent in list(enumerate(_maximum_spanning_tree(mutual_info)))[1:]:
            if (
                mutual_info[lf, parent]
                < _MIN_SHARED_INFORMATION * mutual_info.diagonal()[[lf, parent]].min()
            ):
                log_probs += np.log(
                    marginals[:, lf, states[:, lf]]
                    / marginals[:, lf].sum(axis=1, keepdims=True)
                )
            else:
                conditional_probs = (
                    self.joint[:, lf, :, parent] / marginals[:, parent, None]
                )
                log_probs += np.log(
                    conditional_probs[:, states[:, lf], states[:, parent]]
                )
        return sigmoid(log_probs[1] - log_probs[0])
