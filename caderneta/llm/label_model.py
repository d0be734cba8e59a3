"""A generative label model for noisy, correlated labelling functions (LFs) that does not require ground truth.

Each LF's vote depends on a latent label and on at most one other LF. Expectation-maximisation alternates between
computing the label posterior and refitting the model, whose dependency tree maximises the mutual information
between LFs given the label (Chow and Liu, 1968). This avoids double-counting evidence from correlated LFs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from caderneta.llm.learning import sigmoid

# Prior probability that an LF fires, weighted as one pseudo-document per label. Breaks the symmetry between labels.
_PRIOR_FIRING_RATES = np.array([0.01, 0.3])


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return smoothed counts[label, i, j, a, b] of documents with that label where LF i votes a and LF j votes b."""
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * votes.shape[1])
        .astype(float)
    )
    counts = ((one_hot.T * weights[:, None, :]) @ one_hot).reshape(
        2, votes.shape[1], 2, votes.shape[1], 2
    )
    prior = np.column_stack([1 - _PRIOR_FIRING_RATES, _PRIOR_FIRING_RATES])
    return (
        counts.transpose(0, 1, 3, 2, 4)
        + np.einsum("ya,yb->yab", prior, prior)[:, None, None]
    )


def _build_chow_liu_tree(counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum mutual information spanning tree. The root, LF 0, is its own parent."""
    expected = (
        counts.sum(4, keepdims=True)
        * counts.sum(3, keepdims=True)
        / counts.sum((3, 4), keepdims=True)
    )
    mutual_info = (counts * np.log(counts / expected)).sum((0, 3, 4))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        parent, child = divmod(
            np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf).argmax(),
            len(in_tree),
        )
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    counts: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        documents: np.ndarray,
        labels: np.ndarray,
        max_iter: int = 200,
    ) -> LabelModel:
        """Fit to distinct rows of `votes`, given their counts in `documents` and their `labels` (NaN if unknown).

        Labelled rows anchor the latent label. Unlabelled rows are downweighted so they never outweigh them in total.
        """
        is_labelled = ~np.isnan(labels)
        weights = documents.astype(float)
        if is_labelled.any() and not is_labelled.all():
            weights[~is_labelled] *= min(
                1, weights[is_labelled].sum() / weights[~is_labelled].sum()
            )
        posterior = np.where(is_labelled, labels, 1 - 0.7 ** votes.sum(axis=1))
        for _ in range(max_iter):
            counts = _count_vote_pairs(
                votes, np.array([1 - posterior, posterior]) * weights
            )
            model = cls(counts, _build_chow_liu_tree(counts))
            prev_posterior = posterior
            posterior = np.where(is_labelled, labels, model.posterior(votes))
            if np.allclose(posterior, prev_posterior, atol=1e-5):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of `votes`."""
        lf_idx = np.arange(len(self.parents))
        vote_idx = votes.astype(int)
        joint = self.counts[:, self.parents, lf_idx]
        factors = joint / joint.sum(axis=3, keepdims=True)
        # Leave the root's factor unnormalised so that it includes the class prior.
        factors[:, 0] = joint[:, 0].sum(axis=1, keepdims=True)
        log_odds = np.log(factors[1] / factors[0])[
            lf_idx, vote_idx[:, self.parents], vote_idx
        ].sum(axis=1)
        return sigmoid(log_odds)

    def accuracies(self) -> np.ndarray:
        """Return each LF's estimated precision: the probability that the label is 1 when it fires."""
        firing_counts = self.counts[:, :, 0, 1].sum(axis=2)
        return firing_counts[1] / firing_counts.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix of the LFs, conditional on the label."""
        covariance = (np.linalg.det(self.counts) / self.counts.sum((3, 4))).sum(axis=0)
        marginals = self.counts[:, :, 0].sum(axis=3)
        std = np.sqrt((marginals.prod(axis=2) / marginals.sum(axis=2)).sum(axis=0))
        return covariance / np.outer(std, std)
