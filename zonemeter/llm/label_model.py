"""Generative label model that converts labelling function (LF) votes into probabilities of a latent binary label.

Given the label, each LF depends on at most one other, along the tree of strongest dependencies (Chow and
Liu, 1968), so correlated LFs are not double-counted. The tree and its probabilities are fitted by
expectation-maximization on the counts of distinct vote patterns, anchored by ground-truth labels if available.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7
_UNLABELLED_WEIGHTS = (1.0, 0.3, 0.1, 0.01)


@dataclass(frozen=True)
class LabelModel:
    """``joint[label, i, a, j, b]`` is the joint probability of the label, LF ``i`` in state ``a`` and ``j`` in ``b``.

    State 1 is a vote and 0 an abstention. ``parents`` holds each LF's parent in the dependency tree; LF 0 is the root.
    """

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``votes``."""
        marginals = self.joint[:, :, :, 0].sum(axis=-1)
        children = np.arange(1, len(self.parents))
        parents = self.parents[1:]
        pairwise = self.joint[
            :, children, votes[:, children], parents, votes[:, parents]
        ]
        conditionals = pairwise / marginals[:, parents, votes[:, parents]]
        log_negative, log_positive = np.log(marginals[:, 0, votes[:, 0]]) + np.log(
            conditionals
        ).sum(axis=-1)
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def accuracies(self, polarities: np.ndarray) -> np.ndarray:
        """Return each LF's accuracy when it does not abstain. A positive polarity means it votes for label 1."""
        negative, positive = self.joint[:, :, 1, 0].sum(axis=-1)
        return np.where(polarities > 0, positive, negative) / (negative + positive)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditioned on the label."""
        pairwise = self.joint[:, :, 1, :, 1]
        marginals = self.joint[:, :, 1, 0].sum(axis=-1)
        priors = self.joint[:, 0, :, 0].sum(axis=(1, 2))[:, None]
        covariance = (
            pairwise - marginals[:, :, None] * (marginals / priors)[:, None, :]
        ).sum(axis=0)
        stddev = np.sqrt((marginals - marginals**2 / priors).sum(axis=0))
        return covariance / np.outer(stddev, stddev)


def _max_spanning_tree(joint: np.ndarray) -> np.ndarray:
    """Find the spanning tree that maximizes conditional mutual information, using Prim's algorithm."""
    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=2, keepdims=True)
    independent /= joint.sum(axis=(2, 4), keepdims=True)
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 2, 4)).round(12)
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _fit_max_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=-1)
        .reshape(len(votes), 2 * num_lfs)
        .astype(float)
    )
    counts = np.stack(
        [(one_hot.T * label_weights) @ one_hot for label_weights in weights]
    ).reshape(2, num_lfs, 2, num_lfs, 2)
    # Smooth with one pseudo-document split by class prior, so that an unseen state favours neither label.
    pseudocounts = (weights.sum(axis=1) + 0.01) / (weights.sum() + 1)
    joint = (counts + pseudocounts.reshape(2, 1, 1, 1, 1) / 4) / (
        weights.sum() + pseudocounts.sum()
    )
    return LabelModel(joint, _max_spanning_tree(joint))


def _expectation_maximization(
    votes: np.ndarray,
    unlabelled: np.ndarray,
    labelled: np.ndarray,
    posterior: np.ndarray,
) -> LabelModel:
    for _ in range(_MAX_ITERATIONS):
        model = _fit_max_likelihood(
            votes, labelled + unlabelled * np.stack([1 - posterior, posterior])
        )
        previous = posterior
        posterior = model.posterior(votes)
        if np.allclose(posterior, previous, rtol=0, atol=_TOLERANCE):
            break
    return model


def fit_label_model(
    votes: np.ndarray,
    unlabelled: np.ndarray,
    labelled: np.ndarray,
    polarities: np.ndarray,
) -> LabelModel:
    """Fit a label model to distinct vote patterns, initialized from their majority vote.

    ``unlabelled`` counts the unlabelled documents per pattern, and ``labelled[label]`` those with that label.
    A large unlabelled set can make the latent classes drift from the true labels, so it is given the weight
    that maximizes the log-likelihood of the known labels (Nigam et al., 2000).
    """

    def labelled_log_likelihood(model: LabelModel) -> float:
        posterior = model.posterior(votes)
        return (
            labelled * np.log(np.stack([1 - posterior, posterior]) + _TOLERANCE)
        ).sum()

    initial_posterior = (labelled[1] + (votes @ polarities > 0)) / (
        labelled.sum(axis=0) + 1
    )
    weights = (
        _UNLABELLED_WEIGHTS if labelled.sum(axis=1).all() else _UNLABELLED_WEIGHTS[:1]
    )
    models = [
        _expectation_maximization(
            votes, unlabelled * weight, labelled, initial_posterior
        )
        for weight in weights
    ]
    return max(models, key=labelled_log_likelihood)
