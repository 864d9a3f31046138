"""Generative label model that infers a posterior label for each pattern of votes from noisy voters.

The true label is latent. Conditioned on it, votes follow a Chow-Liu tree (Chow and Liu, 1968): each voter depends on
the one other voter it is most correlated with, so redundant voters are not double-counted. Expectation maximisation
learns the tree, the voter accuracies and the class prior from the vote pattern counts.
"""

from typing import NamedTuple

import numpy as np

UNKNOWN_LABEL = -1
_NUM_ITERATIONS = 40
# Pseudo-counts for each label and pair of votes keep all probabilities above zero. They favour the negative label, so
# that a vote pattern that is unlikely under both labels is not classified as positive.
_PSEUDO_COUNTS = np.array([[[4, 0.25], [0.25, 0.25]], [[0.02, 0.02], [0.02, 0.02]]])[
    ..., None, None
]


class LabelModel(NamedTuple):
    """Fitted parameters. ``joint[label, a, b, i, j]`` is ``P(vote_i = a, vote_j = b | label)``."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of binary votes."""
        voters = np.arange(votes.shape[1])
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, votes, parent_votes, voters, self.parents]
        parent_probs = self.joint.sum(1)[:, parent_votes, voters, self.parents]
        log_lik_neg, log_lik_pos = np.log(
            joint_probs / np.where(self.parents == voters, 1, parent_probs)
        ).sum(2)
        return logistic(
            log_lik_pos - log_lik_neg + np.log(self.prior / (1 - self.prior))
        )

    def firing_rates(self) -> np.ndarray:
        """Return each voter's positive vote rate given label 0 (false-positive rate) and label 1 (recall)."""
        return self.joint[:, 1, 1].diagonal(axis1=1, axis2=2)

    def dependence(self) -> np.ndarray:
        """Return the mutual information of each pair of voters, conditioned on the label."""
        return _conditional_mutual_information(self.prior, self.joint)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts. Labels other than ``UNKNOWN_LABEL`` are ground truth."""
    one_hot_votes = np.stack([1 - votes, votes]).astype(float)
    posterior = np.minimum(votes.sum(1) / 2, 0.99)
    for _ in range(_NUM_ITERATIONS):
        posterior = np.where(labels == UNKNOWN_LABEL, posterior, labels)
        weights = counts * np.stack([1 - posterior, posterior])
        prior = (weights[1].sum() + 0.1) / (weights.sum() + 1)
        joint = (
            np.einsum(
                "yr,ari,brj->yabij",
                weights,
                one_hot_votes,
                one_hot_votes,
                optimize=True,
            )
            + _PSEUDO_COUNTS
        )
        joint /= joint.sum((1, 2), keepdims=True)
        model = LabelModel(
            prior,
            joint,
            _maximum_spanning_tree(_conditional_mutual_information(prior, joint)),
        )
        posterior = model.posterior(votes)
    return model


def _conditional_mutual_information(prior: float, joint: np.ndarray) -> np.ndarray:
    marginal_product = joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)
    return np.einsum(
        "y,yabij->ij", [1 - prior, prior], joint * np.log(joint / marginal_product)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree (Prim's algorithm). The root is its own parent."""
    parents = np.zeros(len(weights), np.intp)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
