"""A tree-structured conditional random field that labels each node as content (1) or non-content (0).

A node's unary log-odds are the sum of its feature weights, and a 2 × 2 pairwise potential couples it to its
parent. On a tree, one upward and one downward pass of sum-product belief propagation give exact marginals.
Messages are stored as log-odds, and updates are vectorised over all nodes at the same depth across all trees.
"""

from collections.abc import Sequence

import numpy as np

L2_PENALTY = 1.5
TRAINING_STEPS = 250
LEARNING_RATE = 0.15


class Forest:
    """Concatenated trees. Each is a sequence of parent indices, with parents before children and -1 for the root."""

    def __init__(self, trees: Sequence[Sequence[int]]):
        parents, depths = [], []
        for tree in trees:
            offset = len(parents)
            for parent in tree:
                parents.append(offset + parent if parent >= 0 else -1)
                depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
        self.parents = np.array(parents, np.intp)
        self.children = np.flatnonzero(self.parents >= 0)
        level_ends = np.cumsum(np.bincount(np.array(depths, np.intp)))
        self.levels = np.split(np.argsort(depths, kind="stable"), level_ends[:-1])[1:]

    def beliefs(
        self, unary: np.ndarray, potential: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's marginal log-odds, subtree-only log-odds, and parent's log-odds excluding that subtree."""
        (neither, child_only), (parent_only, both) = potential
        inside = unary.astype(float)
        upward = np.zeros(len(unary))
        for level in reversed(self.levels):
            log_odds = inside[level]
            upward[level] = np.logaddexp(parent_only, both + log_odds) - np.logaddexp(
                neither, child_only + log_odds
            )
            np.add.at(inside, self.parents[level], upward[level])

        beliefs = inside.copy()
        outside = np.zeros(len(unary))
        for level in self.levels:
            log_odds = outside[level] = beliefs[self.parents[level]] - upward[level]
            beliefs[level] += np.logaddexp(child_only, both + log_odds) - np.logaddexp(
                neither, parent_only + log_odds
            )
        return beliefs, inside, outside

    def marginals(self, unary: np.ndarray, potential: np.ndarray) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        return _sigmoid(self.beliefs(unary, potential)[0])

    def expectations(
        self, unary: np.ndarray, potential: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and the expected count of parent-child pairs in each of the four joint states."""
        beliefs, inside, outside = self.beliefs(unary, potential)
        child = inside[self.children]
        parent = outside[self.children]
        pair_scores = potential.reshape(4, 1) + np.stack(
            [np.zeros(len(child)), child, parent, parent + child]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        return _sigmoid(beliefs), (pair_scores / pair_scores.sum(axis=0)).sum(
            axis=1
        ).reshape(2, 2)


def train(
    forest: Forest, features: np.ndarray, labels: np.ndarray, feature_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and pairwise potential by maximising the L2-regularised log-likelihood of ``labels``.

    ``features`` has one row of feature indices per node. The likelihood gradient is the observed counts
    minus the expected counts. Optimisation uses Adam with linear learning rate decay.
    """
    observed_pairs = np.bincount(
        2 * labels[forest.parents[forest.children]] + labels[forest.children],
        minlength=4,
    )
    parameters, grad_avg, grad_sq_avg = np.zeros((3, feature_count + 4))
    weights = parameters[:-4]
    potential = parameters[-4:].reshape(2, 2)
    for step in range(1, TRAINING_STEPS + 1):
        marginals, expected_pairs = forest.expectations(
            weights[features].sum(axis=1), potential
        )
        weight_grad = np.bincount(
            features.ravel(),
            np.repeat(labels - marginals, features.shape[1]),
            feature_count,
        )
        gradient = (
            np.concatenate([weight_grad, observed_pairs - expected_pairs.ravel()])
            - L2_PENALTY * parameters
        )
        grad_avg = 0.9 * grad_avg + 0.1 * gradient
        grad_sq_avg = 0.95 * grad_sq_avg + 0.05 * gradient**2
        direction = (
            grad_avg
            / (1 - 0.9**step)
            / (np.sqrt(grad_sq_avg / (1 - 0.95**step)) + 1e-8)
        )
        parameters += LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1)) * direction
    return weights, potential


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
