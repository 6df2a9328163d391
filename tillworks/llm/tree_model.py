"""A tree-structured conditional random field (CRF) that labels nodes as content or non-content.

A node's unary potential for content is the sum of its feature weights, and each edge adds a
pairwise potential over the parent and child states. On a tree, one upward and one downward
sum-product pass give exact marginals. Inference is vectorized across trees, one level at a time.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

N_FEATURES = 2**14


@dataclass(frozen=True)
class Trees:
    """A batch of trees: each node's parent index (-1 for roots), depth and feature indices."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        ends = np.cumsum(np.bincount(self.depths))
        return np.split(np.argsort(self.depths, kind="stable"), ends[:-1])[1:]


class Marginals(NamedTuple):
    """Per-node content probabilities and expected edge counts per (parent, child) state pair."""

    content: np.ndarray
    edge_counts: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    """CRF log-potentials: per-feature ``weights`` and ``edges[parent_state, child_state]``."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, trees: Trees) -> Marginals:
        """Compute exact marginals. With binary states, each message is a single log-odds value."""
        log_odds = self.weights[trees.features].sum(axis=1)
        conditionals = []
        log_partition = 0.0
        for nodes in reversed(trees.levels):
            content_scores = self.edges[:, 1:] + log_odds[nodes]
            messages = np.logaddexp(self.edges[:, :1], content_scores)
            np.add.at(log_odds, trees.parents[nodes], messages[1] - messages[0])
            log_partition += messages[0].sum()
            conditionals.append((nodes, np.exp(content_scores - messages)))

        # Only root beliefs are final after the upward pass. Derive each level from its parents.
        log_norms = np.logaddexp(0, log_odds)
        probs = np.exp(log_odds - log_norms)
        edge_counts = np.zeros((2, 2))
        for nodes, conditional in reversed(conditionals):
            parent_probs = probs[trees.parents[nodes]]
            parent_beliefs = np.array([1 - parent_probs, parent_probs])
            joint = parent_beliefs * conditional
            probs[nodes] = joint.sum(axis=0)
            edge_counts += np.transpose(
                [(parent_beliefs - joint).sum(axis=1), joint.sum(axis=1)]
            )
        return Marginals(
            probs, edge_counts, log_partition + log_norms[trees.parents < 0].sum()
        )


def fit(
    trees: Trees, is_content: np.ndarray, penalty: float = 1, max_iter: int = 250
) -> TreeModel:
    """Fit the CRF by maximum likelihood with an L2 penalty on the log-potentials."""
    states = is_content.astype(int)
    is_child = trees.parents >= 0
    active_ids = np.unique(trees.features)

    def sufficient_stats(probs: np.ndarray, edge_counts: np.ndarray) -> np.ndarray:
        weights = np.repeat(probs, trees.features.shape[1])
        return np.append(
            np.bincount(trees.features.ravel(), weights)[active_ids], edge_counts
        )

    def build_model(params: np.ndarray) -> TreeModel:
        return TreeModel(
            np.bincount(active_ids, params[:-4], N_FEATURES), params[-4:].reshape(2, 2)
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        *expected, log_partition = build_model(params).marginals(trees)
        loss = log_partition - observed @ params + penalty / 2 * params @ params
        return loss, sufficient_stats(*expected) - observed + penalty * params

    observed = sufficient_stats(
        states, np.bincount((2 * states[trees.parents] + states)[is_child], minlength=4)
    )
    return build_model(
        _minimize_lbfgs(loss_and_grad, np.zeros(len(observed)), max_iter)
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS on a strongly convex objective that returns its value and gradient."""
    history, (loss, grad) = deque(maxlen=15), objective(params)
    for _ in range(max_iter):
        if np.abs(grad).max() < 0.01:
            break
        step, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step -= alphas[-1] * y
        if history:
            s, y = history[-1]
            step *= s @ y / (y @ y)
        for s, y in history:
            step += (alphas.pop() - y @ step / (s @ y)) * s
        while (trial := objective(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params
