"""Tree-structured conditional random field (CRF) that labels each node as content (1) or non-content (0).

Unary potentials come from node features. Pairwise parent-child potentials come from one table per child kind.
Sum-product inference is exact on trees and runs level by level, vectorised over all trees in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tarnhouse.llm.learning import Adam, sigmoid


class Forest:
    """Trees given as one array of parent indices (-1 for roots). Each tree's nodes are contiguous, root first."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.is_root = parents < 0
        self.roots, self.tree_of = (
            np.flatnonzero(self.is_root),
            np.cumsum(self.is_root) - 1,
        )
        self.parents = np.where(self.is_root, np.arange(len(parents)), parents)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherit(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's flags with those of its ancestors."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parents[level]]
        return flags

    def at_root(self, values: np.ndarray) -> np.ndarray:
        return values[self.roots][self.tree_of]

    def is_largest(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose value is positive and the maximum in their tree."""
        return (values > 0) & (
            values == np.maximum.reduceat(values, self.roots)[self.tree_of]
        )


@dataclass(frozen=True)
class ForestFeatures:
    """CRF inputs for a forest: a row of `features` and a child kind in `kinds` for each node."""

    forest: Forest
    features: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class TreeCrf:
    """Binary tree-structured CRF, where `pair_weights[kind, parent_label, child_label]` is a log-potential."""

    node_weights: np.ndarray
    pair_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: ForestFeatures,
        labels: np.ndarray,
        n_kinds: int,
        penalty: float,
        n_steps: int,
    ) -> TreeCrf:
        """Maximise the log-likelihood of the labels with L2 regularisation of `penalty / 2 * ||weights||^2`."""
        model = cls(
            np.zeros(inputs.features.shape[1], np.float32), np.zeros((n_kinds, 2, 2))
        )
        optimiser = Adam(
            {"nodes": model.node_weights, "pairs": model.pair_weights}, rate=0.15
        )
        kind_masks = (
            (inputs.kinds == np.arange(n_kinds)[:, None]) & ~inputs.forest.is_root
        ).astype(float)
        observed_pairs = np.eye(4)[2 * labels[inputs.forest.parents] + labels]
        for _ in range(n_steps):
            marginals, pair_marginals = model.marginals(inputs)
            d_nodes = (marginals - labels).astype(np.float32) @ inputs.features
            d_pairs = (
                kind_masks @ (pair_marginals.reshape(-1, 4) - observed_pairs)
            ).reshape(-1, 2, 2)
            optimiser.step(
                {
                    "nodes": d_nodes + penalty * model.node_weights,
                    "pairs": d_pairs + penalty * model.pair_weights,
                }
            )
        return model

    def marginals(self, inputs: ForestFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability and its pairwise marginals over (parent label, node label)."""
        forest = inputs.forest
        potentials = self.pair_weights[inputs.kinds]
        # Upward pass: each node accumulates the log-odds from its subtree and sends a message to its parent.
        log_odds = (inputs.features @ self.node_weights).astype(np.float64)
        for level in reversed(forest.levels):
            message = np.logaddexp(
                potentials[level, :, 0], potentials[level, :, 1] + log_odds[level, None]
            )
            np.add.at(log_odds, forest.parents[level], message[:, 1] - message[:, 0])
        # Downward pass: the parent's marginal summarises the rest of the tree.
        conditionals = sigmoid(
            log_odds[:, None] + potentials[:, :, 1] - potentials[:, :, 0]
        )
        marginals = sigmoid(log_odds)
        for level in forest.levels:
            parent_probs = marginals[forest.parents[level]]
            marginals[level] = (1 - parent_probs) * conditionals[
                level, 0
            ] + parent_probs * conditionals[level, 1]
        parent_probs = np.column_stack(
            [1 - marginals[forest.parents], marginals[forest.parents]]
        )
        return marginals, np.stack(
            [parent_probs * (1 - conditionals), parent_probs * conditionals], axis=2
        )
