"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math

import numpy as np


class IsolationForest:
    """An ensemble of equal-depth trees stored in arrays, where node n has children 2n and 2n + 1.

    The trees are trained on inliers only. Each split is sampled within its node's bounding box. The
    root box spans `low` to `high` and must contain every point to be scored. Splits can therefore
    also separate inliers from empty regions, even on a feature that is constant in training.
    """

    def __init__(
        self,
        points: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        n_trees: int,
        max_samples: int,
        seed: int,
    ):
        self._random = np.random.default_rng(seed)
        self._size = min(max_samples, len(points))
        self._depth = math.ceil(math.log2(max_samples))
        shape = n_trees, 2 ** (self._depth + 1)
        self._features = np.zeros(shape, np.intp)
        self._splits = np.full(shape, np.inf)
        self._path_lengths = np.zeros(shape)
        for tree in range(n_trees):
            subsample = points[
                self._random.choice(len(points), self._size, replace=False)
            ]
            self._grow(tree, 1, subsample, low, high)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: up to about 0.5 for inliers, higher for anomalies."""
        total_length = np.zeros(len(points))
        rows = np.arange(len(points))
        for features, splits, lengths in zip(
            self._features, self._splits, self._path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(self._depth):
                nodes = 2 * nodes + (points[rows, features[nodes]] > splits[nodes])
            total_length += lengths[nodes]
        return 2 ** (
            -total_length / len(self._splits) / max(_mean_path_length(self._size), 1)
        )

    def _grow(
        self,
        tree: int,
        node: int,
        points: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> None:
        depth = node.bit_length() - 1
        if len(points) <= 1 or depth == self._depth:
            # Split thresholds below a leaf are infinite, so traversal ends at its leftmost descendant.
            leftmost_node = node << (self._depth - depth)
            self._path_lengths[tree, leftmost_node] = depth + _mean_path_length(
                len(points)
            )
            return
        feature = self._random.integers(len(low))
        split = self._random.uniform(low[feature], high[feature])
        self._features[tree, node], self._splits[tree, node] = feature, split
        is_right = points[:, feature] > split
        feature_mask = np.arange(len(low)) == feature
        self._grow(
            tree, 2 * node, points[~is_right], low, np.where(feature_mask, split, high)
        )
        self._grow(
            tree,
            2 * node + 1,
            points[is_right],
            np.where(feature_mask, split, low),
            high,
        )


def _mean_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of `n_points`."""
    if n_points <= 2:
        return float(n_points == 2)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
