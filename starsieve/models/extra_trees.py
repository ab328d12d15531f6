"""Extremely randomized trees (Geurts, Ernst and Wehenkel), which MLlib lacks.

All trees are grown together, one level per pass. Candidate splits are sampled without scanning the
data, so each pass only has to compute class counts on either side of each candidate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starsieve.domain.features import SEED
from starsieve.models.examples import BinnedExamples, ClassWeights, Examples
from starsieve.models.forest import Forest, find_leaves
from starsieve.models.instalments import (
    TREES_PER_BATCH,
    BatchedTreeEnsemble,
    check_node_limit,
)

NODES_PER_PASS = 1 << 17


def gini_cost(counts: np.ndarray) -> np.ndarray:
    """Compute the weighted Gini impurity of a split from counts whose last two axes are side and class."""
    sizes = counts.sum(axis=-1)
    return (counts.prod(axis=-1) / np.where(sizes > 0, sizes, 1)).sum(axis=-1)


def _count_split_sides(
    examples: BinnedExamples,
    forest: Forest,
    nodes: np.ndarray,
    features: np.ndarray,
    split_bins: np.ndarray,
) -> np.ndarray:
    """Count rows by node, candidate split, side and class. Bins above a candidate's split bin go right."""
    node_to_idx = np.full(len(forest.value), -1)
    node_to_idx[nodes] = np.arange(len(nodes))
    num_candidates = features.shape[1]
    size = features.size * 4
    feature, threshold, children, _, roots = forest
    threshold_bin = examples.bins_of(feature, threshold)

    def count_batch(binned: np.ndarray, labels: np.ndarray) -> np.ndarray:
        counts = np.zeros(size)
        binned = np.ascontiguousarray(binned)
        for root in roots:
            node_idx = node_to_idx[
                find_leaves(binned, root, feature, threshold_bin, children)
            ]
            rows = np.flatnonzero(node_idx >= 0)
            node_idx = node_idx[rows]
            is_right = binned.take(
                rows[:, None] * binned.shape[1] + features.take(node_idx, 0)
            ) > split_bins.take(node_idx, 0)
            flat_idx = (
                (node_idx[:, None] * num_candidates + np.arange(num_candidates)) * 4
                + is_right * 2
                + labels[rows, None]
            )
            np.add.at(counts, flat_idx.ravel(), 1.0)
        return counts

    return examples.total(count_batch, size).reshape(len(nodes), num_candidates, 2, 2)


def _append_leaves(forest: Forest, values: np.ndarray) -> Forest:
    """Return a copy of `forest` with new leaves that are not yet linked to a parent."""
    leaves = len(forest.value) + np.arange(len(values))
    leaf_arrays = (
        np.zeros_like(leaves),
        np.zeros(len(values)),
        np.column_stack([leaves, leaves]),
        values,
    )
    return Forest(*map(np.concatenate, zip(forest, leaf_arrays)), forest.roots)


class _Frontier(NamedTuple):
    """Leaves that are still eligible for splitting."""

    nodes: np.ndarray
    depths: np.ndarray
    # For each node and feature, the [start, end) index range of cut points within the node's bounds.
    spans: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _Frontier:
        return _Frontier(*(column[indexer] for column in self))

    def followed_by(self, other: _Frontier) -> _Frontier:
        return _Frontier(*map(np.concatenate, zip(self, other)))

    def children(
        self, first_child: int, features: np.ndarray, cut_indices: np.ndarray
    ) -> _Frontier:
        """Return each node's left and right child after splitting on `features` at `cut_indices`."""
        spans = self.spans.repeat(2, axis=0)
        left_indices = 2 * np.arange(len(self.nodes))
        spans[left_indices, features, 1] = cut_indices
        spans[left_indices + 1, features, 0] = cut_indices + 1
        return _Frontier(
            first_child + np.arange(len(spans)), self.depths.repeat(2) + 1, spans
        )


class ForestInstalments(BatchedTreeEnsemble):
    kind = Forest


@dataclass(frozen=True)
class ExtraTrees:
    """Extra-trees learner without bootstrapping. Each split is the best of one random threshold per sampled feature.

    Thresholds are sampled from the feature's quantiles within the node's bounds. Sampling uniformly between
    the minimum and maximum would nearly always select a value in the long tail of these measurements.
    """

    trees: int
    max_depth: int
    min_leaf_rows: int = 2
    bins: int = 128
    seed: int = SEED
    class_weights: ClassWeights = None
    trees_per_instalment: int = TREES_PER_BATCH

    def fit(self, examples: Examples) -> Forest | ForestInstalments:
        rng = np.random.default_rng(self.seed)
        binned = examples.binned(self.bins)

        def fit_batch(num_trees: int, _: int) -> Forest:
            return self._grow(binned, num_trees, rng)

        return ForestInstalments.grow(
            examples.rows.sparkSession, self.trees, self.trees_per_instalment, fit_batch
        )

    def _grow(
        self, examples: BinnedExamples, num_trees: int, rng: np.random.Generator
    ) -> Forest:
        cut_grid = np.array([np.resize(points, self.bins) for points in examples.cuts])
        roots = np.arange(num_trees)
        zeros = np.zeros(num_trees, int)
        forest = Forest(
            zeros,
            zeros.astype(float),
            np.column_stack([roots, roots]),
            zeros.astype(float),
            roots,
        )
        root_spans = np.array([(0, len(points)) for points in examples.cuts], np.int16)
        frontier = _Frontier(roots, zeros, np.tile(root_spans, (num_trees, 1, 1)))
        while len(frontier.nodes):
            forest, children = self._split(
                examples, forest, frontier.take(slice(NODES_PER_PASS)), cut_grid, rng
            )
            frontier = frontier.take(slice(NODES_PER_PASS, None)).followed_by(children)
            check_node_limit(len(forest.value))
        return forest

    def _split(
        self,
        examples: BinnedExamples,
        forest: Forest,
        leaves: _Frontier,
        cut_grid: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[Forest, _Frontier]:
        """Split eligible `leaves` in one pass. Return the updated forest and the children that can be split further."""
        features, cut_indices = self._draw_candidates(leaves.spans, rng)
        split_bins = examples.bins_of(features, cut_grid[features, cut_indices])
        counts = _count_split_sides(
            examples, forest, leaves.nodes, features, split_bins
        )
        weights = counts * (self.class_weights or 1)
        forest.value[leaves.nodes] = weights[:, 0, :, 1].sum(axis=1) / weights[
            :, 0
        ].sum(axis=(1, 2))

        is_valid = counts.sum(axis=3).min(axis=2) >= self.min_leaf_rows
        parent_indices = np.flatnonzero(is_valid.any(axis=1))
        best = (
            parent_indices,
            np.where(is_valid, gini_cost(weights), np.inf)[parent_indices].argmin(
                axis=1
            ),
        )
        parents = leaves.take(parent_indices)
        class_counts = counts[best].reshape(-1, 2)
        children = parents.children(
            len(forest.value), features[best], cut_indices[best]
        )

        forest = _append_leaves(
            forest, (weights[best][:, :, 1] / weights[best].sum(axis=2)).ravel()
        )
        forest.feature[parents.nodes] = features[best]
        forest.threshold[parents.nodes] = cut_grid[features[best], cut_indices[best]]
        forest.children[parents.nodes] = children.nodes.reshape(-1, 2)

        is_impure = class_counts.min(axis=1) > 0
        has_enough_rows = class_counts.sum(axis=1) >= 2 * self.min_leaf_rows
        return forest, children.take(
            is_impure & has_enough_rows & (children.depths < self.max_depth)
        )

    def _draw_candidates(
        self, spans: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample sqrt(n) of the n features per node, with one cut point each. Prefer those with cut points left."""
        starts = spans[:, :, 0]
        num_cuts = spans[:, :, 1] - spans[:, :, 0]
        order = np.argsort(rng.random(num_cuts.shape) + (num_cuts <= 0), axis=1)
        features = order[:, : math.isqrt(spans.shape[1])]
        cut_indices = starts + (rng.random(num_cuts.shape) * num_cuts).astype(int)
        return features, np.take_along_axis(cut_indices, features, axis=1).clip(
            0, self.bins - 1
        )
