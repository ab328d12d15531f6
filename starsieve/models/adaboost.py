"""AdaBoost on decision stumps (SAMME, by Zhu et al.), which MLlib lacks.

Each round evaluates all features and cut points using sample weight histograms by feature, bin and class.
The histograms are also grouped by the outcomes of the most recently used splits. Boosting often
selects one of those again, in which case they can be reweighted exactly without another data pass.
Sample weights are recomputed from the fitted stumps, never stored, so there is no lineage to truncate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.models.examples import BinnedExamples, ClassWeights, Examples
from starsieve.models.extra_trees import gini_cost
from starsieve.models.forest import Forest
from starsieve.sources.folders import Folder

TRACKED_SPLITS = 7


class Stump(NamedTuple):
    feature: int
    threshold: float
    left_class: int
    right_class: int
    weighted_error: float
    vote_weight: float


def _row_weights(
    stumps: Sequence[Stump],
    split_bins: np.ndarray,
    binned: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Compute sample weights after `stumps`, whose binned thresholds are `split_bins`. The global mean stays 1."""
    log_weights = np.zeros(len(binned))
    for stump, split_bin in zip(stumps, split_bins):
        predicted = np.where(
            binned[:, stump.feature] <= split_bin, stump.left_class, stump.right_class
        )
        log_normalizer = math.log1p(
            stump.weighted_error * math.expm1(stump.vote_weight)
        )
        log_weights += stump.vote_weight * (predicted != labels) - log_normalizer
    return np.exp(log_weights)


def _compute_histograms(
    examples: BinnedExamples,
    stumps: Sequence[Stump],
    splits: Sequence[tuple[int, float]],
    class_weights: ClassWeights,
) -> np.ndarray:
    """Sum sample weights by split bitmask, feature, bin and class. Bit i is set if a row goes right at split i."""
    cuts = examples.cuts
    features = [feature for feature, _ in splits]
    num_masks = 1 << len(splits)
    num_bins = max(map(len, cuts)) + 1
    split_bins = examples.bins_of(features, [threshold for _, threshold in splits])
    stump_bins = examples.bins_of(
        [stump.feature for stump in stumps], [stump.threshold for stump in stumps]
    )

    def sum_weights(binned: np.ndarray, labels: np.ndarray) -> np.ndarray:
        weights = _row_weights(stumps, stump_bins, binned, labels) * np.take(
            class_weights or (1, 1), labels
        )
        split_masks = (binned[:, features] > split_bins) @ (
            1 << np.arange(len(features))
        )
        offsets = 2 * split_masks * num_bins + labels
        flat_indices = (offsets + 2 * column.astype(int) for column in binned.T)
        return np.concatenate(
            [
                np.bincount(indices, weights, num_masks * num_bins * 2)
                for indices in flat_indices
            ]
        )

    return (
        examples.total(sum_weights, len(cuts) * num_masks * num_bins * 2)
        .reshape(-1, num_masks, num_bins, 2)
        .swapaxes(0, 1)
    )


def _find_best_stump(
    histogram: np.ndarray, cuts: Sequence[np.ndarray], learning_rate: float
) -> Stump:
    left_weights = histogram.cumsum(axis=1)
    child_weights = np.stack(
        [left_weights, left_weights[:, -1:] - left_weights], axis=2
    )
    is_valid = np.arange(child_weights.shape[1]) < np.array(
        [[len(points)] for points in cuts]
    )
    feature, cut_idx = divmod(
        int(np.where(is_valid, gini_cost(child_weights), np.inf).argmin()),
        child_weights.shape[1],
    )
    best_weights = child_weights[feature, cut_idx]
    error = float(best_weights.min(axis=1).sum() / best_weights.sum())
    vote_weight = learning_rate * math.log((1 - error) / error) if error else 1.0
    return Stump(
        feature,
        float(cuts[feature][cut_idx]),
        *best_weights.argmax(axis=1).tolist(),
        error,
        vote_weight,
    )


@dataclass(frozen=True)
class AdaBoostModel:
    stumps: list[Stump]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the weighted fraction of votes for the positive (planet) class as `output_col`."""
        if not self.stumps:
            return df.withColumn(output_col, F.lit(0.5))
        feature, threshold, left, right, _, vote_weights = map(
            np.array, zip(*self.stumps)
        )
        roots = 3 * np.arange(len(vote_weights))
        children = (roots[:, None] + (1, 2, 1, 1, 2, 2)).reshape(-1, 2)
        values = np.column_stack(
            [vote_weights * 0, vote_weights * left, vote_weights * right]
        ).ravel()
        forest = Forest(
            np.repeat(feature, 3), np.repeat(threshold, 3), children, values, roots
        )
        return df.withColumn(
            output_col,
            F.least(forest.total("vector") / float(vote_weights.sum()), F.lit(1.0)),
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("stumps.json", [stump._asdict() for stump in self.stumps])

    @classmethod
    def load(cls, folder: Folder) -> AdaBoostModel:
        return cls([Stump(**stump) for stump in folder.read_json("stumps.json")])


@dataclass(frozen=True)
class AdaBoost:
    """AdaBoost learner. Each stump minimizes weighted Gini impurity over all features and quantile cut points."""

    rounds: int
    learning_rate: float = 0.3
    bins: int = 64
    class_weights: ClassWeights = None

    def fit(self, examples: Examples) -> AdaBoostModel:
        return AdaBoostModel(list(islice(self._boost(examples), self.rounds)))

    def _boost(self, examples: Examples) -> Iterator[Stump]:
        """Yield stumps, stopping after one with zero error or before one that is no better than chance."""
        binned = examples.binned(self.bins)
        stumps, splits, histograms = [], [], None
        while True:
            if stumps and (last_stump := stumps[-1])[:2] in splits:
                is_right = (
                    np.arange(len(histograms)) >> splits.index(last_stump[:2]) & 1
                )
                is_misclassified = np.where(
                    is_right, last_stump.right_class, last_stump.left_class
                )[:, None] != (0, 1)
                histograms *= np.exp(last_stump.vote_weight * is_misclassified)[
                    :, None, None
                ]
            else:
                splits = list(dict.fromkeys(stump[:2] for stump in reversed(stumps)))[
                    :TRACKED_SPLITS
                ]
                histograms = _compute_histograms(
                    binned, stumps, splits, self.class_weights
                )
            stump = _find_best_stump(
                histograms.sum(axis=0), binned.cuts, self.learning_rate
            )
            if stump.weighted_error >= 0.5:
                return
            yield stump
            if not stump.weighted_error:
                return
            stumps.append(stump)
