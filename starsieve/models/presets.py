"""Hyperparameter presets for the six base classifiers: full size for releases, reduced for routine runs."""

from __future__ import annotations

from dataclasses import replace

from starsieve.models.adaboost import AdaBoost
from starsieve.models.examples import ClassWeights, Learner
from starsieve.models.extra_trees import ExtraTrees
from starsieve.models.mllib_trees import MAX_DEPTH, BoostedTrees, RandomForest

FULL_SIZE_LEARNERS: dict[str, Learner] = {
    "random_forest": RandomForest(trees=1_500, max_depth=MAX_DEPTH),
    "extra_trees": ExtraTrees(trees=1_500, max_depth=35),
    # MLlib grows trees level-wise; 5 is the largest depth that stays within 60 leaves.
    "leafwise_boosting": BoostedTrees(
        rounds=2_000,
        max_depth=5,
        min_leaf_rows=15,
        row_share=0.8,
        feature_share_per_split=0.8,
        bins=255,
    ),
    "histogram_boosting": BoostedTrees(
        rounds=2_000, max_depth=20, row_share=0.8, feature_share_per_split=0.8, bins=256
    ),
    "gradient_boosting": BoostedTrees(
        rounds=1_200, max_depth=12, min_leaf_rows=2, row_share=0.85
    ),
    "adaboost": AdaBoost(rounds=800),
}

QUICK_SIZE_OVERRIDES = {
    "random_forest": {"trees": 40, "max_depth": 8},
    "extra_trees": {"trees": 40, "max_depth": 8},
    "leafwise_boosting": {"rounds": 12, "bins": 32},
    "histogram_boosting": {"rounds": 12, "max_depth": 4, "bins": 64},
    "gradient_boosting": {"rounds": 12, "max_depth": 4},
    "adaboost": {"rounds": 100},
}


def base_learners(
    full_size: bool = False, class_weights: ClassWeights = None
) -> dict[str, Learner]:
    return {
        name: replace(
            learner,
            class_weights=class_weights,
            **({} if full_size else QUICK_SIZE_OVERRIDES[name]),
        )
        for name, learner in FULL_SIZE_LEARNERS.items()
    }
