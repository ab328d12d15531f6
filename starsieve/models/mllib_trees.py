"""Random forests and gradient-boosted trees trained with MLlib."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.domain.features import SEED
from starsieve.models.examples import ClassWeights, Examples
from starsieve.models.instalments import (
    TREES_PER_BATCH,
    BatchedTreeEnsemble,
    check_node_limit,
)
from starsieve.sources.folders import Folder

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
# MLlib adds the partition index to the seed, so batch seeds are spaced far apart to avoid collisions.
SEED_STRIDE = 1 << 24

_SCORING_COLUMNS = {
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "_raw",
    "predictionCol": "_class",
}


@dataclass(frozen=True)
class _TreeModel:
    fitted: RandomForestClassificationModel | GBTClassificationModel
    mllib_class: ClassVar[type]

    def __post_init__(self) -> None:
        check_node_limit(self.fitted.totalNumNodes)

    def class_probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of per-class probabilities."""
        scored_df = self.fitted.transform(
            df.withColumn("features", array_to_vector("vector"))
        )
        return scored_df.withColumn(output_col, vector_to_array("_probabilities")).drop(
            "features", *_SCORING_COLUMNS.values()
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.class_probabilities(df, output_col).withColumn(
            output_col, F.col(output_col)[1]
        )

    @property
    def importances(self) -> list[float]:
        """Normalized impurity-based feature importances."""
        return self.fitted.featureImportances.toArray().tolist()

    def save(self, folder: Folder) -> None:
        self.fitted.save((folder / "mllib").path)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(cls.mllib_class.load((folder / "mllib").path))


class RandomForestModel(_TreeModel):
    mllib_class = RandomForestClassificationModel


class BoostedTreesModel(_TreeModel):
    mllib_class = GBTClassificationModel


class RandomForestInstalments(BatchedTreeEnsemble):
    kind = RandomForestModel

    def class_probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        def add_weighted(totals: Column, batch_probs: Column, weight: float) -> Column:
            return F.zip_with(
                totals,
                batch_probs,
                lambda acc, prob: F.least(F.zeroifnull(acc) + weight * prob, F.lit(1)),
            )

        initial_df = df.withColumn(output_col, F.array().cast("array<double>"))
        return self.accumulate(
            initial_df, output_col, self.kind.class_probabilities, add_weighted
        )

    @property
    def importances(self) -> list[float]:
        return sum(
            weight * np.array(model.importances) for model, weight in self.parts()
        ).tolist()


@dataclass(frozen=True)
class RandomForest:
    """Random forest learner that considers sqrt(n) of the n features at each split."""

    trees: int
    max_depth: int
    min_leaf_rows: int = 2
    bootstrap: bool = True
    seed: int = SEED
    class_weights: ClassWeights = None
    trees_per_instalment: int = TREES_PER_BATCH

    def fit(self, examples: Examples) -> RandomForestModel | RandomForestInstalments:
        def fit_batch(num_trees: int, batch_idx: int) -> RandomForestModel:
            estimator = RandomForestClassifier(
                numTrees=num_trees,
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                bootstrap=self.bootstrap,
                featureSubsetStrategy="sqrt",
                weightCol="weight",
                seed=self.seed + batch_idx * SEED_STRIDE,
                **_SCORING_COLUMNS,
            )
            return RandomForestModel(
                estimator.fit(examples.for_mllib(self.class_weights))
            )

        return RandomForestInstalments.grow(
            examples.rows.sparkSession, self.trees, self.trees_per_instalment, fit_batch
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting with log loss. MLlib subsamples rows per tree and features per split."""

    rounds: int
    max_depth: int
    learning_rate: float = 0.05
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share_per_split: float = 1.0
    bins: int = 32
    seed: int = SEED
    class_weights: ClassWeights = None

    def fit(self, examples: Examples) -> BoostedTreesModel:
        estimator = GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share_per_split)),
            maxBins=self.bins,
            weightCol="weight",
            seed=self.seed,
        )
        param_map = {
            estimator.getParam(name): column
            for name, column in _SCORING_COLUMNS.items()
        }
        return BoostedTreesModel(
            estimator.fit(examples.for_mllib(self.class_weights), param_map)
        )
