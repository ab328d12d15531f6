"""Ensembles of fitted models, and persistence for all model types."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.domain.features import LABEL_COL, SEED
from starsieve.models.adaboost import AdaBoostModel
from starsieve.models.examples import Examples, Learner, Model
from starsieve.models.extra_trees import ForestInstalments
from starsieve.models.forest import Forest
from starsieve.models.logistic import LogisticBlend, fit_logistic
from starsieve.models.mllib_trees import (
    BoostedTreesModel,
    RandomForestInstalments,
    RandomForestModel,
)
from starsieve.models.svm import SupportVectorModel
from starsieve.operators.splits import stratified_folds
from starsieve.operators.unifying import union_all
from starsieve.session import map_concurrently, materialize
from starsieve.sources.folders import Folder

STACKING_FOLDS = 5
# Each MLlib fit caches its own copy of the data, so this budget limits how many folds run concurrently.
MAX_CACHED_VALUES_PER_CORE = 1 << 26


def fit_recorded(
    learners: Mapping[str, Learner], examples: Examples
) -> tuple[dict[str, Model], dict[str, dict]]:
    """Fit all learners and return the models along with their hyperparameters and training times.

    Fits run concurrently because a single tree learner runs many short jobs and underutilizes the cluster.
    """

    def fit(learner: Learner) -> tuple[Model, dict]:
        start = time.monotonic()
        model = learner.fit(examples)
        solver_stats = (
            {"iterations": model.iterations}
            if isinstance(model, SupportVectorModel)
            else {}
        )
        return model, {
            "settings": asdict(learner),
            "training_seconds": time.monotonic() - start,
            **solver_stats,
        }

    models, metadata = zip(
        *map_concurrently(examples.rows.sparkSession, fit, learners.values())
    )
    return dict(zip(learners, models)), dict(zip(learners, metadata))


def score_all(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Add one score column per model, named after the model."""
    for name, model in models.items():
        df = model.score(df, name)
    return df


@dataclass(frozen=True)
class Ensemble:
    """Combines member probabilities with a logistic `blend`, or averages them if none is given."""

    members: dict[str, Model]
    blend: LogisticBlend | None = None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the ensemble probability, reusing any member score columns already added by `score_all`."""
        pending = {
            name: model
            for name, model in self.members.items()
            if name not in df.columns
        }
        member_scores = [F.col(name) for name in self.members]
        combined = (
            self.blend.probability(member_scores)
            if self.blend
            else sum(member_scores) / len(member_scores)
        )
        return score_all(pending, df).withColumn(output_col, combined).drop(*pending)

    def save(self, folder: Folder) -> None:
        folder.write_json(
            "ensemble.json",
            {"members": list(self.members), "blend": self.blend and asdict(self.blend)},
        )
        map_concurrently(
            folder.spark,
            lambda name: save_model(self.members[name], folder / name),
            self.members,
        )

    @classmethod
    def load(cls, folder: Folder) -> Ensemble:
        state = folder.read_json("ensemble.json")
        members = {name: load_model(folder / name) for name in state["members"]}
        return cls(members, state["blend"] and LogisticBlend(**state["blend"]))


def fit_blend(
    learners: Mapping[str, Learner], examples: Examples, id_col: str, seed: int = SEED
) -> LogisticBlend:
    """Fit the stacking meta-model on out-of-fold probabilities."""
    folds_df = stratified_folds(
        examples.with_features().rows, id_col, LABEL_COL, STACKING_FOLDS, seed
    )
    spark, examples = (
        folds_df.sparkSession,
        replace(examples, rows=folds_df).for_many_fits(),
    )
    cache_budget = MAX_CACHED_VALUES_PER_CORE * spark.sparkContext.defaultParallelism
    max_concurrency = max(
        cache_budget // max(examples.rows.count() * examples.width * len(learners), 1),
        1,
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        models, _ = fit_recorded(learners, examples.where(~is_held_out))
        scored_df = score_all(models, examples.rows.where(is_held_out))
        return materialize(
            scored_df.select(LABEL_COL, F.array(*learners).alias("probabilities"))
        )

    out_of_fold_df = union_all(
        map_concurrently(
            spark, score_fold, range(1, STACKING_FOLDS + 1), max_concurrency
        )
    )
    return fit_logistic(
        out_of_fold_df.coalesce(examples.partitions),
        "probabilities",
        out_of_fold_df.count(),
    )


TREE_MODEL_CLASSES = (
    RandomForestModel,
    RandomForestInstalments,
    BoostedTreesModel,
    Forest,
    ForestInstalments,
    AdaBoostModel,
)
MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (*TREE_MODEL_CLASSES, SupportVectorModel, Ensemble)
}


def save_model(model: Model, folder: Folder) -> None:
    folder.write_json("kind.json", type(model).__name__)
    model.save(folder)


def load_model(folder: Folder) -> Model:
    return MODEL_CLASSES[folder.read_json("kind.json")].load(folder)
