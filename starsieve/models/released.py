"""Published models available to scoring and validation jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain.features import PROBABILITY_COL
from starsieve.functions.numbers import assemble_imputed_vector
from starsieve.models.ensembles import load_model, score_all
from starsieve.models.experiment import unpivot_predictions
from starsieve.models.saved import BEST_MODEL, SavedModels
from starsieve.session import map_concurrently
from starsieve.sources.folders import Folder
from starsieve.sources.score_log import MODEL_NAME
from starsieve.sources.tables import select_or_null

SUITE_PATH = "models/suite"


@dataclass(frozen=True)
class TrainedSuite:
    """A published version of the model suite, with the same interface as `SavedModels`."""

    version: Folder
    medians: dict[str, float]
    names: list[str]

    @classmethod
    def load(cls, version: Folder) -> TrainedSuite:
        names = [model[MODEL_NAME] for model in version.read_json("performance.json")]
        return cls(
            version,
            (version / BEST_MODEL).read_json("features.json")["medians"],
            [*names, BEST_MODEL],
        )

    def absent_features(self, df: DataFrame) -> list[str]:
        return [name for name in self.medians if name not in df.columns]

    def vectorize(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        aligned_df = select_or_null(df, list(self.medians), keep_cols)
        return aligned_df.select(
            *keep_cols,
            assemble_imputed_vector(aligned_df, self.medians).alias("vector"),
        )

    def score(
        self, vectors_df: DataFrame, model_name: str, output_col: str = PROBABILITY_COL
    ) -> DataFrame:
        if model_name not in self.names:
            raise ValueError(
                f"there is no saved model {model_name}; saved are {', '.join(self.names)}"
            )
        return load_model(self.version / model_name).score(vectors_df, output_col)

    def score_with_all(self, vectors_df: DataFrame) -> DataFrame:
        models = map_concurrently(
            vectors_df.sparkSession,
            lambda name: load_model(self.version / name),
            self.names,
        )
        return unpivot_predictions(
            score_all(dict(zip(self.names, models)), vectors_df), self.names
        ).drop("prediction")


def load_models(spark: SparkSession, model_dir: str) -> SavedModels | TrainedSuite:
    """Load the latest suite in `model_dir`, falling back to its `saved_trees` and `saved_features` tables."""
    suite_dir = Folder(spark, str(model_dir)).find(SUITE_PATH)
    return (
        TrainedSuite.load(suite_dir)
        if suite_dir
        else SavedModels.load(spark, model_dir)
    )
