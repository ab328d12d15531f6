"""Training and evaluation on a split of a labelled table, and the resulting self-contained models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.domain.features import LABEL_COL, PROBABILITY_COL, SEED
from starsieve.functions.confidence import DECISION_THRESHOLD
from starsieve.functions.numbers import array_from_sql, assemble_imputed_vector, flag
from starsieve.models.ensembles import load_model, save_model
from starsieve.models.examples import Examples, Model
from starsieve.operators.metrics import operating_points, summarize_points
from starsieve.operators.quantiles import exact_medians
from starsieve.operators.splits import three_way_split
from starsieve.session import materialize, run_concurrently
from starsieve.sources.folders import Folder
from starsieve.sources.score_log import MODEL_NAME

# Learners make many passes with one task per partition, so partitions must be large enough to amortize task overhead.
MIN_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 500_000


class ScoreScale(NamedTuple):
    """A model's score column and the decision threshold above which a row is classified as a planet."""

    column: str
    threshold: float


PROBABILITY_SCALE = ScoreScale(PROBABILITY_COL, DECISION_THRESHOLD)
MARGIN_SCALE = ScoreScale("decision_value", 0.0)


@dataclass(frozen=True)
class Experiment:
    """Model input for all splits, with missing values imputed using the training split's medians."""

    examples: Examples
    medians: dict[str, float]

    @classmethod
    def on_split(
        cls,
        df: DataFrame,
        id_col: str,
        feature_cols: Sequence[str],
        num_classes: int = 2,
    ) -> Experiment:
        """Create an experiment from a DataFrame that already has label and `split` columns."""
        is_train = F.col("split") == "train"
        medians, (num_rows, num_train_rows) = run_concurrently(
            df.sparkSession,
            lambda: exact_medians(df.where(is_train), feature_cols),
            lambda: df.agg(F.count("*"), F.count_if(is_train)).first(),
        )
        if not num_train_rows:
            raise ValueError("there are no labelled rows to train on")
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = max(
            min(math.ceil(num_rows / MIN_PARTITION_ROWS), cores),
            math.ceil(num_rows / MAX_PARTITION_ROWS),
        )
        vectors_df = df.select(
            id_col,
            LABEL_COL,
            "split",
            assemble_imputed_vector(df, medians).alias("vector"),
        )
        # MLlib samples by row position, so a deterministic order makes its models reproducible for a given seed.
        sorted_df = materialize(
            vectors_df.repartition(partitions, id_col).sortWithinPartitions(id_col)
        )
        return cls(
            Examples(sorted_df, len(feature_cols), partitions, num_classes), medians
        )

    @classmethod
    def three_way(
        cls, df: DataFrame, id_col: str, feature_cols: Sequence[str], seed: int = SEED
    ) -> Experiment:
        return cls.on_split(
            three_way_split(df, id_col, LABEL_COL, seed=seed), id_col, feature_cols
        )

    @property
    def rows(self) -> DataFrame:
        return self.examples.rows

    @property
    def train(self) -> Examples:
        return self.examples.where(F.col("split") == "train")

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def unpivot_predictions(
    df: DataFrame, model_names: Sequence[str], scale: ScoreScale = PROBABILITY_SCALE
) -> DataFrame:
    """Unpivot the per-model score columns into one row per model and input row, and add the predicted class."""
    id_cols = df.drop("vector", *model_names).columns
    scores = array_from_sql(
        f"struct('{name}' AS {MODEL_NAME}, {name} AS {scale.column})"
        for name in model_names
    )
    predictions_df = df.select(*id_cols, F.inline(scores)).select(
        MODEL_NAME, *id_cols, scale.column
    )
    return predictions_df.withColumn(
        "prediction", flag(F.col(scale.column) > scale.threshold)
    )


def compute_split_metrics(
    predictions_df: DataFrame, scale: ScoreScale = PROBABILITY_SCALE
) -> dict[str, dict[str, dict]]:
    """Compute all evaluation metrics, keyed by model and split."""
    metrics: dict[str, dict[str, dict]] = {}
    points_df = operating_points(predictions_df, [MODEL_NAME, "split"], scale.column)
    for row in sorted(
        summarize_points(
            points_df, [MODEL_NAME, "split"], F.col("threshold") > scale.threshold
        ).collect()
    ):
        split_metrics = row.asDict()
        metrics.setdefault(split_metrics.pop(MODEL_NAME), {})[
            split_metrics.pop("split")
        ] = split_metrics
    return metrics


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model bundled with the imputation medians needed to score a feature table."""

    model: Model
    medians: dict[str, float]

    def score(self, df: DataFrame, output_col: str = PROBABILITY_COL) -> DataFrame:
        return self.model.score(
            df.withColumn("vector", assemble_imputed_vector(df, self.medians)),
            output_col,
        ).drop("vector")

    def save(self, folder: Folder) -> None:
        folder.write_json(
            "features.json", {"features": list(self.medians), "medians": self.medians}
        )
        save_model(self.model, folder)

    @classmethod
    def load(cls, folder: Folder) -> TrainedModel:
        return cls(load_model(folder), folder.read_json("features.json")["medians"])
