"""Estimate how well a model generalizes to held-out rows or to a held-out mission."""

from __future__ import annotations

from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.features import (
    FEATURES,
    LABEL_COL,
    PROBABILITY_COL,
    SEED,
    SOURCE_COL,
)
from starsieve.functions.confidence import prediction
from starsieve.jobs import job
from starsieve.models.examples import Learner
from starsieve.models.experiment import Experiment
from starsieve.models.presets import base_learners
from starsieve.operators.bounded import local_table
from starsieve.operators.metrics import (
    CONFUSION_COUNT_COLUMNS,
    RATE_EXPRESSIONS,
    is_above_half,
    classification_metrics,
)
from starsieve.operators.splits import stratified_folds
from starsieve.operators.unifying import union_all
from starsieve.session import map_concurrently
from starsieve.sources.folders import resolve_output_folder
from starsieve.sources.tables import SIGNAL_ID, read_signals


def _score_held_out(
    signals_df: DataFrame, held_out: Column, learner: Learner
) -> DataFrame:
    """Score the held-out rows, fitting the imputation medians and the model on the remaining rows."""
    split_df = signals_df.withColumn(
        "split", F.when(held_out, "test").otherwise("train")
    )
    experiment = Experiment.on_split(split_df, SIGNAL_ID, FEATURES)
    return (
        learner.fit(experiment.train)
        .score(experiment.test_rows, PROBABILITY_COL)
        .select(SIGNAL_ID, LABEL_COL, PROBABILITY_COL)
    )


@job
def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    model: str = "random_forest",
    folds: int = 5,
    full_size: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return each metric's mean and standard deviation."""
    learner = base_learners(full_size)[model]
    signals_df = stratified_folds(
        read_signals(spark, data_dir), SIGNAL_ID, LABEL_COL, folds, seed
    )
    fold_ids = range(1, folds + 1)

    def score_fold(fold: int) -> DataFrame:
        return _score_held_out(signals_df, F.col("fold") == fold, learner).withColumn(
            "fold", F.lit(fold)
        )

    scored_df = union_all(map_concurrently(spark, score_fold, fold_ids))
    metrics_by_fold = {
        row.fold: row
        for row in classification_metrics(
            scored_df, ["fold"], is_above_half()
        ).collect()
    }
    scored_row_count = sum(
        row[count_col]
        for row in metrics_by_fold.values()
        for count_col in CONFUSION_COUNT_COLUMNS
    )
    summary_rows = []
    for metric in (*RATE_EXPRESSIONS, "roc_auc"):
        fold_values = [
            metrics_by_fold[fold][metric] if fold in metrics_by_fold else 0.0
            for fold in fold_ids
        ]
        summary_rows.append(
            (
                metric,
                scored_row_count,
                fold_values,
                fmean(fold_values),
                pstdev(fold_values),
            )
        )
    schema = "metric string, scored_rows bigint, fold_values array<double>, mean_value double, std_value double"
    return local_table(spark, summary_rows, schema)


@job
def cross_mission_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out: str = "toi",
    full_size: bool = False,
) -> DataFrame:
    """Train a random forest on two sources and score the third, to measure how well it generalizes.

    The predictions and their metrics are published as `cross_mission`.
    """
    learner = base_learners(full_size)["random_forest"]
    scored_df = _score_held_out(
        read_signals(spark, data_dir), F.col(SOURCE_COL) == held_out, learner
    )
    scored_df = scored_df.withColumn("prediction", prediction(F.col(PROBABILITY_COL)))
    with resolve_output_folder(spark, out_dir).publishing("cross_mission") as version:
        predictions_df = version.write_table("predictions", scored_df)
        metrics_df = classification_metrics(
            predictions_df.withColumn(SOURCE_COL, F.lit(held_out)),
            [SOURCE_COL],
            is_above_half(),
        )
        version.write_summary("metrics.json", metrics_df)
    return predictions_df
