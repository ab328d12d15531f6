"""Read the model score log, filter out failed calls and deduplicate scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsieve.domain.features import LABEL_COL, PROBABILITY_COL
from starsieve.sources.tables import read_table

SCORE_ID = "score_id"
MODEL_NAME = "model_name"


def valid_scores(log_df: DataFrame, labelled: bool = False) -> DataFrame:
    """Return rows with a probability in [0, 1] and, if `labelled` is set, a binary ground-truth label."""
    valid_df = log_df.where(F.col(PROBABILITY_COL).between(0, 1))
    return valid_df.where(F.col(LABEL_COL).isin(0, 1)) if labelled else valid_df


def read_score_log(
    spark: SparkSession, data_dir: str, labelled: bool = False
) -> DataFrame:
    return valid_scores(read_table(spark, data_dir, "prediction_log"), labelled)


def deduplicate_scores(scores_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of score id, probability and `columns`. Rows sharing an id are assumed identical."""
    return scores_df.select(SCORE_ID, PROBABILITY_COL, *columns).distinct()


def get_latest_scores(scores_df: DataFrame) -> DataFrame:
    """Return the latest score for each object and model.

    Each task keeps only its latest row per key before the shuffle, so a hot key sends at most
    one row per task to its reducer. No separate deduplication step is needed.
    """
    latest_first_window = Window.partitionBy("object_id", MODEL_NAME).orderBy(
        F.desc("scored_at"), F.desc(SCORE_ID)
    )
    return (
        scores_df.withColumn("age", F.row_number().over(latest_first_window))
        .where("age = 1")
        .drop("age")
    )
