"""Compare and ensemble the logged models using their latest score per object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.features import LABEL_COL, PROBABILITY_COL
from starsieve.functions.confidence import prediction
from starsieve.jobs import job
from starsieve.models.logistic import fit_logistic
from starsieve.operators.bounded import local_table
from starsieve.operators.splits import count_by_class
from starsieve.plans.evaluation.ranking import ENSEMBLE_SIZE, rank_by_test_auc
from starsieve.session import materialize
from starsieve.sources.score_log import (
    MODEL_NAME,
    get_latest_scores,
    read_score_log,
    valid_scores,
)

# Round the mean probability before thresholding so floating-point error does not decide a tied vote.
VOTE_DECIMALS = 12


def _select_ensemble_members(score_log: DataFrame) -> list[str]:
    """Return the names of the models with the highest test ROC-AUC, best first."""
    ranking = rank_by_test_auc(
        valid_scores(score_log, labelled=True).where("eval_set = 'test'")
    )
    return [row[MODEL_NAME] for row in ranking.orderBy("auc_rank").take(ENSEMBLE_SIZE)]


def _get_model_value(model: str, value: Column) -> Column:
    return F.max(F.when(F.col(MODEL_NAME) == model, value))


def _pivot_model_scores(score_log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot the latest scores into one `probabilities` array per object.

    Only objects scored by all `models` are kept. The label comes from the first model.
    """
    return (
        get_latest_scores(score_log.where(F.col(MODEL_NAME).isin(*models)))
        .groupBy("object_id")
        .agg(
            F.array(
                *(_get_model_value(model, F.col(PROBABILITY_COL)) for model in models)
            ).alias("probabilities"),
            _get_model_value(models[0], F.col(LABEL_COL)).alias(LABEL_COL),
            F.count("*").alias("models"),
        )
        .where(F.col("models") == len(models))
    )


@job
def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four best models by averaging their latest probabilities per object."""
    score_log = read_score_log(spark, data_dir)
    members = _select_ensemble_members(score_log)
    if not members:
        return local_table(
            spark, [], f"object_id bigint, {PROBABILITY_COL} double, prediction int"
        )
    mean = sum(F.col("probabilities")[i] for i in range(len(members))) / len(members)
    return _pivot_model_scores(score_log, members).select(
        "object_id",
        mean.alias(PROBABILITY_COL),
        prediction(F.round(mean, VOTE_DECIMALS)).alias("prediction"),
    )


@job
def fit_meta_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression meta-model on the held-out scores of the four best models."""
    score_log = read_score_log(spark, data_dir, labelled=True)
    terms = []
    if members := _select_ensemble_members(score_log):
        examples = materialize(
            _pivot_model_scores(score_log.where("eval_set != 'train'"), members)
        )
        class_counts = count_by_class(examples, LABEL_COL)
        if len(class_counts) == 2:
            row_count = sum(class_counts.values())
            meta_model = fit_logistic(examples, "probabilities", row_count)
            terms = [
                (*term, row_count)
                for term in zip(
                    ["intercept", *members], [meta_model.intercept, *meta_model.weights]
                )
            ]
    return local_table(spark, terms, "term string, coefficient double, examples bigint")


@job
def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's kappa for each pair of models.

    Objects are pre-aggregated by prediction pattern, so model pairs are expanded per pattern, not per object.
    """
    model_prediction = F.struct(
        F.col(MODEL_NAME).alias("model"),
        prediction(F.col(PROBABILITY_COL)).alias("planet"),
    )
    pattern_counts = (
        get_latest_scores(read_score_log(spark, data_dir))
        .groupBy("object_id")
        .agg(F.sort_array(F.collect_list(model_prediction)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("objects"))
    )
    pair_stats = (
        pattern_counts.select("*", F.posexplode("verdicts").alias("place", "a"))
        .select(
            "objects",
            "a",
            F.explode(
                F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
            ).alias("b"),
        )
        .groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
        .agg(
            F.sum("objects").alias("shared_objects"),
            F.expr(
                "sum(if(a.planet = b.planet, objects, 0)) / sum(objects) AS agreement"
            ),
            F.expr("sum(a.planet * objects) / sum(objects) AS planets_a"),
            F.expr("sum(b.planet * objects) / sum(objects) AS planets_b"),
        )
    )
    expected_agreement = F.expr(
        "planets_a * planets_b + (1 - planets_a) * (1 - planets_b)"
    )
    kappa = F.try_divide(
        F.col("agreement") - expected_agreement, 1 - expected_agreement
    )
    return pair_stats.withColumn("kappa", kappa).drop("planets_a", "planets_b")
