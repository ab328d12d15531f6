"""Distribution statistics, confidence levels and calibration for logged probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.features import LABEL_COL, PROBABILITY_COL
from starsieve.functions.confidence import confidence_level, prediction, tier
from starsieve.jobs import job
from starsieve.operators.cumulative import with_running_totals
from starsieve.operators.describing import (
    QUARTILES,
    compute_histograms,
    is_within_iqr_fences,
    with_quartiles,
)
from starsieve.operators.isotonic import fit_isotonic_rates
from starsieve.session import materialize
from starsieve.sources.score_log import (
    MODEL_NAME,
    SCORE_ID,
    deduplicate_scores,
    get_latest_scores,
    read_score_log,
)

# Quartiles are interpolated, so rounding error can make a score exactly on an IQR fence look like an outlier.
FENCE_TOLERANCE = 1e-12


@job
def confidence_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, confidence, uncertainty and tier for each logged score."""
    probability = F.col(PROBABILITY_COL)
    confidence = F.greatest(probability, 1 - probability)
    return deduplicate_scores(read_score_log(spark, data_dir)).select(
        SCORE_ID,
        prediction(probability).alias("prediction"),
        confidence.alias("confidence_score"),
        (1 - confidence).alias("uncertainty_score"),
        confidence_level(confidence).alias("class_confidence"),
        confidence_level(probability).alias("planet_confidence"),
        tier(probability).alias("tier"),
    )


@job
def confidence_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's scores in five buckets, from high-confidence planet to high-confidence non-planet."""
    p = F.col(PROBABILITY_COL)
    buckets = {
        "high_planet": p > 0.8,
        "medium_planet": (p > 0.6) & (p <= 0.8),
        "uncertain": p.between(0.4, 0.6),
        "medium_non_planet": (p >= 0.2) & (p < 0.4),
        "high_non_planet": p < 0.2,
        "low_confidence": (p > 0.4) & (p < 0.6),
    }
    return (
        deduplicate_scores(read_score_log(spark, data_dir), MODEL_NAME)
        .groupBy(MODEL_NAME)
        .agg(
            F.count("*").alias("total_scores"),
            F.avg(p).alias("mean_probability"),
            *(F.count_if(condition).alias(name) for name, condition in buckets.items()),
        )
    )


@job
def score_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact empirical CDF of each model's probabilities."""
    counts = (
        deduplicate_scores(read_score_log(spark, data_dir), MODEL_NAME)
        .groupBy(MODEL_NAME, PROBABILITY_COL)
        .count()
    )
    return with_running_totals(
        counts, [MODEL_NAME], [PROBABILITY_COL], ["count"]
    ).selectExpr(
        MODEL_NAME,
        PROBABILITY_COL,
        "count AS score_count",
        "running_count AS cumulative_count",
        "running_count / total_count AS cumulative_share",
    )


@job
def score_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Count each model's probabilities in equal-width bins between its minimum and maximum."""
    scores = deduplicate_scores(read_score_log(spark, data_dir), MODEL_NAME)
    return compute_histograms(
        scores.withColumnRenamed(PROBABILITY_COL, "value"), MODEL_NAME, bins
    )


@job
def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the probabilities per model and predicted class."""
    group_cols = [MODEL_NAME, "prediction"]
    scores = deduplicate_scores(read_score_log(spark, data_dir), MODEL_NAME).select(
        MODEL_NAME,
        prediction(F.col(PROBABILITY_COL)).alias("prediction"),
        F.col(PROBABILITY_COL).alias("value"),
    )
    inlier = F.when(is_within_iqr_fences(FENCE_TOLERANCE), F.col("value"))
    return (
        with_quartiles(materialize(scores), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("score_count"),
            *(F.first(name).alias(name) for name in QUARTILES),
            F.min(F.least(inlier, "q25")).alias("lower_whisker"),
            F.max(F.greatest(inlier, "q75")).alias("upper_whisker"),
            F.count_if(inlier.isNull()).alias("outliers"),
        )
    )


@job
def review_queue(
    spark: SparkSession, data_dir: str, low: float = 0.45, high: float = 0.55
) -> DataFrame:
    """List the objects whose latest score is borderline and needs expert review."""
    is_borderline = (F.col(PROBABILITY_COL) > low) & (F.col(PROBABILITY_COL) < high)
    latest_scores = get_latest_scores(read_score_log(spark, data_dir))
    return latest_scores.where(is_borderline).select(
        "object_id", MODEL_NAME, SCORE_ID, PROBABILITY_COL, "scored_at"
    )


@job
def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to observed planet rates with isotonic regression.

    Training rows are excluded because models are overconfident on them.
    """
    holdout_scores = read_score_log(spark, data_dir, labelled=True).where(
        "eval_set != 'train'"
    )
    calibration_points = (
        deduplicate_scores(holdout_scores, MODEL_NAME, LABEL_COL)
        .groupBy(MODEL_NAME, F.col(PROBABILITY_COL).alias("x"))
        .agg(F.sum(LABEL_COL).alias("hits"), F.count("*").alias("rows"))
    )
    return fit_isotonic_rates(calibration_points, MODEL_NAME).selectExpr(
        MODEL_NAME,
        f"x AS {PROBABILITY_COL}",
        "rows AS score_count",
        "fitted AS calibrated_probability",
    )
