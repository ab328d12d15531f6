"""Features derived from the training signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain.features import MEASURES
from starsieve.functions.derived import PHYSICS, SIGNAL_QUALITY, Formulas, add_features
from starsieve.functions.numbers import assemble_imputed_vector
from starsieve.jobs import job
from starsieve.operators.polynomial import Polynomial
from starsieve.operators.quality import count_missing
from starsieve.operators.quantiles import exact_medians
from starsieve.sources.folders import resolve_output_folder
from starsieve.sources.tables import SIGNAL_ID, read_signals, read_repartitioned


def _compute_derived_features(
    spark: SparkSession, data_dir: str, formulas: Formulas
) -> DataFrame:
    features_df = add_features(
        read_repartitioned(spark, data_dir, "training_signals"), formulas
    )
    return features_df.select(
        SIGNAL_ID, *(name for name in formulas if name in features_df.columns)
    )


@job
def physics_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the 14 physics features used in training and scoring, where their inputs are available.

    Each feature's non-null percentage is published as `physics_coverage`.
    """
    features_df = _compute_derived_features(spark, data_dir, PHYSICS)
    null_stats = count_missing(features_df.drop(SIGNAL_ID))
    coverage = {
        name: null_stats.pct(null_stats.rows - null_count)
        for name, null_count in null_stats.missing.items()
    }
    with resolve_output_folder(spark, out_dir).publishing(
        "physics_coverage"
    ) as version:
        version.write_json("non_null_pct.json", coverage)
    return features_df


@job
def signal_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for transit shape, measurement quality and data completeness."""
    return _compute_derived_features(spark, data_dir, SIGNAL_QUALITY)


@job
def polynomial_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    degree: int = 2,
    interactions_only: bool = False,
) -> DataFrame:
    """Expand the 19 median-imputed measures into one array of polynomial terms per signal.

    The term names are published as `polynomial_terms`.
    """
    measures = read_signals(spark, data_dir).select(SIGNAL_ID, *MEASURES)
    polynomial = Polynomial(MEASURES, degree, interactions_only)
    medians = exact_medians(measures, MEASURES)
    with resolve_output_folder(spark, out_dir).publishing(
        "polynomial_terms"
    ) as version:
        version.write_json(
            "terms.json", {"terms": polynomial.names, "medians": medians}
        )
    return measures.select(
        SIGNAL_ID,
        polynomial.terms(assemble_imputed_vector(measures, medians)).alias("terms"),
    )
