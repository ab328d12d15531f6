"""Feature completeness, correlations and drift detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsieve.domain.catalogs import KOI
from starsieve.domain.features import FEATURES, MEASURES, SOURCE_COL, feature_columns
from starsieve.functions.numbers import as_double_sql, percentage
from starsieve.jobs import job
from starsieve.operators.bounded import materialize_summary, local_table
from starsieve.operators.correlation import compute_correlations
from starsieve.operators.describing import describe_numbers
from starsieve.operators.melting import (
    melt_finite_values,
    melt_with_nulls,
    lookup_column_name,
)
from starsieve.sources.datasets import read_dataset
from starsieve.sources.folders import resolve_output_folder
from starsieve.sources.tables import deduplicate_requests, read_signals, read_uploads

KOI_MEASURES = tuple(
    name for feature, name in feature_columns("koi").items() if feature in MEASURES
)
MAX_MISSING_PCT = 80
# A feature has drifted if its mean shifts by more than this many training standard deviations.
DRIFT_LIMIT = 0.1


def _read_complete_cases(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str]
) -> DataFrame:
    dataset = read_dataset(spark, data_dir, table)
    finite_conditions = (
        f"abs({as_double_sql(dataset.schema[name])}) < double('inf')"
        for name in columns
    )
    return dataset.where(" AND ".join(finite_conditions))


@job
def complete_case_summary(
    spark: SparkSession,
    data_dir: str,
    table: str = KOI.table,
    columns: Sequence[str] = KOI_MEASURES,
) -> DataFrame:
    """Compute summary statistics for the selected numeric columns over rows where all of them are finite."""
    summary = describe_numbers(
        _read_complete_cases(spark, data_dir, table, columns), columns
    )
    return summary.select(
        "column_name",
        "row_count",
        "mean",
        "std",
        "min_value",
        "q25",
        "median",
        "q75",
        "max_value",
    )


@job
def top_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = KOI.table,
    columns: Sequence[str] = KOI_MEASURES,
    top: int = 10,
) -> DataFrame:
    """Find the most strongly correlated pairs of the selected columns, using complete cases only.

    All pairs are published as `correlation_matrix`.
    """
    with resolve_output_folder(spark, out_dir).publishing(
        "correlation_matrix"
    ) as version:
        pairs = version.write_table(
            "pairs",
            compute_correlations(
                _read_complete_cases(spark, data_dir, table, columns), columns
            ),
        )
    sort_keys = [F.abs("correlation").desc(), "column_a", "column_b"]
    top_pairs = pairs.where("correlation IS NOT NULL").orderBy(*sort_keys).limit(top)
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return top_pairs.select(rank.alias("place"), "column_a", "column_b", "correlation")


@job
def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all 51 training features using pairwise-complete observations."""
    pairs = compute_correlations(read_signals(spark, data_dir), FEATURES)
    return pairs.withColumnsRenamed({"column_a": "feature_a", "column_b": "feature_b"})


@job
def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature completeness per source and flag features that are mostly missing or constant."""
    source_stats = (
        melt_with_nulls(read_signals(spark, data_dir), FEATURES, [SOURCE_COL])
        .groupBy(SOURCE_COL, "column_no")
        .agg(
            F.count("*").alias("rows"),
            F.count("value").alias("present_rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    feature_window = Window.partitionBy("column_no")
    row_count = F.sum("rows").over(feature_window)
    non_null_count = F.sum("present_rows").over(feature_window)
    feature_status = (
        F.when(
            (row_count - non_null_count) * 100 > row_count * MAX_MISSING_PCT,
            "high_missing",
        )
        .when(
            F.min("low").over(feature_window) == F.max("high").over(feature_window),
            "constant",
        )
        .otherwise("keep")
    )
    available_count = F.count_if(F.col("present_rows") > 0).over(
        Window.partitionBy(SOURCE_COL)
    )
    return source_stats.select(
        SOURCE_COL,
        lookup_column_name("column_no", FEATURES).alias("feature_name"),
        "present_rows",
        percentage(F.col("present_rows"), F.col("rows")).alias("present_pct"),
        available_count.cast("int").alias("available_features"),
        feature_status.alias("verdict"),
    )


@job
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features whose mean has drifted between the training data and the uploaded rows.

    Also counts the uploaded values that would fall outside [0, 1] after min-max scaling.
    """
    uploads = deduplicate_requests(read_uploads(spark, data_dir))
    common_features = [name for name in FEATURES if name in uploads.columns]
    train_stats = materialize_summary(
        melt_finite_values(read_signals(spark, data_dir), common_features)
        .groupBy("column_no")
        .agg(
            F.avg("value").alias("train_mean"),
            F.stddev_samp("value").alias("train_std"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        ),
        "features",
    )
    upload_stats = (
        melt_finite_values(uploads, common_features)
        .join(F.broadcast(train_stats), "column_no", "left")
        .groupBy("column_no")
        .agg(
            F.avg("value").alias("upload_mean"),
            F.expr("count_if(value < low OR value > high) AS outside_range"),
        )
    )
    shift = F.try_divide(F.abs(F.col("upload_mean") - F.col("train_mean")), "train_std")
    return (
        local_table(
            spark, enumerate(common_features), "column_no int, feature_name string"
        )
        .join(train_stats, "column_no", "left")
        .join(upload_stats, "column_no", "left")
        .select(
            "feature_name",
            "train_mean",
            "train_std",
            "upload_mean",
            shift.alias("shift"),
            F.coalesce(shift > DRIFT_LIMIT, F.lit(False)).alias("drift_alert"),
            F.coalesce("outside_range", F.lit(0)).alias("outside_range"),
        )
    )
