"""Handle class imbalance with synthetic oversampling or class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.features import FEATURES, LABEL_COL, SEED, SOURCE_COL
from starsieve.functions.numbers import assemble_imputed_vector
from starsieve.jobs import job
from starsieve.operators.neighbours.search import NeighbourSearch
from starsieve.operators.oversampling import (
    NEIGHBOURS,
    border_zones,
    draw_by_imbalance,
    draw_to_parity,
    interpolated,
)
from starsieve.operators.quantiles import exact_medians
from starsieve.operators.splits import count_by_class
from starsieve.session import materialize
from starsieve.sources.folders import resolve_output_folder
from starsieve.sources.tables import SIGNAL_ID, read_signals, read_table

NEIGHBOUR_SEARCH = NeighbourSearch(NEIGHBOURS, len(FEATURES))


def _read_imputed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the signals as median-imputed, unscaled feature vectors, with the source as the `group` key."""
    signals = read_signals(spark, data_dir)
    vector = assemble_imputed_vector(signals, exact_medians(signals, FEATURES)).alias(
        "vector"
    )
    return materialize(
        signals.select(
            F.col(SIGNAL_ID).alias("id"),
            F.col(SOURCE_COL).alias("group"),
            LABEL_COL,
            vector,
        )
    )


@job
def smote_oversample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate SMOTE rows that balance the classes by interpolating between minority-class neighbours."""
    return draw_to_parity(
        _read_imputed_signals(spark, data_dir), NEIGHBOUR_SEARCH, seed
    ).select(
        "synthetic_no",
        LABEL_COL,
        "base_id",
        "neighbour_id",
        "gap",
        interpolated().alias("features"),
    )


@job
def borderline_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each confirmed planet as safe, borderline or noise based on its nearest neighbours' labels."""
    return border_zones(
        _read_imputed_signals(spark, data_dir), NEIGHBOUR_SEARCH
    ).selectExpr(
        f"id AS {SIGNAL_ID}", f"group AS {SOURCE_COL}", "negative_neighbours", "zone"
    )


@job
def balance_by_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Oversample planets in each source according to that source's class imbalance.

    Real and synthetic rows are published together as `balanced_signals`; only synthetic rows are returned.
    """
    signals = _read_imputed_signals(spark, data_dir)
    synthetic = draw_by_imbalance(signals, NEIGHBOUR_SEARCH, seed).select(
        F.col("group").alias(SOURCE_COL),
        "synthetic_no",
        "strategy",
        "base_id",
        "neighbour_id",
        "gap",
        interpolated().alias("features"),
    )
    real = signals.selectExpr(
        f"id AS {SIGNAL_ID}",
        f"group AS {SOURCE_COL}",
        LABEL_COL,
        "vector AS features",
        "'real' AS origin",
    )
    labelled_synthetic = synthetic.selectExpr(
        "*", f"1 AS {LABEL_COL}", "'synthetic' AS origin"
    )
    with resolve_output_folder(spark, out_dir).publishing(
        "balanced_signals"
    ) as version:
        balanced = version.write_table(
            "signals",
            real.unionByName(labelled_synthetic, allowMissingColumns=True),
            ["origin"],
        )
    return balanced.where("origin = 'synthetic'").select(synthetic.columns)


@job
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training signals so that both classes have equal total weight."""
    labels = read_table(spark, data_dir, "training_signals").select(
        SIGNAL_ID, LABEL_COL
    )
    class_counts = count_by_class(labels, LABEL_COL)
    class_size = (
        F.when(F.col(LABEL_COL) == 1, class_counts.get(1))
        .otherwise(class_counts.get(0))
        .cast("double")
    )
    return labels.withColumns(
        {
            "class_weight": sum(class_counts.values())
            / (len(class_counts) * class_size),
            "positive_weight": F.lit(
                class_counts[0] / class_counts[1] if len(class_counts) == 2 else None
            ).cast("double"),
        }
    )
