"""Impute missing values in the training signals and apply the fitted imputers to new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.features import FEATURES
from starsieve.functions.numbers import double_sql
from starsieve.jobs import job
from starsieve.operators.bounded import for_sketching, local_table
from starsieve.operators.imputation import FamilyImputer, NeighbourImputer
from starsieve.operators.melting import melt_with_nulls
from starsieve.operators.preprocessing import Preprocessor
from starsieve.operators.quantiles import SKETCH_ACCURACY
from starsieve.operators.scaling import fill_non_finite, fit_ranges
from starsieve.session import run_concurrently
from starsieve.sources.folders import resolve_output_folder
from starsieve.sources.tables import (
    REQUEST_ID,
    SIGNAL_ID,
    deduplicate_requests,
    read_signals,
    read_uploads,
)


@job
def impute_by_family(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute planetary measures with KNN (k=5), error columns with 0 and all other features with medians.

    The fitted state is published as `family_imputer`.
    """
    signals = read_signals(spark, data_dir).select(SIGNAL_ID, *FEATURES)
    imputer = FamilyImputer.fit(signals, SIGNAL_ID, FEATURES)
    with resolve_output_folder(spark, out_dir).publishing("family_imputer") as version:
        imputed, _ = run_concurrently(
            spark,
            lambda: imputer.fill_own(signals, SIGNAL_ID),
            lambda: imputer.save(version),
        )
    return imputed


@job
def impute_neighbours_approx(
    spark: SparkSession, data_dir: str, max_cells: int = 6, slack: float = 1.5
) -> DataFrame:
    """Impute planetary measures from approximate nearest neighbours and list the donors for each value.

    Each missing value is a query, and queries are joined to donors in one pass instead of two. A query
    probes at most `max_cells` cells per tree and, within them, prunes candidates that cannot be
    `slack` times closer. The search continues only for queries with fewer than five donors. For at
    least 90% of queries, the farthest donor is at most twice as far as in the exact search.
    """
    signals = read_signals(spark, data_dir)
    imputer = NeighbourImputer.fit(signals, SIGNAL_ID, FEATURES)
    queries = imputer.gaps(imputer.donors)
    means_sql = ", ".join(
        f"'{name}', {double_sql(mean)}" for name, mean in imputer.means.items()
    )
    return queries.join(
        imputer.donations(queries, max_cells=max_cells, slack=slack),
        ["group", "id"],
        "left",
    ).selectExpr(
        f"id AS {SIGNAL_ID}",
        "group AS feature_name",
        "coalesce(array_size(donor_ids), 0) AS donor_count",
        "coalesce(donor_ids, array()) AS donor_ids",
        f"coalesce(value, map({means_sql})[group]) AS filled_value",
    )


@job
def impute_median_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values with single-pass approximate medians (at most 0.01% rank error).

    The imputed table and the fill values are published as `median_filled`.
    """
    signals = read_signals(spark, data_dir)
    stats_df = (
        melt_with_nulls(for_sketching(signals), FEATURES)
        .groupBy("column_no")
        .agg(
            F.count("value"),
            F.count_if(F.col("value").isNull()),
            F.coalesce(F.percentile_approx("value", 0.5, SKETCH_ACCURACY), F.lit(0.0)),
        )
    )
    stats_by_index = {index: stats for index, *stats in stats_df.collect()}
    rows = [
        (name, *stats_by_index.get(index, (0, 0, 0.0)))
        for index, name in enumerate(FEATURES)
    ]
    fill_values = {name: fill_value for name, _, _, fill_value in rows}
    with resolve_output_folder(spark, out_dir).publishing("median_filled") as version:
        version.write_table("signals", fill_non_finite(signals, fill_values))
        version.write_json("fill_values.json", fill_values)
    return local_table(
        spark,
        rows,
        "feature_name string, present_rows bigint, filled_rows bigint, fill_value double",
    )


@job
def transform_new_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit imputers and scaler on the training signals, save and reload them, and apply them to the uploads.

    The fitted state is published as `preprocessor`. Scaled values are not clipped to [0, 1].
    """
    signals = read_signals(spark, data_dir)
    imputer = FamilyImputer.fit(signals, SIGNAL_ID, FEATURES)
    # KNN-imputed values are donor means and stay within the observed range, so skip the neighbour search here.
    ranges = fit_ranges(fill_non_finite(signals, imputer.constants), FEATURES)
    output_folder = resolve_output_folder(spark, out_dir)
    with output_folder.publishing("preprocessor") as version:
        Preprocessor(imputer, ranges).save(version)
    return Preprocessor.load(version).transform(
        deduplicate_requests(read_uploads(spark, data_dir)), REQUEST_ID
    )
