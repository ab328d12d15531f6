"""Column profiling. The number of table scans is independent of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starsieve.functions.markup import WHITESPACE_PATTERN
from starsieve.functions.numbers import (
    is_numeric,
    is_text,
    is_time,
    nan_to_null_sql,
    quoted,
)
from starsieve.operators.bounded import for_sketching, materialize_summary, local_table
from starsieve.operators.melting import melt, melt_finite_values, with_column_names
from starsieve.operators.quality import (
    count_missing,
    count_distinct_values,
    value_counts,
)
from starsieve.operators.quantiles import group_quantiles
from starsieve.session import run_concurrently

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
IQR_MULTIPLIER = 1.5
# 2**14 HyperLogLog registers give a 0.8% average distinct-count error; the quartiles have a 0.1% rank error.
DISTINCT_SKETCH_BITS = 14
QUARTILE_SKETCH_ACCURACY = 1_000


def with_quartiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each group's exact quartiles onto its rows."""
    quartiles = group_quantiles(df, keys, list(QUARTILES.values()))
    fields = [df.schema[key] for key in keys] + [
        StructField(name, DoubleType()) for name in QUARTILES
    ]
    rows = [(*group, *values) for group, values in quartiles.items()]
    return df.join(
        F.broadcast(local_table(df.sparkSession, rows, StructType(fields))), list(keys)
    )


def is_within_iqr_fences(tolerance: float = 0.0) -> Column:
    """Check whether `value` is in [`q25` - 1.5 * IQR, `q75` + 1.5 * IQR], widened by `tolerance`."""
    margin = IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
    return F.col("value").between(
        F.col("q25") - margin - tolerance, F.col("q75") + margin + tolerance
    )


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments, exact quartiles and outlier counts over finite values, omitting columns that have none."""
    value, count = F.col("value"), F.count("*")
    # Centre on the median to preserve precision when the values are large and close together.
    centred = value - F.col("median")
    n = count.cast("double")
    is_constant = F.min(value) == F.max(value)
    skewness = F.skewness(centred) * F.sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * F.kurtosis(centred) + 6) * (n - 1) / ((n - 2) * (n - 3))
    can_have_outliers = (count > 4) & (F.col("q75") > F.col("q25"))
    return (
        with_quartiles(melt_finite_values(df, columns), ["column_no"])
        .groupBy("column_no", *QUARTILES)
        .agg(
            count.alias("row_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.col("median") + F.avg(centred)).alias("mean"),
            F.stddev_samp(centred).alias("std"),
            F.when(count < 3, None)
            .when(is_constant, 0.0)
            .otherwise(skewness)
            .alias("skewness"),
            F.when(count < 4, None)
            .when(is_constant, 0.0)
            .otherwise(kurtosis)
            .alias("kurtosis"),
            F.count_if(value == 0).alias("zeros_count"),
            F.count_if(value < 0).alias("negative_count"),
            F.when(can_have_outliers, F.count_if(~is_within_iqr_fences()))
            .otherwise(0)
            .alias("outliers_iqr"),
        )
        .transform(with_column_names, columns)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return missing and exact distinct counts per column, plus `describe_numbers` statistics for numeric ones."""
    numeric_cols = [field.name for field in df.schema if is_numeric(field)]
    null_counts, stats_df = run_concurrently(
        df.sparkSession,
        lambda: count_missing(df),
        lambda: describe_numbers(df, numeric_cols),
    )
    counts_df = local_table(
        df.sparkSession,
        [
            (
                name,
                name in numeric_cols,
                null_counts.rows - nulls,
                nulls,
                null_counts.pct(nulls),
            )
            for name, nulls in null_counts.missing.items()
        ],
        "column_name string, is_numeric boolean, non_null_count bigint, null_count bigint, missing_pct double",
    )
    stat_names = "min_value max_value mean std q25 median q75 skewness kurtosis zeros_count negative_count outliers_iqr"
    return (
        counts_df.join(count_distinct_values(df, df.columns), "column_name", "left")
        .fillna({"unique_count": 0})
        .join(
            stats_df.select("column_name", *stat_names.split()), "column_name", "left"
        )
    )


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate cardinality and quartiles, shuffling only sketches."""
    hash_exprs = (
        f"if({nan_to_null_sql(field)} IS NULL, NULL, xxhash64({quoted(field.name)}))"
        for field in df.schema
    )
    counts_df = (
        melt(for_sketching(df), hash_exprs, "bigint")
        .where("value IS NOT NULL")
        .groupBy("column_no")
        .agg(
            F.count("*").alias("non_null_count"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("value", DISTINCT_SKETCH_BITS)
            ).alias("unique_estimate"),
        )
        .transform(with_column_names, df.columns)
    )
    numeric_cols = [field.name for field in df.schema if is_numeric(field)]
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), QUARTILE_SKETCH_ACCURACY
    )
    quartiles_df = (
        melt_finite_values(for_sketching(df), numeric_cols)
        .groupBy("column_no")
        .agg(*(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)))
        .transform(with_column_names, numeric_cols)
    )
    return (
        _add_missing_column_rows(counts_df, df.columns)
        .fillna(0)
        .join(quartiles_df, "column_name", "left")
    )


def _add_missing_column_rows(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a row of null statistics for each column in `names` that is missing from `stats_df`."""
    columns_df = local_table(stats_df.sparkSession, zip(names), "column_name string")
    return columns_df.join(stats_df, "column_name", "left")


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if is_text(field)]


def describe_texts(df: DataFrame) -> DataFrame:
    """Compute length statistics, blank counts and the mode per string column, evaluating each distinct value once."""
    names = text_columns(df)
    text = F.col("text_value")
    row_count = F.col("row_count")
    length = F.length(text)
    most_frequent = F.min(F.struct((-row_count).alias("rarity"), text))
    stats_df = (
        value_counts(df, names)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("non_null_count"),
            (F.sum(length * row_count) / F.sum(row_count)).alias("avg_length"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            F.sum(F.when(length == 0, row_count)).alias("empty_strings"),
            F.sum(F.when(text.rlike(rf"\A{WHITESPACE_PATTERN}*+\z"), row_count)).alias(
                "whitespace_only"
            ),
            most_frequent["text_value"].alias("most_frequent"),
            F.max(row_count).alias("most_frequent_count"),
        )
    )
    return _add_missing_column_rows(stats_df, names).fillna(0)


def describe_times(df: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and date range per date or timestamp column."""
    names = [field.name for field in df.schema if is_time(field)]
    stats_df = (
        melt(
            df,
            (f"CAST({quoted(name)} AS timestamp_ntz)" for name in names),
            "timestamp_ntz",
        )
        .groupBy("column_no", F.col("value").alias("instant"))
        .agg(F.count("*").alias("rows"))
        .groupBy("column_no")
        .agg(
            F.expr("sum(rows) FILTER (WHERE instant IS NOT NULL) AS non_null_count"),
            F.expr("sum(rows) FILTER (WHERE instant IS NULL) AS null_count"),
            F.count("instant").alias("unique_count"),
            F.min("instant").alias("min_date"),
            F.max("instant").alias("max_date"),
        )
        .withColumn(
            "date_range_days", F.expr("bigint(extract(DAY FROM max_date - min_date))")
        )
        .transform(with_column_names, names)
    )
    return _add_missing_column_rows(stats_df, names).fillna(
        0, ["non_null_count", "null_count", "unique_count"]
    )


def compute_histograms(df: DataFrame, series_col: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram of the finite `value` over each series' range, including empty bins.

    The last bin includes its upper edge. A constant series uses the range [value - 0.5, value + 0.5].
    """
    low, high = F.min("value"), F.max("value")
    padding = F.when(low == high, 0.5).otherwise(0.0)
    bounds_df = materialize_summary(
        df.groupBy(series_col).agg(
            (low - padding).alias("low"), (high + padding).alias("high")
        ),
        "series",
    )
    range_width = F.col("high") - F.col("low")
    bin_index = F.floor(F.try_divide(F.col("value") - F.col("low"), range_width) * bins)
    counts_df = (
        df.join(F.broadcast(bounds_df), series_col)
        .groupBy(
            series_col, F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin_no")
        )
        .agg(F.count("*").alias("row_count"))
    )
    all_bins_df = bounds_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins_df.join(counts_df, [series_col, "bin_no"], "left").select(
        series_col,
        "bin_no",
        (F.col("low") + range_width * F.col("bin_no") / bins).alias("lower_edge"),
        (F.col("low") + range_width * (F.col("bin_no") + 1) / bins).alias("upper_edge"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    )
