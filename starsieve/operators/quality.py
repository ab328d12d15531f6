"""Table-level data quality: missing values, duplicate rows and distinct values, for all columns in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.numbers import is_floating, nan_to_null_sql, quoted
from starsieve.operators.melting import melt, with_column_names


@dataclass(frozen=True)
class MissingCounts:
    """A table's row count and the number of null or NaN values per column."""

    rows: int
    missing: dict[str, int]

    @property
    def missing_cells(self) -> int:
        return sum(self.missing.values())

    @property
    def completeness_pct(self) -> float | None:
        total_cells = self.rows * len(self.missing)
        return 100 * (1 - self.missing_cells / total_cells) if total_cells else None

    def pct(self, row_count: int) -> float | None:
        return 100 * row_count / self.rows if self.rows else None

    def above(self, threshold_pct: int) -> list[str]:
        """Return the columns that are missing in more than `threshold_pct` percent of the rows."""
        return [
            name
            for name, missing_count in self.missing.items()
            if missing_count * 100 > self.rows * threshold_pct
        ]


def count_missing(df: DataFrame) -> MissingCounts:
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({nan_to_null_sql(field)})" for field in df.schema)
    ).first()
    return MissingCounts(
        row_count,
        {name: row_count - count for name, count in zip(df.columns, non_null_counts)},
    )


def count_distinct_rows(df: DataFrame) -> int:
    """Count distinct rows exactly, treating NaN as null. Rows are deduplicated map-side before the shuffle."""
    return (
        df.selectExpr(
            *(
                f"{nan_to_null_sql(field)} AS {quoted(field.name)}"
                for field in df.schema
            )
        )
        .distinct()
        .count()
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact `unique_count` per non-empty `column_name`, deduplicating map-side before the shuffle."""
    float_cols = [name for name in columns if is_floating(df.schema[name])]
    other_cols = [name for name in columns if name not in float_cols]
    float_values = melt(df, map(quoted, float_cols), "double").where("NOT isnan(value)")
    string_values = _melt_strings(df, other_cols)

    def count_unique(melted: DataFrame, names: Sequence[str]) -> DataFrame:
        counts = (
            melted.distinct()
            .groupBy("column_no")
            .agg(F.count("value").alias("unique_count"))
        )
        return with_column_names(counts, names)

    return (
        count_unique(float_values, float_cols).unionByName(
            count_unique(string_values, other_cols)
        )
        if float_cols
        else count_unique(string_values, other_cols)
    )


def _melt_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return melt(df, (f"string({quoted(name)})" for name in columns), "string").where(
        "value IS NOT NULL"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `row_count` per `column_name` and non-null `text_value` for the given columns."""
    grouped = _melt_strings(df, columns).groupBy(
        "column_no", F.col("value").alias("text_value")
    )
    return with_column_names(grouped.agg(F.count("*").alias("row_count")), columns)


def most_frequent(counts: DataFrame, keys: Sequence[str], top_n: int) -> DataFrame:
    """Return the `top_n` rows of `value_counts` per key, ranked in `place`. Each task prunes its own rows first."""
    frequency_window = Window.partitionBy(*keys).orderBy(
        F.desc("row_count"), "text_value"
    )
    return counts.withColumn("place", F.row_number().over(frequency_window)).where(
        F.col("place") <= top_n
    )
