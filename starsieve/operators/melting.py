"""Unpivot wide tables to long format, with one row per cell.

Grouping by `column_no` profiles any number of columns with one small aggregation. A separate
aggregate per column would make the generated code grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numbers import array_from_sql, as_double_sql, finite_or_null


def melt(
    df: DataFrame, exprs: Iterable[str], data_type: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the SQL expressions `exprs` into a 0-based `column_no` and a `value`, retaining `keep_cols`."""
    return df.select(
        *keep_cols,
        F.posexplode(array_from_sql(exprs).cast(f"array<{data_type}>")).alias(
            "column_no", "value"
        ),
    )


def _melt_doubles(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    return melt(
        df, (as_double_sql(df.schema[name]) for name in columns), "double", keep_cols
    )


def melt_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` as doubles, keeping only finite values."""
    return _melt_doubles(df, columns, ()).where("abs(value) < double('inf')")


def melt_with_nulls(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as doubles, replacing non-finite values with null."""
    return _melt_doubles(df, columns, keep_cols).withColumn(
        "value", finite_or_null(F.col("value"))
    )


def lookup_column_name(index_col: str, names: Sequence[str]) -> Column:
    """Map the 0-based column index in `index_col` to its name in `names`."""
    return F.lit(list(names)).cast("array<string>")[F.col(index_col)]


def with_column_names(
    melted: DataFrame, names: Sequence[str], output: str = "column_name"
) -> DataFrame:
    """Replace `column_no` with the column name. Apply this after aggregation or as the final step."""
    return melted.withColumn(
        "column_no", lookup_column_name("column_no", names)
    ).withColumnRenamed("column_no", output)
