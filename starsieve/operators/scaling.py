"""Missing-value imputation with fitted constants, and min-max scaling.

MLlib's equivalents are not used: `Imputer` computes approximate medians, and `MinMaxScaler`
maps a constant column to 0.5 and operates on vectors rather than named columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numbers import double_sql, finite_double_sql, quoted
from starsieve.operators.melting import melt_finite_values

Ranges = Mapping[str, Sequence[float]]


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def fill_non_finite(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null, NaN and infinite values in the given columns, casting them to double."""
    schema = df.schema
    return _replace_columns(
        df,
        {
            name: finite_double_sql(schema[name], value)
            for name, value in fill_values.items()
        },
    )


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum finite value of each column, or (0, 0) if it has none."""
    min_max = (
        melt_finite_values(df, columns)
        .groupBy("column_no")
        .agg(F.min("value"), F.max("value"))
    )
    ranges = {col_idx: (low, high) for col_idx, low, high in min_max.collect()}
    return {
        name: ranges.get(col_idx, (0.0, 0.0)) for col_idx, name in enumerate(columns)
    }


def scaled_sql(expression: str, low: float, high: float) -> str:
    """Build SQL that scales a fitted range to [0, 1], dividing by 1 if its width is zero. New values are not clipped."""
    return f"({expression} - {double_sql(low)}) / {double_sql(high - low or 1)}"


def scale(df: DataFrame, ranges: Ranges) -> DataFrame:
    return _replace_columns(
        df, {name: scaled_sql(quoted(name), *bounds) for name, bounds in ranges.items()}
    )
