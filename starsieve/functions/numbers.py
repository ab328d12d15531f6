"""Helpers for numeric casts, missing values and percentages.

Spark treats NaN as larger than infinity, so every job converts NaN (and usually infinities) to
null before comparing or aggregating. Helpers that are applied to dozens of columns take a column
name and build a SQL string, which needs one JVM call instead of one per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

NUMERIC_TEXT = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def double_sql(value: float) -> str:
    """Return a SQL double literal that round-trips `value` exactly."""
    return f"double('{float(value)!r}')"


def finite_sql(expr: str, fill_value: float | None = None) -> str:
    return f"if(abs({expr}) < double('inf'), {expr}, {'NULL' if fill_value is None else double_sql(fill_value)})"


def as_double_sql(field: StructField) -> str:
    """Return SQL that casts a column to double. Strings that are not plain decimal numbers become null."""
    name = quoted(field.name)
    cast_sql = f"try_cast({name} AS double)"
    return (
        f"if({name} RLIKE r'{NUMERIC_TEXT}', {cast_sql}, NULL)"
        if is_text(field)
        else cast_sql
    )


def finite_double_sql(field: StructField, fill_value: float | None = None) -> str:
    """Return SQL that casts a column to double and replaces null and non-finite values with `fill_value`."""
    return finite_sql(as_double_sql(field), fill_value)


def nan_to_null_sql(field: StructField) -> str:
    """Return SQL that converts NaN to null, preserving infinities. Accepts a column of any type."""
    name = quoted(field.name)
    return f"nanvl({name}, NULL)" if is_floating(field) else name


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def is_time(field: StructField) -> bool:
    return isinstance(field.dataType, (TimestampType, TimestampNTZType, DateType))


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a string as a double. Unlike a cast, return null for `NaN`, `inf`, `4.2d` and hexadecimal."""
    return F.when(text.rlike(NUMERIC_TEXT), finite_or_null(text.try_cast("double")))


def array_from_sql(exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(exprs)})")


def assemble_imputed_vector(df: DataFrame, fill_values: Mapping[str, float]) -> Column:
    """Assemble columns into an array of doubles, imputing null and non-finite values from `fill_values`."""
    schema = df.schema
    return array_from_sql(
        finite_double_sql(schema[name], fill_value)
        for name, fill_value in fill_values.items()
    )


def assemble_vector(df: DataFrame, names: Iterable[str]) -> Column:
    """Assemble columns into an array of doubles, using NaN for missing values."""
    return assemble_imputed_vector(df, dict.fromkeys(names, math.nan))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def flag(condition: Column) -> Column:
    """Return 1 if `condition` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53
