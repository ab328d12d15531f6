"""Helpers for building small test inputs and comparing tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starsieve.plans.expected_sql import load_expected_sql


def read_arrow(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def read_pandas(data_dir: str | Path, name: str) -> pd.DataFrame:
    return read_arrow(data_dir, name).to_pandas()


def write_tables(folder: Path, **tables: pa.Table | pd.DataFrame | dict) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        table = (
            pa.Table.from_pandas(table, preserve_index=False)
            if isinstance(table, pd.DataFrame)
            else table
        )
        pq.write_table(pa.table(table), folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(load_expected_sql()[query_name]))


def read_arrow_tables(data_dir: str, *names: str) -> dict[str, pa.Table]:
    return {name: read_arrow(data_dir, name) for name in names}


def run_sql_on_tables(query_name: str, **tables) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(load_expected_sql()[query_name]).df()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def mask_non_finite(df: pd.DataFrame) -> pd.DataFrame:
    return df.where(np.isfinite(df))


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that rows match in any order. Null and NaN are distinct; doubles are compared within `tolerance`."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, query_name)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC from its definition by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
