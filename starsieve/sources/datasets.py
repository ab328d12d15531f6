"""Read user-specified flat tables for schema-agnostic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.domain.catalogs import ROW_ID_COL
from starsieve.functions.numbers import quoted
from starsieve.sources.files import read_flat_file
from starsieve.sources.folders import Folder
from starsieve.sources.tables import read_repartitioned, read_table, get_table_path


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from `data_dir`, or a file if `name` has an extension.

    Set `spread` to repartition a table ahead of several expensive passes.
    """
    if "." in name:
        return read_flat_file(spark, f"{data_dir}/{name}")
    return (
        read_repartitioned(spark, data_dir, name, reused=True)
        if spread
        else read_table(spark, data_dir, name)
    )


def get_dataset_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a dataset's files in bytes."""
    return Folder(
        spark,
        f"{data_dir}/{name}" if "." in name else get_table_path(spark, data_dir, name),
    ).usage()[1]


def resolve_requested_columns(df: DataFrame, requested_cols: str) -> list[str]:
    """Return the data columns named in a comma-separated list, in order, or all data columns if none match."""
    available_cols = [name for name in df.columns if name != ROW_ID_COL]
    unique_names = dict.fromkeys(name.strip() for name in requested_cols.split(","))
    return [name for name in unique_names if name in available_cols] or available_cols


def read_data_columns(
    spark: SparkSession,
    data_dir: str,
    name: str,
    requested_cols: str = "",
    spread: bool = False,
) -> DataFrame:
    """Read the requested columns of a dataset, excluding the row number, which is metadata."""
    df = read_dataset(spark, data_dir, name, spread)
    return df.selectExpr(*map(quoted, resolve_requested_columns(df, requested_cols)))
