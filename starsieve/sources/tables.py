"""Readers for the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsieve.domain.catalogs import CatalogConfig
from starsieve.domain.features import FEATURES, LABEL_COL
from starsieve.session import TableNotFoundError, materialize
from starsieve.sources.folders import Folder

SIGNAL_ID = "signal_id"
REQUEST_ID = "request_id"

REPARTITION_BYTES_PER_TASK = 1 << 19
MAX_SPREAD_BYTES = 1 << 30


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    candidates = [
        Folder(spark, str(data_dir)) / entry for entry in (f"{name}.parquet", name)
    ]
    location = next(filter(Folder.exists, candidates), None)
    if location is None:
        raise TableNotFoundError(
            f"table {name} is absent: there is no {candidates[0].path}"
        )
    return location.path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`, falling back to the job output directory `<name>`."""
    return spark.read.parquet(get_table_path(spark, data_dir, name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, weight: int = 1, reused: bool = False
) -> DataFrame:
    """Read a table for expensive row-level processing; `weight` is the relative processing cost.

    A small table with too few files to use the available cores is repartitioned by its first column,
    and materialized if `reused` is set. Large tables and tables with many files are not repartitioned.
    """
    df = read_table(spark, data_dir, name)
    num_files, size_bytes = Folder(spark, get_table_path(spark, data_dir, name)).usage()
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        size_bytes * weight // REPARTITION_BYTES_PER_TASK,
    )
    if size_bytes > MAX_SPREAD_BYTES or num_partitions <= 2 * num_files:
        return df
    repartitioned_df = df.repartition(num_partitions, df.columns[0])
    return materialize(repartitioned_df) if reused else repartitioned_df


def read_catalog(
    spark: SparkSession, data_dir: str, catalog: CatalogConfig
) -> DataFrame:
    """Read a raw catalogue, repartitioning it for cleaning if needed."""
    return read_repartitioned(
        spark, data_dir, catalog.table, weight=2 if catalog.has_markup else 1
    )


def select_or_null(
    df: DataFrame, names: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `passthrough_cols`, then `names` in order, adding any missing `names` as null columns."""
    columns = set(df.columns)
    return df.selectExpr(
        *passthrough_cols,
        *(name if name in columns else f"double(NULL) AS {name}" for name in names),
    )


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled training signals with all 51 features. Feature values are not validated."""
    signals_df = read_repartitioned(spark, data_dir, "training_signals", reused=True)
    if LABEL_COL not in signals_df.columns:
        raise ValueError(f"training_signals has no label column {LABEL_COL}")
    return select_or_null(
        signals_df,
        FEATURES,
        [name for name in signals_df.columns if name not in FEATURES],
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the signals uploaded for scoring. Rows that share a `request_id` are duplicates."""
    return read_repartitioned(spark, data_dir, "uploaded_signals")


def deduplicate_requests(uploads_df: DataFrame) -> DataFrame:
    """Keep one row per `request_id`.

    For wide rows, `row_number` is cheaper than one aggregate per column, and it also drops
    duplicates before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(REQUEST_ID).orderBy(REQUEST_ID))
    return (
        uploads_df.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .drop("copy_no")
    )
