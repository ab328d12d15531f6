"""Column profiles and row previews."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsieve.domain.catalogs import CATALOGS, KOI, ROW_ID_COL
from starsieve.domain.features import SEED
from starsieve.functions.numbers import column
from starsieve.jobs import job
from starsieve.operators.describing import (
    describe_texts,
    describe_times,
    profile_columns,
    profile_columns_approx,
    text_columns,
)
from starsieve.operators.quality import most_frequent, value_counts
from starsieve.operators.splits import shuffle_key
from starsieve.operators.unifying import union_all
from starsieve.sources.datasets import (
    read_dataset,
    read_data_columns,
    resolve_requested_columns,
)

CATALOG_TABLES = tuple(catalog.table for catalog in CATALOGS.values())
TIMED_TABLES = ("toi_catalog", "landed_files", "uploaded_signals", "prediction_log")
TAIL_ROWS = 5
RANDOM_ROWS = 10


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        profile_fn(read_data_columns(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in tables
    )


@job
def profile_table(
    spark: SparkSession, data_dir: str, table: str = KOI.table, columns: str = ""
) -> DataFrame:
    """Profile every column of a table: missing values, distinct counts, moments, quartiles and outliers.

    All statistics are exact. `table` may also be a .csv or .json file. `columns` is an optional
    comma-separated list of columns to profile; unknown names are ignored.
    """
    return profile_columns(
        read_data_columns(spark, data_dir, table, columns, spread=True)
    )


@job
def profile_approx(
    spark: SparkSession, data_dir: str, table: str = KOI.table, columns: str = ""
) -> DataFrame:
    """Profile a very large table using approximate distinct counts and quartiles to avoid shuffling its values."""
    return profile_columns_approx(
        read_data_columns(spark, data_dir, table, columns, spread=True)
    )


@job
def profile_text_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CATALOG_TABLES
) -> DataFrame:
    """Compute length statistics, the blank count and the most frequent value of every string column."""
    return _profile_tables(spark, data_dir, tables, describe_texts)


@job
def profile_time_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = TIMED_TABLES
) -> DataFrame:
    """Compute the minimum, maximum and span in whole days of every timestamp column."""
    return _profile_tables(spark, data_dir, tables, describe_times)


@job
def top_values(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = CATALOG_TABLES,
    top: int = 10,
) -> DataFrame:
    """List the most frequent values of every string column."""
    counts = _profile_tables(
        spark, data_dir, tables, lambda df: value_counts(df, text_columns(df))
    )
    return most_frequent(counts, ["table_name", "column_name"], top).select(
        "table_name", "column_name", "place", "text_value", "row_count"
    )


@job
def preview_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = KOI.table,
    columns: str = "kepoi_name, koi_disposition, koi_comment",
    rows: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Return the head, tail and a random sample of a table as strings, with nulls shown as 'NULL'.

    The random sample is omitted if it would contain the entire table.
    """
    dataset = read_dataset(spark, data_dir, table)
    names = resolve_requested_columns(dataset, columns)
    text_df = dataset.select(
        ROW_ID_COL,
        *(
            F.coalesce(column(name).cast("string"), F.lit("NULL")).alias(name)
            for name in names
        ),
    )
    sections = {
        "head": text_df.orderBy(ROW_ID_COL).limit(rows),
        "tail": text_df.orderBy(F.desc(ROW_ID_COL)).limit(TAIL_ROWS),
    }
    if len(dataset.select(ROW_ID_COL).take(RANDOM_ROWS + 1)) > RANDOM_ROWS:
        sections["random"] = text_df.orderBy(shuffle_key(ROW_ID_COL, seed)).limit(
            RANDOM_ROWS
        )
    preview_df = union_all(
        section_df.withColumn("section", F.lit(section))
        for section, section_df in sections.items()
    )
    row_number = F.row_number().over(Window.partitionBy("section").orderBy(ROW_ID_COL))
    return preview_df.select(
        "section", row_number.alias("place"), ROW_ID_COL, *map(column, names)
    )
