"""Helpers for collecting and broadcasting small DataFrames, with enforced size limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

MAX_SUMMARY_ROWS = 100_000
# Together these keep a broadcast table under 64 MiB.
MAX_BROADCAST_ROWS = 65_536
MAX_BROADCAST_ROW_BYTES = 1_024
MAX_SKETCHING_TASKS = 8_192


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a summary (e.g. one row per model) to the driver, raising if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    struct = StructType([StructField(field.name, field.dataType) for field in struct])
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_summary(df: DataFrame, description: str) -> DataFrame:
    """Materialize a summary on the driver so it can be written, reported and returned without recomputation."""
    return local_table(df.sparkSession, collect_bounded(df, description), df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Materialize `df` with a broadcast hint, or return None if it exceeds the row count or row size limit."""
    row_struct = F.struct("*")
    within_limit = F.octet_length(F.to_json(row_struct)) <= MAX_BROADCAST_ROW_BYTES
    rows = [
        row
        for (row,) in df.select(F.when(within_limit, row_struct))
        .limit(MAX_BROADCAST_ROWS + 1)
        .collect()
    ]
    if len(rows) > MAX_BROADCAST_ROWS or None in rows:
        return None
    return F.broadcast(local_table(df.sparkSession, rows, df.schema))


def with_overall_aggregates(summary_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over an unpartitioned window to a small summary with one row per source or model."""
    return summary_df.withColumns(
        {name: agg.over(Window.partitionBy()) for name, agg in aggregates.items()}
    )


def for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count before building sketches, since one task merges all partial sketches of a group."""
    return df.coalesce(MAX_SKETCHING_TASKS)
