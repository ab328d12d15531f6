"""Helpers for running Python functions over texts with a small memory footprint.

Spark sizes Arrow batches by row count, which for documents means tens of megabytes in each of
several buffers. Python workers are reused across tasks, and their allocators retain freed memory.
Both add overhead on top of the executor's heap.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "3m"

type Transform[T] = Callable[[Iterator[T]], Iterator[T]]


def map_batches(
    df: DataFrame, func: Transform[pa.RecordBatch], schema: str
) -> DataFrame:
    """Run `mapInArrow` with small batches, releasing unused worker memory after each task."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(task, schema)


def map_column(column: Column, func: Transform[pa.Array], result_type: str) -> Column:
    """Apply `func` as an Arrow UDF returning one result per value, managing memory like `map_batches`."""

    @F.arrow_udf(result_type)
    def task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    return task(column)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has set it. The setting is left in place because evaluation is lazy."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
