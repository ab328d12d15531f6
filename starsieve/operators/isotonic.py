"""Distributed isotonic regression of a rate, fitted per group.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of pooling order. Each
range partition is therefore pooled in its own task, and the pools of adjacent partitions are merged
hierarchically. A partition of n rows yields at most about n ** (2/3) pools, since their rates
are distinct fractions, and typically only a few dozen.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsieve.operators.cumulative import RANGE_PARTITION_COL, assign_range_partitions
from starsieve.session import materialize

POINTS_PER_SLICE = 250_000
SLICES_PER_MERGE = 64


def _find_pool_starts(hits: list[int], rows: list[int]) -> np.ndarray:
    """Pool adjacent violators until the rates strictly increase, and return each pool's start index."""
    pools: list[tuple[int, int, int]] = []
    for start, (pool_hits, pool_rows) in enumerate(zip(hits, rows)):
        while pools and pools[-1][1] * pool_rows >= pool_hits * pools[-1][2]:
            start, prev_hits, prev_rows = pools.pop()
            pool_hits = pool_hits + prev_hits
            pool_rows = pool_rows + prev_rows
        pools.append((start, pool_hits, pool_rows))
    return np.array([start for start, _, _ in pools])


def _pool_partition(points: pa.Table) -> pa.Table:
    points = points.sort_by("x")
    hits = points["hits"].to_numpy()
    rows = points["rows"].to_numpy()
    starts = _find_pool_starts(hits.tolist(), rows.tolist())
    sizes = np.diff(starts, append=len(rows))
    rates = np.add.reduceat(hits, starts) / np.add.reduceat(rows, starts)
    pooled = points.append_column(
        "pool", pa.array(np.repeat(points["x"].to_numpy()[starts], sizes))
    )
    return pooled.append_column("fitted", pa.array(np.repeat(rates, sizes)))


def _fit_partitions(points_df: DataFrame, key: str, slices: int) -> DataFrame:
    schema = StructType(
        points_df.schema.fields
        + StructType.fromDDL("pool double, fitted double").fields
    )
    pooled_df = points_df.groupBy(key, RANGE_PARTITION_COL).applyInArrow(
        lambda table: _pool_partition(table), schema
    )
    if slices <= 1:
        return pooled_df.drop("pool")
    pooled_df = materialize(pooled_df.drop("fitted"))
    pool_totals_df = pooled_df.groupBy(key, F.col("pool").alias("x")).agg(
        F.sum("hits").alias("hits"),
        F.sum("rows").alias("rows"),
        F.floor(F.min(RANGE_PARTITION_COL) / SLICES_PER_MERGE).alias(
            RANGE_PARTITION_COL
        ),
    )
    fitted_df = _fit_partitions(
        pool_totals_df, key, math.ceil(slices / SLICES_PER_MERGE)
    )
    return pooled_df.join(
        fitted_df.select(key, F.col("x").alias("pool"), "fitted"), [key, "pool"]
    ).drop("pool")


def fit_isotonic_rates(df: DataFrame, key: str) -> DataFrame:
    """Add `fitted`, the best non-decreasing fit of `hits` / `rows` as a function of `x`, per `key`.

    `df` must have one row per key and distinct `x`.
    """
    df = materialize(df)
    n_partitions = df.count() // POINTS_PER_SLICE + 1
    partitioned_df = (
        assign_range_partitions(df, [key], ["x"], n_partitions)
        if n_partitions > 1
        else df.withColumn(RANGE_PARTITION_COL, F.lit(0))
    )
    return _fit_partitions(partitioned_df, key, n_partitions).drop(RANGE_PARTITION_COL)
