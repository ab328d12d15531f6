"""Single-pass Pearson correlation of all column pairs, using pairwise-complete observations.

A `corr` aggregate per pair would mean over a thousand aggregates for fifty columns. Instead each
task reduces its rows to co-moment matrices with a few matrix products, and Spark merges them using
the update formulas of Chan, Golub and LeVeque.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.arrow import to_matrix
from starsieve.functions.numbers import finite_or_null, assemble_vector
from starsieve.operators.bounded import local_table
from starsieve.operators.melting import lookup_column_name

# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
CANCELLATION_THRESHOLD = 1e-4
MOMENTS_SCHEMA = "a int, b int, rows bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double"


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry (a, b) describes column a over the rows where both a and b are present."""

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _batch_moments(values: np.ndarray) -> _Moments:
    present = ~np.isnan(values)
    # Centring on one of a column's own values makes a constant column exactly zero.
    centre = np.nan_to_num(values[present.argmax(axis=0), np.arange(values.shape[1])])
    centred = np.where(present, values - centre, 0.0)
    mask = present.astype(float)
    counts = mask.T @ mask
    sums = centred.T @ mask
    raw_squares = (centred**2).T @ mask
    offset = sums / np.maximum(counts, 1)
    squares = raw_squares - sums * offset
    products = centred.T @ centred - sums * offset.T
    moments = _Moments(counts, centre[:, None] + offset, squares, products)

    for a, b in np.argwhere(moments.squares < CANCELLATION_THRESHOLD * raw_squares):
        pair = values[present[:, a] & present[:, b]][:, [a, b]]
        shift = (pair - pair[0]).mean(axis=0)
        deviations = pair - pair[0] - shift
        moments.mean[a, b] = pair[0, 0] + shift[0]
        moments.squares[a, b], moments.products[a, b] = deviations[:, 0] @ deviations
        moments.products[b, a] = moments.products[a, b]
    return moments


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    counts = left.rows + right.rows
    delta = right.mean - left.mean
    right_weight = right.rows / np.maximum(counts, 1)
    return _Moments(
        counts,
        np.where(left.rows > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + delta**2 * left.rows * right_weight,
        left.products + right.products + delta * delta.T * left.rows * right_weight,
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials = (
        _batch_moments(to_matrix(batch.column(0)))
        for batch in batches
        if batch.num_rows
    )
    if (first := next(partials, None)) is None:
        return
    total = reduce(_merge_moments, partials, first)
    a, b = np.triu_indices(len(total.rows), 1)
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "rows": total.rows[a, b].astype(np.int64),
            "mean_a": total.mean[a, b],
            "mean_b": total.mean[b, a],
            "squares_a": total.squares[a, b],
            "squares_b": total.squares[b, a],
            "products": total.products[a, b],
        }
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `pair_rows` and `correlation` over finite values for every pair `column_a` < `column_b`.

    The correlation is null if a pair has fewer than two rows or either column is constant over them.
    """
    names = sorted(columns)
    moments_df = (
        df.select(assemble_vector(df, names))
        .mapInArrow(_compute_partition_moments, MOMENTS_SCHEMA)
        .where("rows > 0")
    )

    # Centre on one partition's means so that the means of a constant column are exactly zero.
    largest_first = Window.partitionBy("a", "b").orderBy(
        F.desc("rows"), "mean_a", "mean_b"
    )
    centred_df = moments_df.withColumns(
        {
            mean_col: F.col(mean_col) - F.first(mean_col).over(largest_first)
            for mean_col in ("mean_a", "mean_b")
        }
    )

    def merge_comoments(moment_col: str, x: str, y: str):
        return F.expr(
            f"sum({moment_col} + rows * {x} * {y}) - sum(rows * {x}) * sum(rows * {y}) / sum(rows)"
        )

    denominator = F.sqrt(merge_comoments("squares_a", "mean_a", "mean_a")) * F.sqrt(
        merge_comoments("squares_b", "mean_b", "mean_b")
    )
    correlations_df = centred_df.groupBy("a", "b").agg(
        F.sum("rows").alias("pair_rows"),
        finite_or_null(
            F.try_divide(merge_comoments("products", "mean_a", "mean_b"), denominator)
        ).alias("r"),
    )
    pairs_df = local_table(
        df.sparkSession, combinations(range(len(names)), 2), "a int, b int"
    )
    return pairs_df.join(correlations_df, ["a", "b"], "left").select(
        lookup_column_name("a", names).alias("column_a"),
        lookup_column_name("b", names).alias("column_b"),
        F.coalesce("pair_rows", F.lit(0)).alias("pair_rows"),
        F.when(F.abs("r") > 1, F.signum("r"))
        .otherwise(F.col("r"))
        .alias("correlation"),
    )
