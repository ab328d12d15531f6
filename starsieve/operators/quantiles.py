"""Quantiles of many columns or groups at once.

Spark's exact `percentile` collects all distinct values of a group in one task. Here a sketch first
brackets each quantile. Clamping the values to that bracket leaves the quantile unchanged, and
lets map-side aggregation collapse all but a few values per thousand.

Sketching is the expensive step, so the columns of a wide table are sorted in blocks and only
evenly spaced samples are sketched. The bracket is widened by the maximum rank error this adds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from starsieve.functions.numbers import array_from_sql, as_double_sql, double_sql
from starsieve.operators.bounded import collect_bounded, for_sketching, local_table
from starsieve.operators.cumulative import with_running_totals
from starsieve.operators.melting import melt_finite_values

# The sketch's rank error is at most 1 / SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 10_000
# Bracket half-widths as a fraction of the group size; small groups need the wider ones.
MARGINS = (0.0003, 0.003, 0.03, 1.0)
VALUES_PER_TASK = 1_000_000
# A task that holds 128 sketches falls back to sort-based aggregation of its entire input.
COLUMNS_PER_PASS = 127
# A column is sorted in blocks of about this many rows, of which one value per stride is sketched.
MIN_BLOCK_ROWS = 1 << 15
SAMPLE_STRIDE = 16


class _QuantileBracket(NamedTuple):
    rows: int
    margin: float
    # Lower and upper bound of each quantile, flattened in level order.
    edges: list[float]

    @classmethod
    def narrowest(
        cls, rows: int, rank_error: int, probe_values: Sequence[float]
    ) -> _QuantileBracket:
        """Build the narrowest bracket covering sketch error plus `rank_error` from the values at `_get_probe_levels`."""
        min_margin = 2 / SKETCH_ACCURACY + rank_error / rows
        margin_idx = next(
            (i for i, margin in enumerate(MARGINS) if margin >= min_margin),
            len(MARGINS) - 1,
        )
        num_edges = len(probe_values) // len(MARGINS)
        return cls(
            rows,
            MARGINS[margin_idx],
            list(probe_values[margin_idx * num_edges :][:num_edges]),
        )


def _get_probe_levels(levels: Sequence[float]) -> list[float]:
    return [
        min(max(level + sign * margin, 0), 1)
        for margin in MARGINS
        for level in levels
        for sign in (-1, 1)
    ]


def _collect_sketches(
    values: DataFrame, keys: Sequence[str], levels: Sequence[float], *aggregates: Column
) -> list[Row]:
    sketch = F.percentile_approx(
        "value",
        array_from_sql(map(double_sql, _get_probe_levels(levels))),
        SKETCH_ACCURACY,
    )
    return collect_bounded(
        for_sketching(values).groupBy(*keys).agg(*aggregates, sketch),
        "groups of values",
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= MIN_BLOCK_ROWS:
            yield pa.Table.from_batches(block)
            block = []
    if block:
        yield pa.Table.from_batches(block)


def _downsample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count, maximum and a strided sample of the sorted finite values for each block and column."""
    for block in _iter_blocks(batches):
        for col_idx, column in enumerate(block.columns):
            values = column.to_numpy()
            if len(values := np.sort(values[np.isfinite(values)])):
                summary = {
                    "column_no": col_idx,
                    "rows": len(values),
                    "highest": values[-1],
                    "kept": values[::SAMPLE_STRIDE].copy(),
                }
                yield pa.RecordBatch.from_pylist([summary])


def _estimate_column_brackets(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[tuple, _QuantileBracket]:
    schema = df.schema
    samples = (
        df.selectExpr(
            *(
                f"{as_double_sql(schema[name])} AS cell_{col_idx}"
                for col_idx, name in enumerate(columns)
            )
        )
        .mapInArrow(
            _downsample_blocks,
            "column_no bigint, rows bigint, highest double, kept array<double>",
        )
        .select(
            "column_no", "rows", "highest", F.posexplode("kept").alias("place", "value")
        )
    )
    block_rows = F.when(F.col("place") == 0, F.col("rows"))
    aggregates = (F.sum(block_rows), F.count(block_rows), F.max("highest"))
    brackets = {}
    for col_idx, row_count, block_count, max_value, probe_values in _collect_sketches(
        samples, ["column_no"], levels, *aggregates
    ):
        probe_values = [
            max_value if probe_level == 1 else value
            for probe_level, value in zip(_get_probe_levels(levels), probe_values)
        ]
        # Each block adds less than one stride of rank error.
        brackets[col_idx,] = _QuantileBracket.narrowest(
            row_count, (block_count + 3) * SAMPLE_STRIDE, probe_values
        )
    return brackets


def group_quantiles(
    values: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> dict[tuple, list[float]]:
    """Compute exact quantiles of the finite column `value` per group, interpolated at level * (n - 1).

    `levels` must be in ascending order, and the `keys` columns must not contain nulls.
    """
    sketches = _collect_sketches(values, keys, levels, F.count("*"))
    brackets = {
        tuple(group): _QuantileBracket.narrowest(row_count, 3, probe_values)
        for *group, row_count, probe_values in sketches
    }
    return _compute_bracketed_quantiles(brackets, values, keys, levels)


def _compute_bracketed_quantiles(
    brackets: dict[tuple, _QuantileBracket],
    values: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float],
) -> dict[tuple, list[float]]:
    schema = StructType([values.schema[key] for key in keys]).add(
        "edges", ArrayType(DoubleType())
    )
    edges = local_table(
        values.sparkSession,
        [(*group, bracket.edges) for group, bracket in brackets.items()],
        schema,
    )
    # Clamp values outside the brackets up to the next bracket, or down to the last, which preserves rank order.
    when_clauses = (
        f"WHEN value <= edges[{2 * i + 1}] THEN greatest(value, edges[{2 * i}])"
        for i in range(len(levels))
    )
    clamped = F.expr(
        f"CASE {' '.join(when_clauses)} ELSE element_at(edges, -1) END AS value"
    )
    value_counts = (
        values.join(F.broadcast(edges), list(keys))
        .groupBy(*keys, clamped)
        .agg(F.count("*").alias("rows"))
    )

    estimated_rows = sum(
        4 * bracket.margin * bracket.rows for bracket in brackets.values()
    ) * len(levels)
    cumulative_counts = with_running_totals(
        value_counts,
        keys,
        ["value"],
        ["rows"],
        slices=int(estimated_rows // VALUES_PER_TASK) + 1,
    )
    interpolation_bounds = array_from_sql(
        f"min(value) FILTER (WHERE running_rows > {rounding}({double_sql(level)} * (total_rows - 1)))"
        for level in levels
        for rounding in ("floor", "ceil")
    )
    quantiles = {}
    for *group, bounds in (
        cumulative_counts.groupBy(*keys).agg(interpolation_bounds).collect()
    ):
        weights = [level * (brackets[tuple(group)].rows - 1) % 1 for level in levels]
        quantiles[tuple(group)] = list(
            map(_interpolate, bounds[::2], bounds[1::2], weights)
        )
    return quantiles


def _interpolate(below: float, above: float, share: float) -> float:
    return below if below == above else below * (1 - share) + above * share


def column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values, or zeros if it has none."""
    quantiles = {}
    for column_batch in batched(columns, COLUMNS_PER_PASS):
        batch_quantiles = _compute_bracketed_quantiles(
            _estimate_column_brackets(df, column_batch, levels),
            melt_finite_values(df, column_batch),
            ["column_no"],
            levels,
        )
        quantiles |= {
            name: batch_quantiles.get((col_idx,), [0.0] * len(levels))
            for col_idx, name in enumerate(column_batch)
        }
    return quantiles


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    return {
        name: median for name, (median,) in column_quantiles(df, columns, [0.5]).items()
    }
