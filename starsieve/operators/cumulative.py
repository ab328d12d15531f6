"""Running totals over groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.session import materialize

RANGE_PARTITION_COL = "_slice"


def assign_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slices: int | None = None,
) -> DataFrame:
    """Range-partition `df` by `keys` and `order_by`, and store the partition ID in `_slice`.

    Spark samples the range bounds, so the result is materialized to keep them stable across task
    retries. If `slices` is omitted, adaptive query execution chooses the partition count.
    """
    partition_args = [slices] if slices else []
    return materialize(
        df.repartitionByRange(*partition_args, *keys, *order_by).withColumn(
            RANGE_PARTITION_COL, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<col>` and the group total `total_<col>` for each value column.

    `keys` must be non-null and `order_by` unique within a group. Each range partition is summed
    independently and offset by the preceding ones, so a window covers either one partition or one
    row per partition. Pass `slices=1` if every group is known to be small.
    """
    if slices == 1:
        return _with_window_totals(df, keys, order_by, value_cols)
    partitioned_df = assign_range_partitions(df, keys, order_by, slices)
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return _with_window_totals(
            partitioned_df.drop(RANGE_PARTITION_COL), keys, order_by, value_cols
        )

    subtotals_df = partitioned_df.groupBy(*keys, RANGE_PARTITION_COL).agg(
        *(F.sum(col).alias(col) for col in value_cols)
    )
    offsets_df = _with_window_totals(
        subtotals_df, keys, [RANGE_PARTITION_COL], value_cols
    ).select(
        *keys,
        RANGE_PARTITION_COL,
        *(
            (F.col(f"running_{col}") - F.col(col)).alias(f"_before_{col}")
            for col in value_cols
        ),
        *(f"total_{col}" for col in value_cols),
    )
    window = (
        Window.partitionBy(*keys, RANGE_PARTITION_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{col}": F.col(f"_before_{col}") + F.sum(col).over(window)
        for col in value_cols
    }
    temp_cols = [RANGE_PARTITION_COL, *(f"_before_{col}" for col in value_cols)]
    return (
        partitioned_df.join(offsets_df, [*keys, RANGE_PARTITION_COL])
        .withColumns(running_totals)
        .drop(*temp_cols)
    )


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, 0),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{prefix}_{col}": F.sum(col).over(frame)
            for prefix, frame in frames.items()
            for col in value_cols
        }
    )


def with_group_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, and `group_size`."""
    ranked_df = with_running_totals(
        df.withColumn("rows", F.lit(1)), keys, order_by, ["rows"]
    )
    return ranked_df.drop("rows").withColumnsRenamed(
        {"running_rows": "place", "total_rows": "group_size"}
    )
