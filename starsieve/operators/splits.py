"""Random splits with exact sizes that are reproducible under any partitioning.

Rows are ordered by a seeded hash of their id, and each stratum is split at the requested offsets.
Only the hash buckets that contain a boundary are sorted. Each row is then compared with its
stratum's boundaries, so the table itself is neither shuffled nor sorted, however large a stratum is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.domain.features import SEED
from starsieve.functions.numbers import percentage
from starsieve.operators.bounded import broadcast_if_small, collect_bounded
from starsieve.operators.cumulative import with_group_rank
from starsieve.operators.joins import lookup_join, salted_join
from starsieve.session import materialize

BUCKET_BITS = 14
MAX_CLASSES = 1_000
NUM_RANDOM_STRATA = 4
MAKE_UPS_PER_TASK = 50_000


def shuffle_key(row_id: Column | str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), row_id)


def assign_stratified_parts(
    df: DataFrame,
    row_id: str,
    stratum: Column,
    starts: Callable[[Column, Column], Sequence[Column]],
    seed: int = SEED,
) -> DataFrame:
    """Randomly order each stratum and split it into consecutive parts, numbered from 0 in `part`.

    `starts(stratum, size)` returns the zero-based start offset of each part after the first.
    `row_id` must be unique. Null is treated as a stratum of its own.
    """
    keyed = df.withColumns(
        {
            "_stratum": F.struct(stratum.alias("value")),
            "_draw": shuffle_key(row_id, seed),
        }
    )
    bucketed_keys = keyed.select(
        "_stratum",
        "_draw",
        row_id,
        F.shiftright("_draw", 64 - BUCKET_BITS).alias("bucket"),
    )

    stratum_window = Window.partitionBy("_stratum")
    bucket_counts = (
        bucketed_keys.groupBy("_stratum", "bucket")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "before",
            F.sum("rows").over(stratum_window.orderBy("bucket")) - F.col("rows"),
        )
        .withColumn("size", F.sum("rows").over(stratum_window))
    )
    offsets = F.array(
        *(
            start.cast("bigint")
            for start in starts(F.col("_stratum.value"), F.col("size"))
        )
    )
    boundary_buckets = (
        bucket_counts.select("*", F.posexplode(offsets).alias("cut_no", "start"))
        .where("start >= before AND start < before + rows")
        .selectExpr("_stratum", "bucket", "cut_no", "start - before + 1 AS place")
    )
    bucket_window = Window.partitionBy("_stratum", "cut_no").orderBy("_draw", row_id)
    sort_key = F.struct("_draw", row_id)
    boundaries = (
        bucketed_keys.join(
            broadcast_if_small(boundary_buckets) or boundary_buckets,
            ["_stratum", "bucket"],
        )
        .withColumn("rank", F.row_number().over(bucket_window))
        .where("rank = place")
        .groupBy("_stratum")
        .agg(F.collect_list(sort_key).alias("_cuts"))
    )
    part_idx = F.array_size(F.filter("_cuts", lambda boundary: boundary <= sort_key))
    assigned = lookup_join(keyed, boundaries, ["_stratum"], row_id).withColumn(
        "part", F.coalesce(part_idx, F.lit(0))
    )
    return assigned.drop("_stratum", "_draw", "_cuts")


def to_exact_decimal(fraction: float) -> Decimal:
    """Convert a fraction to a decimal so that rounding is exact: 0.3 becomes 3/10, not the nearest double."""
    return Decimal(str(fraction))


def _round_split_size(size: Column, fraction: float) -> Column:
    return F.round(size * F.lit(to_exact_decimal(fraction))).cast("bigint")


def _with_split_names(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumn("split", F.lit(list(names))[F.col("part")]).drop("part")


def _lookup_by_class(label: Column, counts: Mapping[int, int]) -> Column:
    return F.coalesce(
        *(F.when(label == value, count) for value, count in counts.items()), F.lit(0)
    )


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    return dict(
        sorted(collect_bounded(df.groupBy(label).count(), "classes", MAX_CLASSES))
    )


def holdout_split(
    df: DataFrame,
    row_id: str,
    stratum: Column,
    test_fraction: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`: 'test' for `test_fraction` of each stratum, rounded to the nearest row, otherwise 'train'."""
    assigned = assign_stratified_parts(
        df,
        row_id,
        stratum,
        lambda _, size: [_round_split_size(size, test_fraction)],
        seed,
    )
    return _with_split_names(assigned, "test", "train")


def three_way_split(
    df: DataFrame,
    row_id: str,
    label: str,
    test_fraction: float = 0.15,
    val_fraction: float = 0.15,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`: 'test' for `test_fraction` of each class, 'val' for `val_fraction` of the rest, otherwise 'train'."""

    def get_offsets(_: Column, size: Column) -> list[Column]:
        test_size = _round_split_size(size, test_fraction)
        return [
            test_size,
            test_size + _round_split_size(size - test_size, val_fraction),
        ]

    return _with_split_names(
        assign_stratified_parts(df, row_id, F.col(label), get_offsets, seed),
        "test",
        "val",
        "train",
    )


def _sample_proportionally(
    df: DataFrame,
    row_id: str,
    label: str,
    counts: Mapping[int, int],
    size: int,
    seed: int = SEED,
) -> DataFrame:
    """Assign exactly `size` rows to part 0, preserving class proportions to within one row.

    `counts` holds the row count per class. Rounding the cumulative quotas keeps their sum exact.
    """
    total = sum(counts.values())
    cumulative_quotas = [
        0,
        *(
            running_count * size // total
            for running_count in accumulate(counts.values())
        ),
    ]
    quotas = {
        value: cumulative_quotas[i + 1] - cumulative_quotas[i]
        for i, value in enumerate(counts)
    }
    return assign_stratified_parts(
        df,
        row_id,
        F.col(label),
        lambda value, _: [_lookup_by_class(value, quotas)],
        seed,
    )


def proportional_split(
    df: DataFrame, row_id: str, label: str, test_fraction: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Add `split`: 'test' for `test_fraction` of all rows, rounded up, with each class within one row of that fraction."""
    counts = count_by_class(df, label)
    size = math.ceil(sum(counts.values()) * to_exact_decimal(test_fraction))
    return _with_split_names(
        _sample_proportionally(df, row_id, label, counts, size, seed), "test", "train"
    )


def random_split(
    df: DataFrame, row_id: str, test_fraction: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Apply `proportional_split` to unlabelled rows, using random strata in place of classes."""
    stratified = df.withColumn(
        "_lot", F.pmod(shuffle_key(row_id, seed), F.lit(NUM_RANDOM_STRATA))
    )
    return proportional_split(stratified, row_id, "_lot", test_fraction, seed).drop(
        "_lot"
    )


def stratified_sample(
    df: DataFrame,
    row_id: str,
    label: str,
    fraction: float,
    min_per_class: int,
    seed: int = SEED,
) -> DataFrame:
    """Add `in_sample` and `sample_size`. All rows are sampled if any class has fewer than `min_per_class` rows."""
    counts = count_by_class(df, label)
    size = total = sum(counts.values())
    if all(row_count >= min_per_class for row_count in counts.values()):
        size = min(
            total,
            max(
                math.floor(total * to_exact_decimal(fraction)),
                min_per_class * len(counts),
            ),
        )
    assigned = _sample_proportionally(df, row_id, label, counts, size, seed)
    return assigned.withColumns(
        {"sample_size": F.lit(size).cast("bigint"), "in_sample": F.col("part") == 0}
    ).drop("part")


def stratified_folds(
    df: DataFrame, row_id: str, label: str, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold` column. Fold sizes differ by at most one row, per class and in total."""
    offsets_by_class, assigned_count = {}, 0
    for value, row_count in count_by_class(df, label).items():
        # Assign each class's remainder round-robin, starting at the fold where the previous class stopped.
        sizes = [
            row_count // num_folds
            + ((fold - assigned_count) % num_folds < row_count % num_folds)
            for fold in range(num_folds)
        ]
        offsets_by_class[value] = list(accumulate(sizes))
        assigned_count += row_count

    def get_offsets(stratum: Column, _: Column) -> list[Column]:
        return [
            _lookup_by_class(
                stratum,
                {
                    class_label: offsets[fold]
                    for class_label, offsets in offsets_by_class.items()
                },
            )
            for fold in range(num_folds - 1)
        ]

    return (
        assign_stratified_parts(df, row_id, F.col(label), get_offsets, seed)
        .withColumn("fold", F.col("part") + 1)
        .drop("part")
    )


def grouped_folds(
    df: DataFrame,
    row_id: str,
    label: str,
    group_col: str,
    num_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based `fold` column, keeping each group in one fold and balancing labels 0 and 1.

    Groups with the same class composition (negative and positive counts) are distributed evenly.
    The remaining groups are assigned greedily, largest first, to the folds with the fewest rows
    of their classes. A row with a null group is treated as its own group.
    """
    keyed = df.withColumn("_alone", F.when(F.col(group_col).isNull(), F.col(row_id)))
    groups = materialize(
        keyed.groupBy(group_col, "_alone").agg(
            F.min(row_id).alias("_leader"),
            F.array(*(F.count_if(F.col(label) == value) for value in (0, 1))).alias(
                "make_up"
            ),
        )
    )
    compositions = with_group_rank(
        groups.groupBy("make_up").count(),
        [],
        [F.expr("make_up[0] + make_up[1]").desc(), "make_up"],
    )
    fold_offsets = materialize(
        compositions.groupBy(
            F.floor((F.col("place") - 1) / MAKE_UPS_PER_TASK)
        ).applyInArrow(
            lambda batch: _balance_remaining_groups(batch, num_folds, seed),
            "make_up array<bigint>, starts array<bigint>",
        )
    )

    def get_offsets(stratum: Column, _: Column) -> list[Column]:
        return [stratum["starts"][fold] for fold in range(num_folds - 1)]

    groups_with_offsets = lookup_join(groups, fold_offsets, ["make_up"], "_leader")
    assigned = assign_stratified_parts(
        groups_with_offsets, "_leader", F.struct("make_up", "starts"), get_offsets, seed
    )
    group_folds = assigned.select(
        group_col, "_alone", (F.col("part") + 1).alias("fold")
    )
    return salted_join(keyed, group_folds, [group_col, "_alone"], row_id).drop("_alone")


def _balance_remaining_groups(
    compositions: pa.Table, num_folds: int, seed: int
) -> pa.Table:
    """Compute the cumulative number of groups per fold for each class composition.

    A task leaves the folds imbalanced by about its largest group. That is no larger than any group
    in the previous task, so all later tasks add an imbalance of about one row in MAKE_UPS_PER_TASK.
    """
    compositions = compositions.sort_by("place")
    surplus, offsets = np.zeros((num_folds, 2)), []
    rng = np.random.default_rng([seed, compositions["place"][0].as_py()])
    for composition, count in zip(
        compositions["make_up"].to_pylist(), compositions["count"].to_pylist()
    ):
        target_folds = np.lexsort((rng.random(num_folds), surplus @ composition))[
            : count % num_folds
        ]
        surplus[target_folds] += composition
        offsets.append(
            np.cumsum(count // num_folds + np.isin(np.arange(num_folds), target_folds))
        )
    return pa.table({"make_up": compositions["make_up"].to_pylist(), "starts": offsets})


def class_shares(df: DataFrame, split_col: str, label: str) -> DataFrame:
    """Return `row_count` and `class_pct` for every class within each split."""
    counts = df.groupBy(split_col, label).agg(F.count("*").alias("row_count"))
    split_size = F.sum("row_count").over(Window.partitionBy(split_col))
    return counts.withColumn("class_pct", percentage(F.col("row_count"), split_size))
