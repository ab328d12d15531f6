"""Interleave sources so that every prefix of the training order matches the target weights.

Each source is shuffled and read in equal-sized blocks. Pfair scheduling (Baruah et al., 1996)
gives block j of a source with weight w a release time of floor(j / w) and a deadline of
ceil((j + 1) / w). Taking the released block with the earliest deadline at each step keeps every
source less than one block away from its target share at all times.

`pfair` computes the time slot of every block from the exact weights, and each document is assigned
to a block using its source's running total.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.pfair import Pfair, build_timetable
from starsieve.llm.rows import KeyTable, row_key
from starsieve.operators.bounded import collect_bounded, local_table
from starsieve.operators.cumulative import with_running_totals
from starsieve.sources.folders import stage_table

BLOCK_SIZE = 4_096
MAX_SOURCES = 10_000
SIMPLE_DENOMINATOR = 1_000

Weights = Mapping[Hashable, float]


def damped_weights(
    sizes: Mapping[Hashable, int], exponent: float = 0.5
) -> dict[Hashable, float]:
    """Return weights proportional to size up to the mean size, and to `size ** exponent` above it.

    This downsamples dominant sources without letting a tiny source run out and end the mix early.
    """
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        source: min(size, mean * (size / mean) ** exponent)
        for source, size in sizes.items()
    }


def _as_fraction(weight: float) -> Fraction:
    """Return a fraction that round-trips to `weight`: a simple one such as 1/3, or else its decimal value."""
    approximation = Fraction(weight).limit_denominator(SIMPLE_DENOMINATOR)
    return approximation if float(approximation) == weight else Fraction(str(weight))


def slots_per_period(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers exactly proportional to `weights`. They can be arbitrarily large."""
    if (
        not all(0 <= weight < math.inf for weight in weights)
        or weights
        and not any(weights)
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    exact_weights = [_as_fraction(weight) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


def pfair_period(slots: Sequence[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (source number, block, time, release, deadline) for each step of one period."""
    return Pfair(slots, slots, sum(slots)).steps(0, sum(slots))


def schedule_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Assign each row a position in the training schedule.

    Returns `doc_id`, `source`, `size`, `weight`, `start`, `block`, `release`, `deadline`, `time` and
    `selected` for each row.

    `weights` are target shares of `size` (text length in bytes by default) and default to
    `damped_weights`. `weight` is the source's normalized weight. `start` is a document's offset in its
    source, and its `time` is that of the block it starts in, so the training order is by `time` and
    `start`. The mix ends when a source would run out; later documents have times but are not `selected`.

    A null source is treated like any other. Times are null only for sources without a positive weight,
    and weights for absent sources are ignored. The minimum size is 1, even for null and empty texts,
    and a long text spans multiple blocks. Duplicate rows are scheduled consecutively, and ids may be
    null. Raises an error if there are more than MAX_SOURCES sources or a deadline overflows 64 bits.
    """
    schedule = _build_schedule(
        docs, weights, size, block_size, seed, id_col, text_col, source_col
    )
    return schedule.select(F.col("row.id").alias("doc_id"), *schedule.columns[1:])


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, unchanged and in training order.

    Duplicate rows follow their first occurrence.
    """
    selected = _build_schedule(
        docs, weights, size, block_size, seed, id_col, text_col, source_col
    ).where("selected")
    positions = KeyTable.of(
        selected.groupBy("row").agg(
            F.min("time").alias("time"), F.min("start").alias("start")
        )
    )
    with_positions = positions.joined(docs, row_key(id_col, text_col), "inner")
    join_key, *sort_cols = with_positions.columns[len(docs.columns) :]
    return with_positions.orderBy(*sort_cols).drop(join_key, *sort_cols)


def compute_training_times(mixed_docs: DataFrame) -> DataFrame:
    """Compute `doc_id` and `time` for already mixed rows whose order was lost when they were stored.

    Each source is weighted by its current size, so none is downsampled again. A duplicate id gets its earliest time.
    """
    schedule = _build_schedule(
        mixed_docs,
        None,
        None,
        BLOCK_SIZE,
        0,
        "doc_id",
        "text",
        "source",
        default_weights=dict,
    )
    return schedule.groupBy(F.col("row.id").alias("doc_id")).agg(
        F.min("time").alias("time")
    )


def _build_schedule(
    docs: DataFrame,
    weights: Weights | None,
    size: Column | None,
    block_size: int,
    seed: int,
    id_col: str,
    text_col: str,
    source_col: str,
    default_weights: Callable[[Mapping[Hashable, int]], Weights] = damped_weights,
) -> DataFrame:
    spark = docs.sparkSession
    size = F.greatest(
        (F.octet_length(text_col) if size is None else size).cast("long"), F.lit(1)
    )
    rows = stage_table(
        docs.select(row_key(id_col, text_col), source_col, size).toDF(
            "row", "source", "size"
        )
    )
    totals = collect_bounded(rows.groupBy("source").sum("size"), "sources", MAX_SOURCES)
    block_counts = {
        source: math.ceil(total / block_size)
        for source, total in sorted(totals, key=repr)
    }

    weights = default_weights(block_counts) if weights is None else weights
    slots = slots_per_period([weights.get(source, 0) for source in block_counts])
    period = sum(slots)
    # Schedule one extra sentinel block per source. The earliest sentinel marks the end of the mix.
    requested_blocks = [
        count + 1 if n_slots else 0
        for count, n_slots in zip(block_counts.values(), slots)
    ]
    steps = build_timetable(spark, Pfair(slots, requested_blocks, period))
    end_time = (
        steps.groupBy("source_no")
        .agg(F.max("time").alias("time"))
        .agg(F.min("time"))
        .first()[0]
        or 0
    )

    source_schema = f"name {rows.schema['source'].dataType.simpleString()}, source_no long, weight double"
    sources = local_table(
        spark,
        ((name, i, slots[i] / period) for i, name in enumerate(block_counts)),
        source_schema,
    )
    with_source_no = rows.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    with_totals = with_running_totals(
        with_source_no, ["source_no"], [F.xxhash64("row", F.lit(seed)), "row"], ["size"]
    )
    with_blocks = with_totals.withColumn(
        "start", F.expr("running_size - size")
    ).withColumn("block", F.expr(f"start DIV {block_size}"))
    schedule = with_blocks.join(steps.hint("merge"), ["source_no", "block"], "left")
    is_selected = F.coalesce(F.col("time") < end_time, F.lit(False)).alias("selected")
    return schedule.select(
        "row",
        "source",
        "size",
        "weight",
        "start",
        "block",
        "release",
        "deadline",
        "time",
        is_selected,
    )
