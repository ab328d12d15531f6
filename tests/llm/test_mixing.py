import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsieve.llm.mixing import (
    damped_weights,
    mix_sources,
    pfair_period,
    schedule_sources,
    slots_per_period,
)
from starsieve.llm.pfair import Pfair
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.corpora import table

WEIGHTS = {"hot": 0.5, "cold": 0.3, None: 0.2}


@pytest.fixture(scope="module")
def uneven(spark):
    sources = ["hot"] * 3_000 + ["cold"] * 300 + [None] * 400 + ["unwanted"] * 5
    return table(
        spark,
        [
            (doc_id, "x" * (doc_id % 50), source)
            for doc_id, source in enumerate(sources)
        ],
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any))
def test_pfair_lag_stays_below_one_block(slots):
    served = np.zeros(len(slots), int)
    for source, block, time, release, deadline in pfair_period(slots):
        assert release <= time < deadline and block == served[source]
        served[source] += 1
        assert (
            abs(served * sum(slots) - np.array(slots) * (time + 1)) < sum(slots)
        ).all()
    assert served.tolist() == slots


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 25)), min_size=1, max_size=7),
    st.integers(1, 40),
)
def test_time_partitioned_schedule_matches_serial_schedule(sources, num_ranges):
    slots, block_counts = zip(*sources)
    period, expected, time = sum(slots), [], 0
    pending = sorted(
        (-(-(block + 1) * period // share), source, block, block * period // share)
        for source, (share, num_blocks) in enumerate(sources)
        for block in range(num_blocks)
    )
    while pending:
        time = max(time, min(release for *_, release in pending))
        deadline, source, block, release = pending.pop(
            next(i for i, entry in enumerate(pending) if entry[3] <= time)
        )
        expected.append((source, block, time, release, deadline))
        time += 1

    pfair = Pfair(slots, block_counts, period)
    ranges = pfair.ranges(num_ranges)
    runs = zip(ranges, pfair.backlogs(pfair.trial(*span) for span in ranges))
    assert [
        step
        for span, backlog in runs
        for step in pfair.steps(*span, backlog)
        if step[2] < span[1]
    ] == expected


def test_source_with_tiny_weight_is_fully_selected(spark):
    doc_sizes = {"large": [49_999] * 20, "small": [1] * 19, "tiny": [1]}
    docs = table(
        spark,
        [
            (i, str(size), source)
            for source, sizes in doc_sizes.items()
            for i, size in enumerate(sizes)
        ],
    )
    weights = {"large": 0.99998, "small": 1.9e-5, "tiny": 1e-6}
    rows = to_pandas(schedule_sources(docs, weights, size=F.col("text"), block_size=1))
    assert (
        len(rows) == 40
        and rows.selected.all()
        and (rows.weight == rows.source.map(weights)).all()
    )
    slots = rows.source.map({source: sum(sizes) for source, sizes in doc_sizes.items()})
    assert (rows.release == rows.block * 10**6 // slots).all()
    assert (rows.deadline == -(-(rows.block + 1) * 10**6 // slots)).all()
    assert (
        rows.time.is_unique and rows.time.between(rows.release, rows.deadline - 1).all()
    )


def test_tiny_weights_are_scheduled_unless_they_overflow(uneven):
    rows = to_pandas(
        schedule_sources(uneven, {"hot": 1, "cold": 1e-12}, block_size=100).where(
            "source = 'cold'"
        )
    )
    assert len(rows) == 300 and rows.time.between(rows.release, rows.deadline - 1).all()
    with pytest.raises(ValueError, match="64 bits"):
        schedule_sources(uneven, {"hot": 1, "cold": 1e-30})


def test_slot_allocation_and_weight_damping():
    assert slots_per_period([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0] and slots_per_period(
        [1 / 3, 2 / 3]
    ) == [1, 2]
    assert damped_weights({"a": 1, "b": 1, "c": 8, "d": 90, "e": 400}) == {
        "a": 1,
        "b": 1,
        "c": 8,
        "d": 90,
        "e": 200,
    }
    with pytest.raises(ValueError, match="positive"):
        slots_per_period([0.0])


def test_every_prefix_matches_target_weights_until_a_source_is_exhausted(
    uneven, join_style
):
    mixed = to_pandas(mix_sources(uneven, WEIGHTS, size=F.lit(1), block_size=1))
    served = pd.get_dummies(mixed.source.fillna("none")).cumsum()[
        ["hot", "cold", "none"]
    ]
    assert (
        served.cold.iloc[-1] == 300
        and mixed.doc_id.is_unique
        and 1_000 <= len(mixed) < 1_004
    )
    assert (
        abs(
            served - np.outer(np.arange(1, len(mixed) + 1), list(WEIGHTS.values()))
        ).max(axis=None)
        < 1
    )


def test_byte_weighted_schedule_is_independent_of_partitioning(uneven):
    schedule = schedule_sources(uneven, WEIGHTS, block_size=100)
    assert_same_rows(
        schedule, schedule_sources(uneven.repartition(5), WEIGHTS, block_size=100)
    )
    rows = to_pandas(schedule).fillna({"source": "none"})
    assert len(rows) == 3_705 and rows[rows.source == "unwanted"].time.isna().all()
    totals = (
        rows[rows.selected]
        .groupby("source")
        .agg(size=("size", "sum"), weight=("weight", "first"))
    )
    assert abs(totals["size"] - totals.weight * totals["size"].sum()).max() < 150


def test_edge_case_rows(odd_docs, odd_rows):
    assert schedule_sources(odd_docs).count() == len(odd_rows)
    mixed = mix_sources(
        odd_docs,
        {"a": 4, "b": 2, "c": 2, None: 2, "absent": 9},
        size=F.lit(1),
        block_size=1,
    )
    assert mixed.columns == odd_docs.columns
    assert_same_rows(mixed, odd_docs)


def test_empty_input(no_docs):
    assert schedule_sources(no_docs).isEmpty()
