from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsieve.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from starsieve.llm.packing_plan import (
    exact_fit_combinations,
    plan_layouts,
    solve_repeats,
)
from starsieve.llm.tokens import Vocabulary
from tests.helpers import assert_same_rows, get_physical_plan, to_pandas
from tests.llm.corpora import table


def count_pieces(layouts) -> Counter:
    counts = Counter()
    for layout in layouts:
        counts.update(
            {
                length: count * layout.repeats
                for length, count in Counter(layout.lengths).items()
            }
        )
    return counts


def assert_contiguous(packed: pd.DataFrame, window: int) -> None:
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends == packed.offset + packed.length).all() and ends.max() <= window
    assert packed.sequence_id.unique().tolist() == list(
        range(packed.sequence_id.nunique())
    )


def test_solver_satisfies_optimality_conditions():
    combinations = exact_fit_combinations(40)
    counts = np.append(0.0, np.random.default_rng(7).integers(0, 900, 40))
    matrix = np.array(
        [np.bincount(combination, minlength=41)[1:] for combination in combinations]
    ).T
    repeats = solve_repeats(combinations, counts)
    neg_gradient = (counts[1:] - matrix @ repeats) @ matrix
    assert (
        (combinations.sum(axis=1) == 40).all()
        and repeats.min() >= 0
        and np.count_nonzero(repeats) <= 40
    )
    assert neg_gradient.max() < 1e-3 and np.abs(neg_gradient[repeats > 0]).max() < 1e-3


def test_plan_is_optimal_where_best_fit_is_not():
    assert (
        sum(layout.repeats for layout in plan_layouts({40: 1_000, 30: 2_000}, 100))
        == 1_000
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.sampled_from([1, 2, 7, 64, 1_027]),
    st.dictionaries(st.integers(0, 2_000), st.integers(1, 10**12)),
)
def test_layouts_contain_every_piece_exactly_once(window, raw_histogram):
    histogram = {length % window + 1: count for length, count in raw_histogram.items()}
    layouts = plan_layouts(histogram, window)
    assert count_pieces(layouts) == histogram and all(
        sum(layout.lengths) <= window for layout in layouts
    )


@pytest.mark.parametrize("typical", [150, 600, 1_500])
def test_billions_of_pieces_need_few_layouts_and_little_padding(typical):
    lengths = (
        np.random.default_rng(8).lognormal(np.log(typical), 1, 200_000).astype(int)
        % 2_048
        + 1
    )
    layouts = plan_layouts(
        {length: count * 50_021 for length, count in Counter(lengths.tolist()).items()},
        2_048,
    )
    assert len(layouts) < 10_000
    assert lengths.sum() * 50_021 > 0.995 * 2_048 * sum(
        layout.repeats for layout in layouts
    )


def test_packs_every_piece_when_lengths_are_skewed(spark):
    pieces = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 21, pmod(hash(id), 64) + 1) AS length", "0 AS rank"
    )
    packed = to_pandas(pack_pieces(pieces, 64))
    assert sorted(packed.id) == list(range(30_000))
    assert_contiguous(packed, 64)


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(table(spark, [(9,), (None,)], "length long"), 8)


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs, odd_rows):
    tokenizer = Tokenizer.from_buffer(Vocabulary.read().content)
    window = 256
    pieces = split_into_pieces(odd_docs, window)
    assert get_physical_plan(pieces).count("ArrowEvalPython") == 1
    packed = pack_pieces(pieces, window)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed, window).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {window}
    assert_contiguous(to_pandas(packed), window)

    encoded = [
        (doc_id, (*tokenizer.encode(text or "").ids, 1)) for doc_id, text, _ in odd_rows
    ]
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            tuple(sequences[row.sequence_id][row.offset :][: row.length].tolist()),
        )
        for row in packed.collect()
    ]
    expected = [
        (doc_id, i, len(ids), ids[i : i + window])
        for doc_id, ids in encoded
        for i in range(0, len(ids), window)
    ]
    assert_same_rows(actual, expected)


def test_empty_input(no_docs):
    assert pack_pieces(split_into_pieces(no_docs)).isEmpty()
